-- Monthly activity per category with all below it, role and month; NULL stands for all of them.
WITH pieces AS (
    SELECT DISTINCT id AS own, TRY_CAST(unnest(string_split(path, '/')) AS BIGINT) AS category FROM mdl_course_categories
), activity AS (
    SELECT courseid, userid, roleid, timeend, statsreads, statswrites FROM mdl_stats_user_monthly WHERE stattype = 'activity'
), placed AS (
    SELECT NULL::BIGINT AS category, a.* FROM activity a
    UNION ALL
    SELECT p.category, a.* FROM activity a JOIN mdl_course co ON co.id = a.courseid
    JOIN pieces p ON p.own = co.category JOIN mdl_course_categories c ON c.id = p.category
)
SELECT category, roleid, make_timestamp(timeend * 1000000) AS timeend, CAST(sum(statsreads) AS BIGINT) AS statsreads,
       CAST(sum(statswrites) AS BIGINT) AS statswrites, count(DISTINCT nullif(userid, 0)) AS users,
       count(DISTINCT courseid) AS courses
FROM placed
GROUP BY GROUPING SETS ((category, roleid, timeend), (category, roleid), (category, timeend), (category))
