-- The course activity report rolled up to grain, top-level category, period end and type.
WITH course_names AS (
    SELECT co.id, co.fullname, n1.name AS category_lvl1, n2.name AS category_lvl2
    FROM mdl_course co
    LEFT JOIN (SELECT id, string_split(path, '/') AS parts FROM mdl_course_categories) c ON co.category = c.id
    LEFT JOIN mdl_course_categories n1 ON len(c.parts) > 2 AND n1.id = CAST(c.parts[2] AS BIGINT)
    LEFT JOIN mdl_course_categories n2 ON len(c.parts) > 3 AND n2.id = CAST(c.parts[3] AS BIGINT)
), totals AS (
    SELECT courseid, timeend, stattype, count(userid) AS total_users,
           CAST(sum(statsreads) AS BIGINT) AS statsreads, CAST(sum(statswrites) AS BIGINT) AS statswrites,
           'monthly' AS type_stat
    FROM mdl_stats_user_monthly WHERE timeend > 1712102400 GROUP BY courseid, timeend, stattype
    UNION ALL
    SELECT courseid, timeend, stattype, count(userid), CAST(sum(statsreads) AS BIGINT),
           CAST(sum(statswrites) AS BIGINT), 'weekly'
    FROM mdl_stats_user_weekly WHERE timeend > 1712102400 GROUP BY courseid, timeend, stattype
), report AS (
    SELECT t.courseid, make_timestamp(t.timeend * 1000000) AS timeend, t.stattype, t.total_users,
           t.statsreads, t.statswrites, t.type_stat, d.id, d.fullname AS course_name,
           d.category_lvl1 AS principal_category, d.category_lvl2 AS main_category
    FROM totals t LEFT JOIN course_names d ON t.courseid = d.id
)
SELECT type_stat, principal_category, timeend, stattype, count(*) AS courses,
       CAST(sum(total_users) AS BIGINT) AS total_users, CAST(sum(statsreads) AS BIGINT) AS statsreads,
       CAST(sum(statswrites) AS BIGINT) AS statswrites
FROM report GROUP BY type_stat, principal_category, timeend, stattype
