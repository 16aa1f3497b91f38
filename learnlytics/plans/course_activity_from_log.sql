-- The activity report built from events: months and weeks of Bogota's clock (five hours behind UTC).
WITH course_names AS (
    SELECT co.id, co.fullname, n1.name AS category_lvl1, n2.name AS category_lvl2
    FROM mdl_course co
    LEFT JOIN (SELECT id, string_split(path, '/') AS parts FROM mdl_course_categories) c ON co.category = c.id
    LEFT JOIN mdl_course_categories n1 ON len(c.parts) > 2 AND n1.id = CAST(c.parts[2] AS BIGINT)
    LEFT JOIN mdl_course_categories n2 ON len(c.parts) > 3 AND n2.id = CAST(c.parts[3] AS BIGINT)
), ev AS (
    SELECT DISTINCT id, userid, courseid, crud, make_timestamp((timecreated - 18000) * 1000000) AS clock
    FROM mdl_logstore_standard_log WHERE courseid <> 0
), placed AS (
    SELECT *, 'monthly' AS type_stat, date_trunc('month', clock) + INTERVAL 1 MONTH + INTERVAL 5 HOUR AS timeend FROM ev
    UNION ALL
    SELECT *, 'weekly', date_trunc('week', clock) + INTERVAL 7 DAY + INTERVAL 5 HOUR FROM ev
), totals AS (
    SELECT courseid, timeend, type_stat, count(DISTINCT nullif(userid, 0)) AS total_users,
           count(*) FILTER (crud = 'r') AS statsreads, count(*) FILTER (crud IN ('c', 'u', 'd')) AS statswrites
    FROM placed WHERE timeend > TIMESTAMP '2024-04-03' GROUP BY courseid, timeend, type_stat
)
SELECT t.courseid, t.timeend, 'activity' AS stattype, t.total_users, t.statsreads, t.statswrites, t.type_stat,
       d.id, d.fullname AS course_name, d.category_lvl1 AS principal_category, d.category_lvl2 AS main_category
FROM totals t LEFT JOIN course_names d ON t.courseid = d.id
