-- Conference events, known users and courses per top-level category and UTC month.
WITH names AS (
    SELECT co.id, n1.name AS principal_category
    FROM mdl_course co
    LEFT JOIN (SELECT id, string_split(path, '/') AS parts FROM mdl_course_categories) c ON co.category = c.id
    LEFT JOIN mdl_course_categories n1 ON len(c.parts) > 2 AND n1.id = CAST(c.parts[2] AS BIGINT)
)
SELECT n.principal_category, CAST(date_trunc('month', make_timestamp(l.timecreated * 1000000)) AS DATE) AS month,
       count(DISTINCT l.id) AS events, count(DISTINCT CASE WHEN l.userid <> 0 THEN l.userid END) AS users,
       count(DISTINCT l.courseid) AS courses
FROM mdl_logstore_standard_log l LEFT JOIN names n ON l.courseid = n.id
WHERE l.component = 'mod_bigbluebuttonbn'
GROUP BY ALL
