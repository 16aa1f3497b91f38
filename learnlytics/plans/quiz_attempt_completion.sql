-- Quiz attempts started and submitted per course.
WITH q AS (
    SELECT courseid,
           count(DISTINCT id) FILTER (WHERE eventname = '\mod_quiz\event\attempt_started') AS started,
           count(DISTINCT id) FILTER (WHERE eventname = '\mod_quiz\event\attempt_submitted') AS submitted
    FROM mdl_logstore_standard_log
    WHERE eventname IN ('\mod_quiz\event\attempt_started', '\mod_quiz\event\attempt_submitted')
    GROUP BY courseid
)
SELECT courseid, started, submitted,
       CASE WHEN started > 0 THEN CAST(submitted AS DOUBLE) / started END AS submit_ratio
FROM q
