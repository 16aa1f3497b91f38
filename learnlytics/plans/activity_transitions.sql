-- Steps from one viewed activity to the next other one, per course.
WITH views AS (
    SELECT DISTINCT id, userid, courseid, timecreated, contextinstanceid AS activity
    FROM mdl_logstore_standard_log WHERE contextlevel = 70 AND action = 'viewed' AND userid <> 0
), followed AS (
    SELECT *, lead(activity) OVER (PARTITION BY userid, courseid ORDER BY timecreated, id) AS next_activity FROM views
), steps AS (
    SELECT courseid, activity AS from_activity, next_activity AS to_activity, count(*) AS steps,
           count(DISTINCT userid) AS users
    FROM followed WHERE activity <> next_activity GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY courseid, from_activity) AS share FROM steps
