-- First and last event and event count per known user and course.
SELECT userid, courseid, make_timestamp(min(timecreated) * 1000000) AS first_access,
       make_timestamp(max(timecreated) * 1000000) AS last_access, count(DISTINCT id) AS events
FROM mdl_logstore_standard_log WHERE userid <> 0 GROUP BY userid, courseid
