-- Distinct known users and events per course and Monday-starting UTC week.
SELECT courseid, CAST(date_trunc('week', CAST(make_timestamp(timecreated * 1000000) AS DATE)) AS DATE) AS week,
       count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS users, count(DISTINCT id) AS events
FROM mdl_logstore_standard_log WHERE courseid <> 0 GROUP BY ALL
