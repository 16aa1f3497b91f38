-- Distinct known users and events per UTC day.
SELECT CAST(make_timestamp(timecreated * 1000000) AS DATE) AS day, count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS users,
       count(DISTINCT id) AS events
FROM mdl_logstore_standard_log GROUP BY ALL
