-- Events and distinct known users per UTC day and component.
SELECT CAST(make_timestamp(timecreated * 1000000) AS DATE) AS day, component, count(DISTINCT id) AS events,
       count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS users
FROM mdl_logstore_standard_log GROUP BY ALL
