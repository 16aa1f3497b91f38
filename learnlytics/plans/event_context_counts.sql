-- Events and distinct courses per component and decoded context level.
SELECT component, CASE contextlevel WHEN 10 THEN 'system' WHEN 30 THEN 'user' WHEN 40 THEN 'category' WHEN 50 THEN 'course' WHEN 70 THEN 'activity' WHEN 80 THEN 'block' END AS event_context, count(DISTINCT id) AS events, count(DISTINCT courseid) AS courses
FROM mdl_logstore_standard_log GROUP BY ALL
