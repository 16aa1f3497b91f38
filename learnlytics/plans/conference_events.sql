-- Conference log rows (copies kept) with UTC wall-clock time and decoded context level.
SELECT make_timestamp(timecreated * 1000000) AS time, component, eventname, CASE contextlevel WHEN 10 THEN 'system' WHEN 30 THEN 'user' WHEN 40 THEN 'category' WHEN 50 THEN 'course' WHEN 70 THEN 'activity' WHEN 80 THEN 'block' END AS event_context, action, origin,
       ip AS ip_address, courseid AS course_id, userid AS user_id
FROM mdl_logstore_standard_log WHERE component = 'mod_bigbluebuttonbn'
