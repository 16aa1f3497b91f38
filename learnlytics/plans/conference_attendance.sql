-- Conference joins and distinct known attendees per course, activity and UTC day.
SELECT courseid, contextinstanceid, CAST(make_timestamp(timecreated * 1000000) AS DATE) AS day, count(DISTINCT id) AS joins,
       count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS attendees
FROM mdl_logstore_standard_log WHERE component = 'mod_bigbluebuttonbn' AND action = 'joined'
GROUP BY ALL
