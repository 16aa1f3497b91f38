-- Distinct events per UTC hour and component, as kept current from the log read as a stream.
SELECT make_timestamp((timecreated // 3600) * 3600 * 1000000) AS window_start, component,
       count(DISTINCT id) AS events
FROM mdl_logstore_standard_log GROUP BY ALL
