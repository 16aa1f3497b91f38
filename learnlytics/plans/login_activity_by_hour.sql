-- Logins per weekday (1 Monday) and hour of the wall clock in America/Bogota.
WITH l AS (
    SELECT id, userid, timezone('America/Bogota', to_timestamp(timecreated)) AS local
    FROM mdl_logstore_standard_log WHERE eventname = '\core\event\user_loggedin'
)
SELECT CAST(isodow(local) AS INTEGER) AS weekday, CAST(hour(local) AS INTEGER) AS hour,
       count(DISTINCT id) AS logins, count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS users
FROM l GROUP BY ALL
