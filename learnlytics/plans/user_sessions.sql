-- Sessions of known users split by more than 1800 seconds of inactivity.
WITH ev AS (
    SELECT DISTINCT id, userid, courseid, timecreated FROM mdl_logstore_standard_log WHERE userid <> 0
), g AS (
    SELECT *, CASE WHEN lag(timecreated) OVER (PARTITION BY userid ORDER BY timecreated, id) IS NULL
                     OR timecreated - lag(timecreated) OVER (PARTITION BY userid ORDER BY timecreated, id) > 1800
                   THEN 1 ELSE 0 END AS new_session
    FROM ev
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY timecreated, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
)
SELECT userid, make_timestamp(min(timecreated) * 1000000) AS session_start,
       make_timestamp(max(timecreated) * 1000000) AS session_end, count(*) AS events,
       count(DISTINCT courseid) AS courses
FROM s GROUP BY userid, session_no
