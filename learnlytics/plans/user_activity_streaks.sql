-- Each known user's longest run of consecutive UTC days with events.
WITH d AS (
    SELECT DISTINCT userid, CAST(make_timestamp(timecreated * 1000000) AS DATE) AS day FROM mdl_logstore_standard_log WHERE userid <> 0
), isl AS (
    SELECT userid, day, day - CAST(row_number() OVER (PARTITION BY userid ORDER BY day) AS INTEGER) AS grp FROM d
), runs AS (
    SELECT userid, grp, count(*) AS len, min(day) AS start FROM isl GROUP BY userid, grp
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY len DESC, start) AS rk,
           sum(len) OVER (PARTITION BY userid) AS active_days
    FROM runs
)
SELECT userid, CAST(len AS INTEGER) AS longest_streak, start AS streak_start,
       CAST(active_days AS INTEGER) AS active_days
FROM ranked WHERE rk = 1
