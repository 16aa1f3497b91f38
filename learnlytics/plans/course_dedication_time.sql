-- Time that each user spent in each course: every event lasts until the user's next one within 1800 seconds.
WITH ev AS (
    SELECT DISTINCT id, userid, courseid, timecreated FROM mdl_logstore_standard_log WHERE userid <> 0
), timed AS (
    SELECT *, lead(timecreated) OVER (PARTITION BY userid ORDER BY timecreated, id) - timecreated AS wait FROM ev
)
SELECT userid, courseid, CAST(sum(CASE WHEN wait <= 1800 THEN wait ELSE 0 END) AS BIGINT) AS seconds,
       count(*) AS events, count(DISTINCT timecreated // 86400) AS active_days
FROM timed GROUP BY userid, courseid
