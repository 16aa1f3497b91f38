-- Events logged more than an hour before the latest event with a smaller id.
WITH ev AS (
    SELECT DISTINCT id, timecreated, origin, userid FROM mdl_logstore_standard_log
), pm AS (
    SELECT *, max(timecreated) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM ev
)
SELECT id, timecreated, prior_max, prior_max - timecreated AS lateness_seconds, origin, userid
FROM pm WHERE prior_max - timecreated > 3600
