-- Events, known users and late arrivals per UTC month and origin.
WITH ev AS (
    SELECT DISTINCT id, timecreated, origin, userid FROM mdl_logstore_standard_log
), pm AS (
    SELECT *, max(timecreated) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM ev
)
SELECT CAST(date_trunc('month', CAST(make_timestamp(timecreated * 1000000) AS DATE)) AS DATE) AS month, origin, count(*) AS events,
       count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS users,
       count(*) FILTER (WHERE prior_max - timecreated > 3600) AS late
FROM pm GROUP BY ALL
