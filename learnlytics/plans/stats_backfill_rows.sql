-- Counter rows whose period ends before that of some row with a smaller id.
WITH m AS (
    SELECT 'monthly' AS grain, id, timeend,
           max(timeend) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timeend
    FROM mdl_stats_user_monthly
), w AS (
    SELECT 'weekly' AS grain, id, timeend,
           max(timeend) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timeend
    FROM mdl_stats_user_weekly
)
SELECT * FROM m WHERE timeend < prior_max_timeend
UNION ALL
SELECT * FROM w WHERE timeend < prior_max_timeend
