-- Monthly activity reads against summed weekly reads per course and covered month.
WITH tagged AS (
    SELECT courseid, CAST(date_trunc('month', make_timestamp((timeend - 86400) * 1000000)) AS DATE) AS month,
           'monthly' AS grain, coalesce(statsreads, 0) AS reads
    FROM mdl_stats_user_monthly WHERE stattype = 'activity'
    UNION ALL
    SELECT courseid, CAST(date_trunc('month', make_timestamp((timeend - 86400) * 1000000)) AS DATE),
           'weekly', coalesce(statsreads, 0)
    FROM mdl_stats_user_weekly WHERE stattype = 'activity'
)
SELECT courseid, month,
       CAST(sum(CASE WHEN grain = 'monthly' THEN reads ELSE 0 END) AS BIGINT) AS monthly_reads,
       CAST(sum(CASE WHEN grain = 'weekly' THEN reads ELSE 0 END) AS BIGINT) AS weekly_reads,
       CAST(sum(CASE WHEN grain = 'monthly' THEN reads ELSE -reads END) AS BIGINT) AS difference
FROM tagged GROUP BY courseid, month
