-- Course days far above the mean of the course's previous 28 days (missing days count 0).
WITH daily AS (
    SELECT courseid, CAST(make_timestamp(timecreated * 1000000) AS DATE) AS day, count(DISTINCT id) AS events
    FROM mdl_logstore_standard_log WHERE courseid <> 0 GROUP BY ALL
), firsts AS (
    SELECT courseid, min(day) AS first_day FROM daily GROUP BY courseid
), stats AS (
    SELECT d.courseid, d.day, d.events, f.first_day,
           (SELECT coalesce(sum(p.events), 0) FROM daily p
             WHERE p.courseid = d.courseid AND p.day >= d.day - 28 AND p.day < d.day) AS s
    FROM daily d JOIN firsts f USING (courseid)
), full_stats AS (
    SELECT s.*, s.s / 28.0 AS baseline_mean,
           sqrt(greatest((SELECT coalesce(sum(p.events * p.events), 0) FROM daily p
                           WHERE p.courseid = s.courseid AND p.day >= s.day - 28 AND p.day < s.day) / 28.0
                         - (s.s / 28.0) * (s.s / 28.0), 0)) AS baseline_sd
    FROM stats s
)
SELECT courseid, day, events, baseline_mean, baseline_sd FROM full_stats
WHERE events >= 20 AND day >= first_day + 28 AND events > baseline_mean + 3 * baseline_sd
