-- Per day, the most attendances present at the moment that any of them begins or at midnight.
WITH ev AS (
    SELECT DISTINCT id, userid, contextinstanceid, courseid, action, timecreated
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND action IN ('joined', 'left') AND userid <> 0
), n AS (
    SELECT *, lead(action) OVER w AS next_action, lead(timecreated) OVER w AS next_time
    FROM ev WINDOW w AS (PARTITION BY userid, contextinstanceid ORDER BY timecreated, id)
), spans AS (
    SELECT timecreated AS a, next_time AS b FROM n
    WHERE action = 'joined' AND next_action = 'left' AND next_time - timecreated BETWEEN 1 AND 86400
), parts AS (
    SELECT a // 86400 AS day, a, least(b, (a // 86400 + 1) * 86400) AS b FROM spans
    UNION ALL
    SELECT (b - 1) // 86400, (b - 1) // 86400 * 86400, b FROM spans WHERE (b - 1) // 86400 > a // 86400
), loads AS (
    SELECT s.day, s.a, count(*) AS present
    FROM (SELECT DISTINCT day, a FROM parts) s JOIN parts p ON p.day = s.day AND p.a <= s.a AND p.b > s.a
    GROUP BY s.day, s.a
), peaks AS (
    SELECT day, max(present) AS peak, arg_max(a, struct_pack(x := present, y := -a)) AS peak_at FROM loads GROUP BY day
), totals AS (SELECT day, sum(b - a) AS seconds FROM parts GROUP BY day)
SELECT make_timestamp(day * 86400000000)::DATE AS day, peak, make_timestamp(peak_at * 1000000) AS peak_at,
       seconds::BIGINT AS attendance_seconds
FROM peaks JOIN totals USING (day)
