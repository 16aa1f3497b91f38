-- Each conference join paired with the user's next event in the activity when that is a leave.
WITH ev AS (
    SELECT DISTINCT id, userid, contextinstanceid, courseid, action, timecreated
    FROM mdl_logstore_standard_log
    WHERE component = 'mod_bigbluebuttonbn' AND action IN ('joined', 'left') AND userid <> 0
), n AS (
    SELECT *, lead(action) OVER w AS next_action, lead(timecreated) OVER w AS next_time
    FROM ev WINDOW w AS (PARTITION BY userid, contextinstanceid ORDER BY timecreated, id)
)
SELECT id AS join_id, userid, contextinstanceid, courseid, make_timestamp(timecreated * 1000000) AS joined_at,
       make_timestamp(next_time * 1000000) AS left_at, next_time - timecreated AS seconds
FROM n WHERE action = 'joined' AND next_action = 'left'
