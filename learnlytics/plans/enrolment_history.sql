WITH states AS (
    SELECT id, -1 AS seq, timecreated AS happened, 0 AS deleted, status, enrolid, userid, timestart, timeend
    FROM mdl_user_enrolments
    UNION ALL
    SELECT DISTINCT id, seq, changed_at, deleted, status, enrolid, userid, timestart, timeend
    FROM mdl_user_enrolments_changes
), compared AS (
    SELECT *, deleted <> 1 AND NOT coalesce(
        lag(deleted) OVER w <> 1 AND lag(status) OVER w = status AND lag(enrolid) OVER w = enrolid
        AND lag(userid) OVER w = userid AND lag(timestart) OVER w = timestart AND lag(timeend) OVER w = timeend,
        false) AS starts
    FROM states WINDOW w AS (PARTITION BY id ORDER BY seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY seq) AS version FROM compared
), ended AS (
    SELECT id, version, min(happened) AS ended_at FROM numbered WHERE deleted = 1 GROUP BY id, version
), runs AS (
    SELECT *, lead(happened) OVER (PARTITION BY id ORDER BY seq) AS next_at FROM numbered WHERE starts
)
SELECT r.id, r.version::INT AS version, r.status, r.enrolid, r.userid, r.timestart, r.timeend,
       make_timestamp(r.happened * 1000000) AS valid_from,
       make_timestamp(coalesce(e.ended_at, r.next_at) * 1000000) AS valid_to
FROM runs r LEFT JOIN ended e ON e.id = r.id AND e.version = r.version
