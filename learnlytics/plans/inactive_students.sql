-- Active students with no event in their course during the 30 days before 2024-10-01.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1), pairs AS (
    SELECT DISTINCT ue.userid, en.courseid
    FROM mdl_user_enrolments ue
    JOIN mdl_enrol en ON ue.enrolid = en.id
    WHERE ue.status = 0 AND en.status = 0
      AND en.roleid IN (SELECT id FROM mdl_role WHERE shortname = 'student')
      AND ue.userid IN (SELECT id FROM active)
), last AS (
    SELECT userid, courseid, max(timecreated) AS last_event
    FROM mdl_logstore_standard_log WHERE timecreated < 1727740800
    GROUP BY userid, courseid
)
SELECT p.userid, p.courseid, make_timestamp(l.last_event * 1000000) AS last_event
FROM pairs p LEFT JOIN last l ON p.userid = l.userid AND p.courseid = l.courseid
WHERE l.last_event IS NULL OR l.last_event < 1727740800 - 30 * 86400
