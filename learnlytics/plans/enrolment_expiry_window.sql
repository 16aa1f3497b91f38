-- Live enrolments of active users ending within 30 days from 2024-10-01 00:00 UTC.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT ue.id, ue.userid, en.courseid, make_timestamp(ue.timeend * 1000000) AS ends
FROM mdl_user_enrolments ue
JOIN mdl_enrol en ON ue.enrolid = en.id
WHERE ue.status = 0 AND en.status = 0
  AND ue.timeend >= 1727740800 AND ue.timeend < 1727740800 + 30 * 86400
  AND ue.userid IN (SELECT id FROM active)
