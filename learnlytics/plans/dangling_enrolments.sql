-- Enrolment rows whose method or user does not exist.
SELECT ue.id, ue.enrolid, ue.userid,
       CASE WHEN en.id IS NULL AND u.id IS NULL THEN 'both'
            WHEN en.id IS NULL THEN 'method' ELSE 'user' END AS missing
FROM mdl_user_enrolments ue
LEFT JOIN mdl_enrol en ON ue.enrolid = en.id
LEFT JOIN mdl_user u ON ue.userid = u.id
WHERE en.id IS NULL OR u.id IS NULL
