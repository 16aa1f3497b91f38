-- Users and enrolments of active users per course and role granted by the method.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT en.courseid, coalesce(r.shortname, 'no_enroled') AS role_name,
       count(DISTINCT ue.userid) AS users, count(*) AS enrolments,
       count(*) FILTER (WHERE ue.status = 0 AND en.status = 0) AS active_enrolments
FROM mdl_user_enrolments ue
JOIN mdl_enrol en ON ue.enrolid = en.id
JOIN active u ON u.id = ue.userid
LEFT JOIN mdl_role r ON en.roleid = r.id
GROUP BY en.courseid, coalesce(r.shortname, 'no_enroled')
