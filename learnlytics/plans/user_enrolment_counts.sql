-- Per active user: enrolments through existing methods, distinct courses, dangling rows.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT u.id, count(en.id) AS enrolments, count(DISTINCT en.courseid) AS courses,
       count(ue.id) FILTER (WHERE en.id IS NULL) AS dangling
FROM active u
LEFT JOIN mdl_user_enrolments ue ON u.id = ue.userid
LEFT JOIN mdl_enrol en ON ue.enrolid = en.id
GROUP BY u.id
