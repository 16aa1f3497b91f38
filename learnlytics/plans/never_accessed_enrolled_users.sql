-- Active users who never accessed the platform but hold enrolments.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT u.id, u.username, count(*) AS enrolments
FROM active u JOIN mdl_user_enrolments ue ON u.id = ue.userid
WHERE u.firstaccess = 0
GROUP BY u.id, u.username
