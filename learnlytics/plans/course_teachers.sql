-- Per course, the distinct active users enrolled through a method granting a teaching role.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1), pairs AS (
    SELECT DISTINCT en.courseid, ue.userid
    FROM mdl_user_enrolments ue
    JOIN mdl_enrol en ON ue.enrolid = en.id
    WHERE en.roleid IN (SELECT id FROM mdl_role WHERE shortname IN ('editingteacher', 'teacher'))
      AND ue.userid IN (SELECT id FROM active)
)
SELECT courseid, count(*) AS teachers, list_sort(list(userid)) AS teacher_ids
FROM pairs GROUP BY courseid
