-- (enrolid, userid) pairs that occur in more than one enrolment row.
SELECT enrolid, userid, count(*) AS copies, list_sort(list(id)) AS ids
FROM mdl_user_enrolments GROUP BY enrolid, userid HAVING count(*) > 1
