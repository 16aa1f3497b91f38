-- Normalised e-mail addresses held by two or more accounts that are not deleted.
WITH norm AS (
    SELECT lower(trim(email)) AS email_norm, id FROM mdl_user
    WHERE deleted IS NULL OR deleted <> 1
)
SELECT email_norm, count(*) AS users, list_sort(list(id)) AS user_ids
FROM norm WHERE email_norm <> '' GROUP BY email_norm HAVING count(*) > 1
