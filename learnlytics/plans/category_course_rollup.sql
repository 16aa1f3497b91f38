-- Direct courses, courses anywhere below by path, and child categories per category.
WITH placed AS (
    SELECT co.id AS course, cat.path FROM mdl_course co JOIN mdl_course_categories cat ON co.category = cat.id
), pieces AS (
    SELECT DISTINCT course, CAST(p AS BIGINT) AS cid
    FROM (SELECT course, unnest(string_split(path, '/')) AS p FROM placed) WHERE p <> ''
)
SELECT c.id,
       (SELECT count(*) FROM mdl_course co WHERE co.category = c.id) AS direct_courses,
       (SELECT count(*) FROM pieces p WHERE p.cid = c.id) AS subtree_courses,
       (SELECT count(*) FROM mdl_course_categories k WHERE k.parent = c.id) AS child_categories
FROM mdl_course_categories c
