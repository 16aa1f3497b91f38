-- Each category with its first three strict ancestors (from the path) and their names.
WITH cats AS (
    SELECT id, name, depth, parent, path, visible, string_split(path, '/') AS parts
    FROM mdl_course_categories
), flat AS (
    SELECT c.id AS categoryid, c.name AS category_name,
           CASE WHEN len(c.parts) > 2 THEN CAST(c.parts[2] AS BIGINT) END AS lvl_1,
           CASE WHEN len(c.parts) > 3 THEN CAST(c.parts[3] AS BIGINT) END AS lvl_2,
           CASE WHEN len(c.parts) > 4 THEN CAST(c.parts[4] AS BIGINT) END AS lvl_3,
           c.depth, c.parent, c.path, CAST(len(c.parts) AS INTEGER) AS lenght, c.visible AS category_visible
    FROM cats c
)
SELECT f.categoryid, f.category_name, f.lvl_1, f.lvl_2, f.lvl_3,
       n1.name AS category_lvl1, n2.name AS category_lvl2, n3.name AS category_lvl3,
       f.depth, f.parent, f.path, f.lenght, f.category_visible
FROM flat f
LEFT JOIN mdl_course_categories n1 ON n1.id = f.lvl_1
LEFT JOIN mdl_course_categories n2 ON n2.id = f.lvl_2
LEFT JOIN mdl_course_categories n3 ON n3.id = f.lvl_3
