-- Every course with its category and first two strict ancestor categories.
WITH cats AS (
    SELECT id, name, depth, parent, path, visible, string_split(path, '/') AS parts
    FROM mdl_course_categories
), flat AS (
    SELECT c.id AS categoryid, c.name AS category_name,
           CASE WHEN len(c.parts) > 2 THEN CAST(c.parts[2] AS BIGINT) END AS lvl_1,
           CASE WHEN len(c.parts) > 3 THEN CAST(c.parts[3] AS BIGINT) END AS lvl_2,
           c.depth, c.parent, c.path, CAST(len(c.parts) AS INTEGER) AS lenght, c.visible AS category_visible
    FROM cats c
)
SELECT co.* EXCLUDE (summary, summaryformat, relativedatesmode)
           REPLACE (make_timestamp(co.startdate * 1000000) AS startdate,
                    make_timestamp(co.enddate * 1000000) AS enddate,
                    make_timestamp(co.timecreated * 1000000) AS timecreated,
                    make_timestamp(co.timemodified * 1000000) AS timemodified),
       f.categoryid, f.category_name, f.lvl_1, f.lvl_2,
       n1.name AS category_lvl1, n2.name AS category_lvl2,
       f.depth, f.parent, f.path, f.lenght, f.category_visible
FROM mdl_course co
LEFT JOIN flat f ON co.category = f.categoryid
LEFT JOIN mdl_course_categories n1 ON n1.id = f.lvl_1
LEFT JOIN mdl_course_categories n2 ON n2.id = f.lvl_2
