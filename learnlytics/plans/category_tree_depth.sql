-- The longest split category path and the strict-ancestor levels it needs.
SELECT CAST(max(len(string_split(path, '/'))) AS INTEGER) AS max_lenght,
       CAST(greatest(coalesce(max(len(string_split(path, '/'))), 0) - 2, 0) AS INTEGER) AS levels,
       count(*) AS categories
FROM mdl_course_categories
