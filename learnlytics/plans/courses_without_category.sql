-- Courses whose category names no category row.
SELECT id, category, fullname FROM mdl_course
WHERE category NOT IN (SELECT id FROM mdl_course_categories)
