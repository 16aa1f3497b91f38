-- Categories whose path names a missing ancestor or whose parent is missing.
WITH anc AS (
    SELECT id, generate_subscripts(parts, 1) AS pos, parts FROM (
        SELECT id, string_split(path, '/') AS parts FROM mdl_course_categories)
), missing AS (
    SELECT id, list(CAST(parts[pos] AS BIGINT) ORDER BY pos) AS missing_ids
    FROM anc
    WHERE pos >= 2 AND pos < len(parts)
      AND CAST(parts[pos] AS BIGINT) NOT IN (SELECT id FROM mdl_course_categories)
    GROUP BY id
)
SELECT c.id, c.path, coalesce(m.missing_ids, CAST([] AS BIGINT[])) AS missing_ids,
       (c.parent <> 0 AND c.parent NOT IN (SELECT id FROM mdl_course_categories)) AS parent_missing
FROM mdl_course_categories c LEFT JOIN missing m ON m.id = c.id
WHERE m.id IS NOT NULL OR (c.parent <> 0 AND c.parent NOT IN (SELECT id FROM mdl_course_categories))
