-- Each category's chain of parent links, compared with its stored path and depth.
WITH RECURSIVE walk(start_id, cur, next, chain, done, complete) AS (
    SELECT id, id, parent, [id], false, false FROM mdl_course_categories
    UNION ALL
    SELECT w.start_id, c.id, c.parent,
           CASE WHEN c.id IS NULL OR w.next = 0 OR list_contains(w.chain, w.next) THEN w.chain
                ELSE list_append(w.chain, w.next) END,
           c.id IS NULL OR w.next = 0 OR list_contains(w.chain, w.next),
           w.next = 0
    FROM walk w LEFT JOIN mdl_course_categories c ON c.id = w.next
    WHERE NOT w.done
), final AS (
    SELECT start_id AS id, chain, complete FROM walk WHERE done
)
SELECT f.id, '/' || array_to_string(list_reverse(f.chain), '/') AS computed_path,
       CAST(len(f.chain) AS INTEGER) AS computed_depth, f.complete,
       ('/' || array_to_string(list_reverse(f.chain), '/')) = c.path AS path_matches,
       len(f.chain) = c.depth AS depth_matches
FROM final f JOIN mdl_course_categories c ON c.id = f.id
