-- How hard each graded item is and how its scores go with the user's other scores in the course.
WITH latest AS (
    SELECT * FROM mdl_grade_grades g
    WHERE NOT EXISTS (SELECT 1 FROM mdl_grade_grades n WHERE n.itemid = g.itemid AND n.userid = g.userid AND n.id > g.id)
), scores AS (
    SELECT l.itemid, l.userid, i.courseid,
           greatest(0, least(1, (l.finalgrade - i.grademin) / (i.grademax - i.grademin))) AS score
    FROM latest l JOIN mdl_grade_items i ON i.id = l.itemid
    WHERE l.finalgrade IS NOT NULL AND i.grademax > i.grademin
), sums AS (
    SELECT userid, courseid, sum(score) AS total, count(*) AS n FROM scores GROUP BY userid, courseid
), compared AS (
    SELECT s.*, CASE WHEN n > 1 THEN (total - score) / (n - 1) END AS rest
    FROM scores s JOIN sums USING (userid, courseid)
), measured AS (
    SELECT itemid, courseid, count(rest) AS n, stddev_pop(score) AS a, stddev_pop(rest) AS b, corr(score, rest) AS r
    FROM compared WHERE rest IS NOT NULL GROUP BY itemid, courseid
)
SELECT c.itemid, c.courseid, count(*) AS users, avg(score) AS mean_score,
       any_value(CASE WHEN m.n >= 10 AND a >= 0.000001 AND b >= 0.000001 THEN r END) AS discrimination
FROM compared c LEFT JOIN measured m ON m.itemid = c.itemid GROUP BY c.itemid, c.courseid
