-- Courses grouped into components linked by shared active users (smallest course id names each).
WITH RECURSIVE edges AS (
    SELECT DISTINCT ue.userid, en.courseid
    FROM mdl_user_enrolments ue JOIN mdl_enrol en ON ue.enrolid = en.id
    WHERE ue.userid IN (SELECT id FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
), links AS (
    SELECT DISTINCT a.courseid AS src, b.courseid AS dst FROM edges a JOIN edges b USING (userid)
), reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
), comp AS (
    SELECT src AS courseid, min(dst) AS component FROM reach GROUP BY src
)
SELECT courseid, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
