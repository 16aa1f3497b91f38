-- Courses traced back to the course they were first copied from, numbered by start date.
WITH RECURSIVE links AS (
    SELECT c.id, o.id AS source FROM mdl_course c LEFT JOIN mdl_course o ON o.id = c.originalcourseid
), walk AS (
    SELECT id, id AS at, 0 AS steps FROM mdl_course
    UNION ALL
    SELECT w.id, l.source, w.steps + 1 FROM walk w JOIN links l ON l.id = w.at
    WHERE l.source IS NOT NULL AND w.steps < (SELECT count(*) FROM mdl_course)
), origins AS (
    SELECT w.id, w.at AS origin, w.steps FROM walk w JOIN links l ON l.id = w.at WHERE l.source IS NULL
), reads AS (
    SELECT courseid, sum(statsreads) AS reads FROM mdl_stats_user_monthly WHERE stattype = 'activity' GROUP BY courseid
)
SELECT o.id, o.origin, o.steps AS copies_back,
       row_number() OVER (PARTITION BY o.origin ORDER BY c.startdate, o.id) AS edition,
       count(*) OVER (PARTITION BY o.origin) AS editions, CAST(coalesce(r.reads, 0) AS BIGINT) AS reads,
       CAST(lag(coalesce(r.reads, 0)) OVER (PARTITION BY o.origin ORDER BY c.startdate, o.id) AS BIGINT) AS previous_reads
FROM origins o JOIN mdl_course c ON c.id = o.id LEFT JOIN reads r ON r.courseid = o.id
