-- The five most viewed activities of each course.
WITH v AS (
    SELECT courseid, contextinstanceid, min(component) AS component, count(DISTINCT id) AS views,
           count(DISTINCT CASE WHEN userid <> 0 THEN userid END) AS viewers
    FROM mdl_logstore_standard_log WHERE contextlevel = 70 AND action = 'viewed'
    GROUP BY courseid, contextinstanceid
), r AS (
    SELECT *, row_number() OVER (PARTITION BY courseid ORDER BY views DESC, contextinstanceid) AS rank FROM v
)
SELECT courseid, CAST(rank AS INTEGER) AS rank, contextinstanceid, component, views, viewers
FROM r WHERE rank <= 5
