-- Every course with its event count and first and last event.
WITH per AS (
    SELECT courseid, count(DISTINCT id) AS events, min(timecreated) AS f, max(timecreated) AS l
    FROM mdl_logstore_standard_log GROUP BY courseid
)
SELECT c.id, c.fullname, coalesce(p.events, 0) AS events,
       make_timestamp(p.f * 1000000) AS first_event, make_timestamp(p.l * 1000000) AS last_event
FROM mdl_course c LEFT JOIN per p ON p.courseid = c.id
