-- Both event logs with the role of the latest enrolment that was running at the time.
WITH events AS (
    SELECT DISTINCT 'standard' AS source, id, timecreated, userid, courseid, component, eventname, action
    FROM mdl_logstore_standard_log
    UNION ALL
    SELECT DISTINCT 'mobile', id, timecreated, userid, courseid, component, eventname, action
    FROM mdl_logstore_mobile_log
), enrolled AS (
    SELECT ue.id, ue.userid, en.courseid, CASE WHEN ue.timestart = 0 THEN ue.timecreated ELSE ue.timestart END AS begins,
           CASE WHEN ue.timeend = 0 THEN 9223372036854775807 ELSE ue.timeend END AS ends
    FROM mdl_user_enrolments ue JOIN mdl_enrol en ON en.id = ue.enrolid
), found AS (
    SELECT e.source, e.id, max(n.id) AS enrolment_id
    FROM events e JOIN enrolled n ON n.userid = e.userid AND n.courseid = e.courseid
                                 AND e.timecreated >= n.begins AND e.timecreated < n.ends
    GROUP BY e.source, e.id
)
SELECT e.source, e.id, make_timestamp(e.timecreated * 1000000) AS time, e.userid, e.courseid, e.component,
       e.eventname, e.action, f.enrolment_id, coalesce(r.shortname, 'no_enroled') AS role_name
FROM events e LEFT JOIN found f ON f.source = e.source AND f.id = e.id
LEFT JOIN mdl_user_enrolments ue ON ue.id = f.enrolment_id
LEFT JOIN mdl_enrol en ON en.id = ue.enrolid
LEFT JOIN mdl_role r ON r.id = en.roleid
