WITH events AS (
    SELECT DISTINCT 'standard' AS source, * FROM mdl_logstore_standard_log
    UNION ALL
    SELECT DISTINCT 'mobile', * FROM mdl_logstore_mobile_log
), compared AS (
    SELECT *, max(timecreated) OVER (
        PARTITION BY source ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM events
)
SELECT source, prior_max, prior_max - timecreated AS lateness_seconds, id, eventname, component, action, target,
       objecttable, objectid, crud, edulevel, contextid, contextlevel, contextinstanceid, userid, courseid,
       relateduserid, anonymous, other, timecreated, origin, ip, realuserid
FROM compared WHERE prior_max - timecreated > 8 * 86400
