-- Both event logs with the ids, addresses and details of deleted accounts removed.
WITH events AS (
    SELECT DISTINCT 'standard' AS source, * FROM mdl_logstore_standard_log
    UNION ALL BY NAME
    SELECT DISTINCT 'mobile' AS source, * FROM mdl_logstore_mobile_log
), gone AS (
    SELECT DISTINCT id FROM mdl_user WHERE deleted = 1
), marked AS (
    SELECT e.*, u.id IS NOT NULL AS by_user, r.id IS NOT NULL AS by_related, x.id IS NOT NULL AS by_real,
           c.id IS NOT NULL AS by_context, o.id IS NOT NULL AS by_object
    FROM events e LEFT JOIN gone u ON u.id = e.userid LEFT JOIN gone r ON r.id = e.relateduserid
    LEFT JOIN gone x ON x.id = e.realuserid
    LEFT JOIN gone c ON c.id = e.contextinstanceid AND e.contextlevel = 30
    LEFT JOIN gone o ON o.id = e.objectid AND e.objecttable = 'user'
), judged AS (
    SELECT *, by_user OR by_related OR by_real OR by_context OR by_object AS changed FROM marked
)
SELECT source, id, eventname, component, action, target, objecttable,
       CASE WHEN by_object THEN 0 ELSE objectid END AS objectid, crud, edulevel,
       CASE WHEN by_context THEN 0 ELSE contextid END AS contextid, contextlevel,
       CASE WHEN by_context THEN 0 ELSE contextinstanceid END AS contextinstanceid,
       CASE WHEN by_user THEN 0 ELSE userid END AS userid, courseid,
       CASE WHEN by_related THEN 0 ELSE relateduserid END AS relateduserid, anonymous,
       CASE WHEN NOT changed THEN other END AS other, timecreated, origin, CASE WHEN NOT changed THEN ip END AS ip,
       CASE WHEN by_real THEN 0 ELSE realuserid END AS realuserid
FROM judged
