-- Enrolment methods granting a role id (other than 0) missing from the role table.
SELECT id, courseid, enrol, roleid FROM mdl_enrol
WHERE roleid <> 0 AND roleid NOT IN (SELECT id FROM mdl_role)
