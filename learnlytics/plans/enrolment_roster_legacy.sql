-- The enrolment roster in its all-text layout: timestamps kept, integers as plain digits.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT CAST(u.id AS VARCHAR) AS id, CAST(u.confirmed AS VARCHAR) AS confirmed,
       CAST(u.deleted AS VARCHAR) AS deleted, CAST(u.suspended AS VARCHAR) AS suspended,
       CAST(u.mnethostid AS VARCHAR) AS mnethostid, u.idnumber, u.username,
       u.firstname, u.lastname, u.email,
       make_timestamp(nullif(u.firstaccess, 0) * 1000000) AS firstaccesstime,
       make_timestamp(nullif(u.lastaccess, 0) * 1000000) AS lastaccesstime,
       make_timestamp(nullif(u.lastlogin, 0) * 1000000) AS lastlogintime,
       make_timestamp(nullif(u.currentlogin, 0) * 1000000) AS currentlogintime,
       make_timestamp(nullif(u.timecreated, 0) * 1000000) AS timecreated,
       make_timestamp(nullif(u.timemodified, 0) * 1000000) AS timemodified,
       CAST(ue.status AS VARCHAR) AS enrol_user_status, CAST(ue.enrolid AS VARCHAR) AS enrol_user_enrolid,
       make_timestamp(nullif(ue.timestart, 0) * 1000000) AS enrol_user_timestart,
       make_timestamp(nullif(ue.timeend, 0) * 1000000) AS enrol_user_timeend,
       CAST(ue.modifierid AS VARCHAR) AS enrol_user_modifierid,
       make_timestamp(nullif(ue.timecreated, 0) * 1000000) AS enrol_user_timecreated,
       make_timestamp(nullif(ue.timemodified, 0) * 1000000) AS enrol_user_timemodified,
       en.enrol AS enrol_enrol, CAST(en.status AS VARCHAR) AS enrol_status,
       CAST(coalesce(en.courseid, 0) AS VARCHAR) AS enrol_courseid,
       en.name AS enrol_name, CAST(en.enrolperiod AS VARCHAR) AS enrol_period,
       CAST(en.enrolstartdate AS VARCHAR) AS enrol_startdate,
       CAST(en.enrolenddate AS VARCHAR) AS enrol_enddate, CAST(en.roleid AS VARCHAR) AS enrol_roleid,
       coalesce(r.shortname, 'no_enroled') AS role_name
FROM active u
LEFT JOIN mdl_user_enrolments ue ON u.id = ue.userid
LEFT JOIN mdl_enrol en ON ue.enrolid = en.id
LEFT JOIN mdl_role r ON en.roleid = r.id
