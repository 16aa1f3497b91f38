-- Every active user with each enrolment, its method and course, and the method's role name.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT u.id, u.confirmed, u.deleted, u.suspended, u.mnethostid, u.idnumber, u.username,
       u.firstname, u.lastname, u.email,
       make_timestamp(nullif(u.firstaccess, 0) * 1000000) AS firstaccesstime,
       make_timestamp(nullif(u.lastaccess, 0) * 1000000) AS lastaccesstime,
       make_timestamp(nullif(u.lastlogin, 0) * 1000000) AS lastlogintime,
       make_timestamp(nullif(u.currentlogin, 0) * 1000000) AS currentlogintime,
       make_timestamp(nullif(u.timecreated, 0) * 1000000) AS timecreated,
       make_timestamp(nullif(u.timemodified, 0) * 1000000) AS timemodified,
       ue.status AS enrol_user_status, ue.enrolid AS enrol_user_enrolid,
       make_timestamp(nullif(ue.timestart, 0) * 1000000) AS enrol_user_timestart,
       make_timestamp(nullif(ue.timeend, 0) * 1000000) AS enrol_user_timeend,
       ue.modifierid AS enrol_user_modifierid,
       make_timestamp(nullif(ue.timecreated, 0) * 1000000) AS enrol_user_timecreated,
       make_timestamp(nullif(ue.timemodified, 0) * 1000000) AS enrol_user_timemodified,
       en.enrol AS enrol_enrol, en.status AS enrol_status, coalesce(en.courseid, 0) AS enrol_courseid,
       en.name AS enrol_name, en.enrolperiod AS enrol_period, en.enrolstartdate AS enrol_startdate,
       en.enrolenddate AS enrol_enddate, en.roleid AS enrol_roleid,
       coalesce(r.shortname, 'no_enroled') AS role_name
FROM active u
LEFT JOIN mdl_user_enrolments ue ON u.id = ue.userid
LEFT JOIN mdl_enrol en ON ue.enrolid = en.id
LEFT JOIN mdl_role r ON en.roleid = r.id
