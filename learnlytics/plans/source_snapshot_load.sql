-- Each raw table landed whole: its row count and column count.
SELECT 'mdl_course' AS table_name, (SELECT count(*) FROM mdl_course) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_course') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_course_categories' AS table_name, (SELECT count(*) FROM mdl_course_categories) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_course_categories') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_user' AS table_name, (SELECT count(*) FROM mdl_user) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_user') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_user_enrolments' AS table_name, (SELECT count(*) FROM mdl_user_enrolments) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_user_enrolments') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_enrol' AS table_name, (SELECT count(*) FROM mdl_enrol) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_enrol') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_role' AS table_name, (SELECT count(*) FROM mdl_role) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_role') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_stats_user_monthly' AS table_name, (SELECT count(*) FROM mdl_stats_user_monthly) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_stats_user_monthly') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_stats_user_weekly' AS table_name, (SELECT count(*) FROM mdl_stats_user_weekly) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_stats_user_weekly') AS INTEGER) AS columns
UNION ALL SELECT 'mdl_logstore_standard_log' AS table_name, (SELECT count(*) FROM mdl_logstore_standard_log) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'mdl_logstore_standard_log') AS INTEGER) AS columns
