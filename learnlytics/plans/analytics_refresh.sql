-- Row counts of the five published reports after one run into empty targets.
WITH active AS (SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1)
SELECT 'courses' AS report, count(*) AS rows, 'replace' AS write_mode FROM mdl_course
UNION ALL SELECT 'courses_v2', count(*), 'replace' FROM mdl_course
UNION ALL SELECT 'users', count(*), 'replace'
          FROM active u LEFT JOIN mdl_user_enrolments ue ON u.id = ue.userid
UNION ALL SELECT 'stats', count(*), 'replace' FROM (
          SELECT DISTINCT 'monthly', courseid, timeend, stattype FROM mdl_stats_user_monthly WHERE timeend > 1712102400
          UNION ALL
          SELECT DISTINCT 'weekly', courseid, timeend, stattype FROM mdl_stats_user_weekly WHERE timeend > 1712102400)
UNION ALL SELECT 'conference', count(*), 'append' FROM mdl_logstore_standard_log
          WHERE component = 'mod_bigbluebuttonbn'
