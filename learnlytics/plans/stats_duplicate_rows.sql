-- Groups of counter rows equal in everything but their id, per stats table.
SELECT 'monthly' AS grain, courseid, userid, roleid, timeend, statsreads, statswrites, stattype,
       count(*) AS copies, min(id) AS first_id
FROM mdl_stats_user_monthly
GROUP BY courseid, userid, roleid, timeend, statsreads, statswrites, stattype HAVING count(*) > 1
UNION ALL
SELECT 'weekly', courseid, userid, roleid, timeend, statsreads, statswrites, stattype, count(*), min(id)
FROM mdl_stats_user_weekly
GROUP BY courseid, userid, roleid, timeend, statsreads, statswrites, stattype HAVING count(*) > 1
