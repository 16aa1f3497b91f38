-- Forum posts created per course and user.
SELECT courseid, userid, count(DISTINCT id) AS posts, make_timestamp(max(timecreated) * 1000000) AS last_post
FROM mdl_logstore_standard_log WHERE eventname = '\mod_forum\event\post_created'
GROUP BY courseid, userid
