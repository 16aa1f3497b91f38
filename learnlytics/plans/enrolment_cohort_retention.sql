-- Enrolments (user and course) by the month they begin, and how many are active in later months.
WITH begun AS (
    SELECT ue.userid, en.courseid, min(ue.timecreated) AS begins
    FROM mdl_user_enrolments ue JOIN mdl_enrol en ON en.id = ue.enrolid
    WHERE ue.userid <> 0 GROUP BY ALL
), cohorts AS (
    SELECT *, date_trunc('month', make_timestamp(begins * 1000000))::DATE AS cohort FROM begun
), sizes AS (
    SELECT cohort, count(*) AS enrolments FROM cohorts GROUP BY cohort
), active AS (
    SELECT DISTINCT c.cohort, c.userid, c.courseid,
           date_diff('month', c.cohort, make_timestamp(l.timecreated * 1000000)::DATE)::INT AS months_since
    FROM cohorts c JOIN mdl_logstore_standard_log l
      ON l.userid = c.userid AND l.courseid = c.courseid AND l.timecreated >= c.begins
)
SELECT cohort, months_since, enrolments, count(*) AS active, count(*) / enrolments AS retention
FROM active JOIN sizes USING (cohort) GROUP BY cohort, months_since, enrolments
