-- The event log with each id once.
SELECT DISTINCT * FROM mdl_logstore_standard_log
