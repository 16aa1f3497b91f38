-- The log landed from a stream, each id once.
SELECT DISTINCT * FROM mdl_logstore_standard_log
