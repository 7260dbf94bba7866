-- The probe log with exact copies removed.
SELECT DISTINCT * FROM probe_log
