-- Distinct day keys of the source, null included.
SELECT DISTINCT substr(incident_date, 1, 10) AS day_key FROM incident_rows
