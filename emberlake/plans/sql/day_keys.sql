-- Each incident_date text with its day key and the calendar day it names.
SELECT incident_date, substr(incident_date, 1, 10) AS day_key, CASE WHEN regexp_matches(substr(incident_date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(incident_date, 1, 10) AS DATE) END AS day,
       COUNT(*) AS rows
FROM incident_rows GROUP BY incident_date
