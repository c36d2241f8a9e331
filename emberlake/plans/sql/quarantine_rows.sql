-- Source rows without a readable day.
SELECT id, incident_date, 'no_day' AS reason FROM incident_rows
WHERE CASE WHEN regexp_matches(substr(incident_date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(incident_date, 1, 10) AS DATE) END IS NULL
