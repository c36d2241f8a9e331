-- Stored rows by weekday (1 = Monday) and hour of the alarm.
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, COUNT(*) AS rows
FROM (SELECT CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS t FROM lake_incidents)
WHERE t IS NOT NULL GROUP BY 1, 2
