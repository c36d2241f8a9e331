-- One row per incident number, rolling up its exposure rows.
SELECT incident_number, COUNT(*) AS rows, COUNT(DISTINCT exposure_number) AS exposures,
       MIN(incident_day) AS first_day, MIN(CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END) AS first_alarm,
       CAST(COALESCE(SUM(suppression_units), 0) AS BIGINT) AS suppression_units,
       CAST(COALESCE(SUM(civilian_injuries), 0) AS BIGINT) AS civilian_injuries,
       MAX(number_of_alarms) AS max_alarms
FROM lake_incidents WHERE incident_number IS NOT NULL GROUP BY incident_number
