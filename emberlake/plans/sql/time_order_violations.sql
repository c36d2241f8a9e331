-- Rows and violated time checks.
WITH t AS (SELECT id, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS a, CASE WHEN regexp_matches(arrival_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS r, CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS c,
                  CASE WHEN regexp_matches(substr(incident_date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(incident_date, 1, 10) AS DATE) END AS d FROM incident_rows)
SELECT id, 'arrival_before_alarm' AS violation FROM t WHERE r < a
UNION ALL SELECT id, 'close_before_arrival' FROM t WHERE c < r
UNION ALL SELECT id, 'close_before_alarm' FROM t WHERE c < a
UNION ALL SELECT id, 'alarm_day_differs' FROM t WHERE d <> CAST(a AS DATE)
