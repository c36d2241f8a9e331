-- Minutes from alarm to close per primary situation.
SELECT primary_situation, COUNT(*) AS n, AVG(m) AS mean_minutes, MAX(m) AS max_minutes
FROM (SELECT primary_situation, (epoch_ms(c) - epoch_ms(a)) / 60000.0 AS m
      FROM (SELECT primary_situation, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS a, CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS c FROM lake_incidents))
WHERE m >= 0 GROUP BY 1
