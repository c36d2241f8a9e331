-- Per first unit on scene: rows, rows with a response time, and the mean.
SELECT first_unit_on_scene, COUNT(*) AS rows, COUNT(m) FILTER (WHERE m >= 0) AS n,
       AVG(m) FILTER (WHERE m >= 0) AS mean_minutes
FROM (SELECT first_unit_on_scene, (epoch_ms(r) - epoch_ms(a)) / 60000.0 AS m
      FROM (SELECT first_unit_on_scene, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS a, CASE WHEN regexp_matches(arrival_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS r
            FROM lake_incidents))
WHERE first_unit_on_scene IS NOT NULL GROUP BY 1
