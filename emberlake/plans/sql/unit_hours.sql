-- Units times hours open per battalion and month.
SELECT battalion, month_start, COUNT(*) AS n, SUM(units * h) AS unit_hours
FROM (SELECT battalion, CAST(date_trunc('month', incident_day) AS DATE) AS month_start,
             CAST(COALESCE(suppression_units, 0) + COALESCE(ems_units, 0) + COALESCE(other_units, 0) AS DOUBLE) AS units,
             (epoch_ms(c) - epoch_ms(a)) / 3600000.0 AS h
      FROM (SELECT *, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS a, CASE WHEN regexp_matches(close_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(close_dttm, 'T', ' ') AS TIMESTAMP) END AS c FROM lake_incidents))
WHERE h >= 0 GROUP BY 1, 2
