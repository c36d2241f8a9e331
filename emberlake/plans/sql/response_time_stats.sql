-- Mean and nearest-rank p50/p90 response minutes per battalion and year.
WITH m AS (
  SELECT battalion, CAST(year(incident_day) AS INTEGER) AS year, (epoch_ms(r) - epoch_ms(a)) / 60000.0 AS minutes
  FROM (SELECT battalion, incident_day, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS a, CASE WHEN regexp_matches(arrival_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(arrival_dttm, 'T', ' ') AS TIMESTAMP) END AS r FROM lake_incidents)
), k AS (SELECT * FROM m WHERE minutes >= 0),
r AS (SELECT battalion, year, minutes,
             ROW_NUMBER() OVER (PARTITION BY battalion, year ORDER BY minutes) AS rn,
             COUNT(*) OVER (PARTITION BY battalion, year) AS n FROM k)
SELECT battalion, year, CAST(MAX(n) AS BIGINT) AS n, AVG(minutes) AS mean_minutes,
       MIN(minutes) FILTER (WHERE rn >= CEIL(0.5 * n)) AS p50_minutes,
       MIN(minutes) FILTER (WHERE rn >= CEIL(0.9 * n)) AS p90_minutes
FROM r GROUP BY 1, 2
