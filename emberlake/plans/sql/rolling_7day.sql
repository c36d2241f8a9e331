-- Daily rows per district over every day in range, with a trailing seven-day total.
WITH b AS (SELECT MIN(incident_day) AS lo, MAX(incident_day) AS hi FROM lake_incidents),
days AS (SELECT CAST(x AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x)),
d AS (SELECT DISTINCT neighborhood_district FROM lake_incidents),
c AS (SELECT neighborhood_district, incident_day AS day, COUNT(*) AS rows FROM lake_incidents GROUP BY 1, 2),
g AS (SELECT d.neighborhood_district, days.day, COALESCE(c.rows, 0) AS rows
      FROM d CROSS JOIN days LEFT JOIN c ON c.neighborhood_district IS NOT DISTINCT FROM d.neighborhood_district
                                         AND c.day = days.day)
SELECT neighborhood_district, day, CAST(rows AS BIGINT) AS rows,
       CAST(SUM(rows) OVER (PARTITION BY neighborhood_district ORDER BY day
                            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_7d
FROM g
