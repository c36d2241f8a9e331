-- Monthly rows per district over every month in range, with the change from the month before.
WITH b AS (SELECT CAST(date_trunc('month', MIN(incident_day)) AS DATE) AS lo,
                  CAST(date_trunc('month', MAX(incident_day)) AS DATE) AS hi FROM lake_incidents),
m AS (SELECT CAST(x AS DATE) AS month_start FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(x)),
d AS (SELECT DISTINCT neighborhood_district FROM lake_incidents),
c AS (SELECT neighborhood_district, CAST(date_trunc('month', incident_day) AS DATE) AS month_start, COUNT(*) AS rows
      FROM lake_incidents GROUP BY 1, 2),
g AS (SELECT d.neighborhood_district, m.month_start, COALESCE(c.rows, 0) AS rows
      FROM d CROSS JOIN m LEFT JOIN c ON c.neighborhood_district IS NOT DISTINCT FROM d.neighborhood_district
                                      AND c.month_start = m.month_start)
SELECT neighborhood_district, month_start, CAST(rows AS BIGINT) AS rows,
       CAST(LAG(rows) OVER (PARTITION BY neighborhood_district ORDER BY month_start) AS BIGINT) AS prev_rows,
       CAST(rows - LAG(rows) OVER (PARTITION BY neighborhood_district ORDER BY month_start) AS BIGINT) AS change
FROM g
