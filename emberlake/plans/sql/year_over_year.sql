-- Yearly rows per battalion over every year in range, with the relative change.
WITH b AS (SELECT year(MIN(incident_day)) AS lo, year(MAX(incident_day)) AS hi FROM lake_incidents),
y AS (SELECT CAST(x AS INTEGER) AS year FROM b, range(b.lo, b.hi + 1) t(x)),
d AS (SELECT DISTINCT battalion FROM lake_incidents),
c AS (SELECT battalion, CAST(year(incident_day) AS INTEGER) AS year, COUNT(*) AS rows FROM lake_incidents GROUP BY 1, 2),
g AS (SELECT d.battalion, y.year, COALESCE(c.rows, 0) AS rows
      FROM d CROSS JOIN y LEFT JOIN c ON c.battalion IS NOT DISTINCT FROM d.battalion AND c.year = y.year)
SELECT battalion, year, CAST(rows AS BIGINT) AS rows, CAST(prev AS BIGINT) AS prev_rows,
       CASE WHEN prev <> 0 THEN (rows - prev) / prev END AS pct_change
FROM (SELECT *, LAG(rows) OVER (PARTITION BY battalion ORDER BY year) AS prev FROM g)
