-- Battalions dense-ranked by stored rows within each month.
SELECT month_start, battalion, rows,
       CAST(DENSE_RANK() OVER (PARTITION BY month_start ORDER BY rows DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', incident_day) AS DATE) AS month_start, battalion, COUNT(*) AS rows
      FROM lake_incidents GROUP BY 1, 2)
