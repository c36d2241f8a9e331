-- Each district's share of the month's stored rows.
SELECT month_start, neighborhood_district, rows,
       rows / SUM(rows) OVER (PARTITION BY month_start) AS share
FROM (SELECT CAST(date_trunc('month', incident_day) AS DATE) AS month_start, neighborhood_district,
             COUNT(*) AS rows
      FROM lake_incidents GROUP BY 1, 2)
