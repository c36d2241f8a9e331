-- Each recorded ignition cause's share of the year's fires with a cause.
SELECT year, ignition_cause, rows, rows / SUM(rows) OVER (PARTITION BY year) AS share
FROM (SELECT CAST(year(incident_day) AS INTEGER) AS year, ignition_cause, COUNT(*) AS rows
      FROM lake_incidents WHERE ignition_cause IS NOT NULL GROUP BY 1, 2)
