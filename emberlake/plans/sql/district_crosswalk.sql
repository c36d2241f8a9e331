-- Rows per supervisor and neighborhood district pair, and share of the neighborhood.
SELECT supervisor_district, neighborhood_district, rows,
       rows / SUM(rows) OVER (PARTITION BY neighborhood_district) AS share
FROM (SELECT supervisor_district, neighborhood_district, COUNT(*) AS rows FROM lake_incidents GROUP BY 1, 2)
