-- Rows and damaged floors per extent of fire spread.
SELECT fire_spread, COUNT(*) AS rows,
       CAST(COALESCE(SUM(number_of_floors_with_minimum_damage), 0) AS BIGINT) AS minimum_floors,
       CAST(COALESCE(SUM(number_of_floors_with_significant_damage), 0) AS BIGINT) AS significant_floors,
       CAST(COALESCE(SUM(number_of_floors_with_heavy_damage), 0) AS BIGINT) AS heavy_floors,
       CAST(COALESCE(SUM(number_of_floors_with_extreme_damage), 0) AS BIGINT) AS extreme_floors
FROM lake_incidents WHERE fire_spread IS NOT NULL GROUP BY 1
