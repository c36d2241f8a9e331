-- Rows and sprinkler heads per extinguishing-system presence and performance.
SELECT automatic_extinguishing_system_present, automatic_extinguishing_system_performance,
       COUNT(*) AS rows,
       CAST(COALESCE(SUM(number_of_sprinkler_heads_operating), 0) AS BIGINT) AS heads,
       AVG(number_of_sprinkler_heads_operating) AS mean_heads
FROM lake_incidents WHERE automatic_extinguishing_system_present IS NOT NULL GROUP BY 1, 2
