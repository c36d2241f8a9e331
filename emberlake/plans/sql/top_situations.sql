-- The five most frequent primary situations per district.
SELECT neighborhood_district, CAST(rn AS INTEGER) AS rank, primary_situation, rows FROM (
  SELECT neighborhood_district, primary_situation, rows,
         ROW_NUMBER() OVER (PARTITION BY neighborhood_district ORDER BY rows DESC, primary_situation COLLATE "C") AS rn
  FROM (SELECT neighborhood_district, primary_situation, COUNT(*) AS rows FROM lake_incidents
        WHERE primary_situation IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 5
