-- The ten property uses with the most fire rows.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, property_use COLLATE "C" ASC) AS INTEGER) AS rank, property_use, rows
FROM (SELECT property_use, COUNT(*) AS rows FROM lake_incidents
      WHERE starts_with(regexp_replace(primary_situation, '^\s+|\s+$', '', 'g'), '1') AND property_use IS NOT NULL
      GROUP BY 1)
QUALIFY rank <= 10
