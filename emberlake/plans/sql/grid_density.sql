-- Rows per 0.01-degree cell for rows with a usable point.
WITH p AS (
  SELECT CASE WHEN regexp_matches(point.coordinates[1], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[1]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_matches(point.coordinates[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[2]) AS DOUBLE) END AS lat,
         len(point.coordinates) AS n
  FROM lake_incidents)
SELECT CAST(floor(lon / 0.01) AS BIGINT) AS cell_x, CAST(floor(lat / 0.01) AS BIGINT) AS cell_y, COUNT(*) AS rows
FROM p WHERE n = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
GROUP BY 1, 2
