-- Each source row's point as numbers and whether it is usable.
SELECT id, lon AS longitude, lat AS latitude,
       COALESCE(n = 2 AND lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180
                AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0), false) AS valid
FROM (SELECT id, CASE WHEN regexp_matches(point.coordinates[1], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[1]) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(point.coordinates[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[2]) AS DOUBLE) END AS lat, len(point.coordinates) AS n FROM incident_rows)
