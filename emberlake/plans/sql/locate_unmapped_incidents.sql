-- A location for each row without a usable point: its address's median, else its station's point.
WITH p AS (SELECT id, NULLIF(upper(regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS place,
                  CASE WHEN regexp_matches(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), '^\d$') THEN '0' || regexp_replace(station_area, '^\s+|\s+$', '', 'g') ELSE regexp_replace(station_area, '^\s+|\s+$', '', 'g') END AS area,
                  CASE WHEN regexp_matches(point.coordinates[1], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[1]) AS DOUBLE) END AS lon,
                  CASE WHEN regexp_matches(point.coordinates[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[2]) AS DOUBLE) END AS lat,
                  len(point.coordinates) AS n
           FROM lake_incidents),
r AS (SELECT *, COALESCE(n = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0), FALSE) AS mapped FROM p),
known AS (SELECT place, median(lon) AS lon, median(lat) AS lat FROM r WHERE mapped AND place IS NOT NULL GROUP BY place),
s AS (SELECT station_area, longitude, latitude FROM fire_stations WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT r.id, COALESCE(known.lon, s.longitude) AS longitude, COALESCE(known.lat, s.latitude) AS latitude,
       CASE WHEN known.lon IS NOT NULL THEN 'address' WHEN s.longitude IS NOT NULL THEN 'station' ELSE 'none' END AS source
FROM r LEFT JOIN known ON known.place = r.place LEFT JOIN s ON s.station_area = r.area
WHERE NOT r.mapped
