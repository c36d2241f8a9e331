-- Distance from each usable point to its own station and to the nearest station (all pairs).
WITH p AS (SELECT row_number() OVER () AS rn, id, station_area, CASE WHEN regexp_matches(point.coordinates[1], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[1]) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(point.coordinates[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[2]) AS DOUBLE) END AS lat, len(point.coordinates) AS n
           FROM lake_incidents),
u AS (SELECT * FROM p WHERE n = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)),
s AS (SELECT station_area, latitude, longitude FROM fire_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT u.rn, s.station_area, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(u.lon)) / 2), 2)))) AS km FROM u CROSS JOIN s),
best AS (SELECT rn, arg_min(station_area, (km, station_area)) AS nearest_station_area, MIN(km) AS nearest_km FROM d GROUP BY rn)
SELECT u.id,
       (SELECT 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude) - radians(u.lat)) / 2), 2) + cos(radians(u.lat)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(u.lon)) / 2), 2)))) FROM s
        WHERE s.station_area = (SELECT CASE WHEN regexp_replace(p.station_area, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN regexp_matches(regexp_replace(p.station_area, '^\s+|\s+$', '', 'g'), '^\d+$') AND length(regexp_replace(p.station_area, '^\s+|\s+$', '', 'g')) < 2 THEN lpad(regexp_replace(p.station_area, '^\s+|\s+$', '', 'g'), 2, '0') ELSE regexp_replace(p.station_area, '^\s+|\s+$', '', 'g') END FROM u AS p WHERE p.rn = u.rn)) AS own_km,
       best.nearest_station_area, best.nearest_km
FROM u JOIN best USING (rn)
