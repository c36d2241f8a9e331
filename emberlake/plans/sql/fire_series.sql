-- Fires joined by links of at most 48 hours and 300 m, from all pairs, followed link by link.
WITH RECURSIVE p AS (SELECT incident_number, CASE WHEN regexp_matches(alarm_dttm, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN TRY_CAST(replace(alarm_dttm, 'T', ' ') AS TIMESTAMP) END AS t,
                  CASE WHEN regexp_matches(point.coordinates[1], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[1]) AS DOUBLE) END AS lon,
                  CASE WHEN regexp_matches(point.coordinates[2], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(point.coordinates[2]) AS DOUBLE) END AS lat,
                  len(point.coordinates) AS n
           FROM lake_incidents WHERE incident_number IS NOT NULL AND starts_with(regexp_replace(primary_situation, '^\s+|\s+$', '', 'g'), '1')),
f AS MATERIALIZED (SELECT DISTINCT incident_number AS i, t, lon, lat FROM p WHERE t IS NOT NULL AND COALESCE(n = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0), FALSE)),
link AS MATERIALIZED (SELECT DISTINCT a.i AS a, b.i AS b FROM f a JOIN f b
         ON b.t BETWEEN a.t - INTERVAL 48 HOUR AND a.t + INTERVAL 48 HOUR
         WHERE 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 0.3),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b),
root AS (SELECT a AS i, MIN(b) AS series_id FROM reach GROUP BY a)
SELECT series_id, COUNT(DISTINCT i) AS incidents, MIN(t) AS first_alarm, MAX(t) AS last_alarm
FROM f JOIN root USING (i) GROUP BY series_id HAVING COUNT(DISTINCT i) >= 2
