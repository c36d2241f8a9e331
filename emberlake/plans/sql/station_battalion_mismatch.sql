-- Source rows whose cleaned battalion differs from their station area's.
WITH r AS (
  SELECT CASE WHEN regexp_replace(station_area, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN regexp_matches(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), '^\d+$') AND length(regexp_replace(station_area, '^\s+|\s+$', '', 'g')) < 2 THEN lpad(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), 2, '0') ELSE regexp_replace(station_area, '^\s+|\s+$', '', 'g') END AS station_area, NULLIF(upper(regexp_replace(battalion, '^\s+|\s+$', '', 'g')), '') AS battalion
  FROM incident_rows)
SELECT r.station_area, r.battalion, s.battalion AS station_battalion, COUNT(*) AS rows
FROM r LEFT JOIN fire_stations s ON s.station_area = r.station_area
WHERE r.station_area IS NOT NULL AND r.battalion IS NOT NULL
  AND (s.battalion IS NULL OR s.battalion <> r.battalion)
GROUP BY 1, 2, 3
