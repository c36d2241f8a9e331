-- Canonical battalion, station area and district for every raw spelling.
SELECT battalion, station_area, neighborhood_district,
       NULLIF(upper(regexp_replace(battalion, '^\s+|\s+$', '', 'g')), '') AS clean_battalion,
       CASE WHEN regexp_replace(station_area, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN regexp_matches(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), '^\d+$') AND length(regexp_replace(station_area, '^\s+|\s+$', '', 'g')) < 2 THEN lpad(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), 2, '0') ELSE regexp_replace(station_area, '^\s+|\s+$', '', 'g') END AS clean_station_area,
       NULLIF(regexp_replace(regexp_replace(neighborhood_district, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS clean_district,
       COUNT(*) AS rows
FROM incident_rows GROUP BY 1, 2, 3
