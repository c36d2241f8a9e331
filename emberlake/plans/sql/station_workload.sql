-- Rows per cleaned station area and month, dense-ranked within the month.
SELECT month_start, station_area, rows,
       CAST(DENSE_RANK() OVER (PARTITION BY month_start ORDER BY rows DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', incident_day) AS DATE) AS month_start,
             CASE WHEN regexp_replace(station_area, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN regexp_matches(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), '^\d+$') AND length(regexp_replace(station_area, '^\s+|\s+$', '', 'g')) < 2 THEN lpad(regexp_replace(station_area, '^\s+|\s+$', '', 'g'), 2, '0') ELSE regexp_replace(station_area, '^\s+|\s+$', '', 'g') END AS station_area, COUNT(*) AS rows
      FROM lake_incidents GROUP BY 1, 2)
WHERE station_area IS NOT NULL
