-- Daily totals per cleaned district and battalion, summed from the source alone.
SELECT CASE WHEN regexp_matches(substr(incident_date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(incident_date, 1, 10) AS DATE) END AS incident_day,
       NULLIF(regexp_replace(regexp_replace(neighborhood_district, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS district,
       NULLIF(upper(regexp_replace(battalion, '^\s+|\s+$', '', 'g')), '') AS battalion,
       COUNT(*) AS rows,
       COALESCE(SUM(CASE WHEN regexp_matches(suppression_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS suppression_units,
       COALESCE(SUM(CASE WHEN regexp_matches(suppression_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS suppression_personnel,
       COALESCE(SUM(CASE WHEN regexp_matches(ems_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS ems_units,
       COALESCE(SUM(CASE WHEN regexp_matches(ems_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS ems_personnel,
       COALESCE(SUM(CASE WHEN regexp_matches(other_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS other_units,
       COALESCE(SUM(CASE WHEN regexp_matches(other_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS other_personnel,
       COALESCE(SUM(CASE WHEN regexp_matches(fire_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS fire_fatalities,
       COALESCE(SUM(CASE WHEN regexp_matches(fire_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS fire_injuries,
       COALESCE(SUM(CASE WHEN regexp_matches(civilian_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS civilian_fatalities,
       COALESCE(SUM(CASE WHEN regexp_matches(civilian_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END), 0) AS civilian_injuries
FROM incident_rows GROUP BY 1, 2, 3 HAVING incident_day IS NOT NULL
