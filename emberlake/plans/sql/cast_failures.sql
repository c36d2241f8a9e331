-- Per integer field: failed reads, distinct failed texts, and reads that drop a fraction.
SELECT 'incident_number' AS column_name,
  COUNT(*) FILTER (WHERE incident_number IS NOT NULL AND (CASE WHEN regexp_matches(incident_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(incident_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT incident_number) FILTER (WHERE incident_number IS NOT NULL AND (CASE WHEN regexp_matches(incident_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(incident_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(incident_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(incident_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(incident_number, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'exposure_number' AS column_name,
  COUNT(*) FILTER (WHERE exposure_number IS NOT NULL AND (CASE WHEN regexp_matches(exposure_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(exposure_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT exposure_number) FILTER (WHERE exposure_number IS NOT NULL AND (CASE WHEN regexp_matches(exposure_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(exposure_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(exposure_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(exposure_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(exposure_number, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'suppression_units' AS column_name,
  COUNT(*) FILTER (WHERE suppression_units IS NOT NULL AND (CASE WHEN regexp_matches(suppression_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT suppression_units) FILTER (WHERE suppression_units IS NOT NULL AND (CASE WHEN regexp_matches(suppression_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(suppression_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(suppression_units, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'suppression_personnel' AS column_name,
  COUNT(*) FILTER (WHERE suppression_personnel IS NOT NULL AND (CASE WHEN regexp_matches(suppression_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT suppression_personnel) FILTER (WHERE suppression_personnel IS NOT NULL AND (CASE WHEN regexp_matches(suppression_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(suppression_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(suppression_personnel, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'ems_units' AS column_name,
  COUNT(*) FILTER (WHERE ems_units IS NOT NULL AND (CASE WHEN regexp_matches(ems_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT ems_units) FILTER (WHERE ems_units IS NOT NULL AND (CASE WHEN regexp_matches(ems_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(ems_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(ems_units, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'ems_personnel' AS column_name,
  COUNT(*) FILTER (WHERE ems_personnel IS NOT NULL AND (CASE WHEN regexp_matches(ems_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT ems_personnel) FILTER (WHERE ems_personnel IS NOT NULL AND (CASE WHEN regexp_matches(ems_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(ems_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(ems_personnel, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'other_units' AS column_name,
  COUNT(*) FILTER (WHERE other_units IS NOT NULL AND (CASE WHEN regexp_matches(other_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT other_units) FILTER (WHERE other_units IS NOT NULL AND (CASE WHEN regexp_matches(other_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(other_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(other_units, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'other_personnel' AS column_name,
  COUNT(*) FILTER (WHERE other_personnel IS NOT NULL AND (CASE WHEN regexp_matches(other_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT other_personnel) FILTER (WHERE other_personnel IS NOT NULL AND (CASE WHEN regexp_matches(other_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(other_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(other_personnel, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'fire_fatalities' AS column_name,
  COUNT(*) FILTER (WHERE fire_fatalities IS NOT NULL AND (CASE WHEN regexp_matches(fire_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT fire_fatalities) FILTER (WHERE fire_fatalities IS NOT NULL AND (CASE WHEN regexp_matches(fire_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(fire_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(fire_fatalities, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'fire_injuries' AS column_name,
  COUNT(*) FILTER (WHERE fire_injuries IS NOT NULL AND (CASE WHEN regexp_matches(fire_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT fire_injuries) FILTER (WHERE fire_injuries IS NOT NULL AND (CASE WHEN regexp_matches(fire_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(fire_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(fire_injuries, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'civilian_fatalities' AS column_name,
  COUNT(*) FILTER (WHERE civilian_fatalities IS NOT NULL AND (CASE WHEN regexp_matches(civilian_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT civilian_fatalities) FILTER (WHERE civilian_fatalities IS NOT NULL AND (CASE WHEN regexp_matches(civilian_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(civilian_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(civilian_fatalities, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'civilian_injuries' AS column_name,
  COUNT(*) FILTER (WHERE civilian_injuries IS NOT NULL AND (CASE WHEN regexp_matches(civilian_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT civilian_injuries) FILTER (WHERE civilian_injuries IS NOT NULL AND (CASE WHEN regexp_matches(civilian_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(civilian_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(civilian_injuries, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_alarms' AS column_name,
  COUNT(*) FILTER (WHERE number_of_alarms IS NOT NULL AND (CASE WHEN regexp_matches(number_of_alarms, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_alarms, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_alarms) FILTER (WHERE number_of_alarms IS NOT NULL AND (CASE WHEN regexp_matches(number_of_alarms, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_alarms, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_alarms, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_alarms, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_alarms, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'floor_of_fire_origin' AS column_name,
  COUNT(*) FILTER (WHERE floor_of_fire_origin IS NOT NULL AND (CASE WHEN regexp_matches(floor_of_fire_origin, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(floor_of_fire_origin, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT floor_of_fire_origin) FILTER (WHERE floor_of_fire_origin IS NOT NULL AND (CASE WHEN regexp_matches(floor_of_fire_origin, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(floor_of_fire_origin, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(floor_of_fire_origin, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(floor_of_fire_origin, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(floor_of_fire_origin, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_minimum_damage' AS column_name,
  COUNT(*) FILTER (WHERE number_of_floors_with_minimum_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_minimum_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_minimum_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_floors_with_minimum_damage) FILTER (WHERE number_of_floors_with_minimum_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_minimum_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_minimum_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_floors_with_minimum_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_minimum_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_floors_with_minimum_damage, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_significant_damage' AS column_name,
  COUNT(*) FILTER (WHERE number_of_floors_with_significant_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_significant_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_significant_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_floors_with_significant_damage) FILTER (WHERE number_of_floors_with_significant_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_significant_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_significant_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_floors_with_significant_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_significant_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_floors_with_significant_damage, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_heavy_damage' AS column_name,
  COUNT(*) FILTER (WHERE number_of_floors_with_heavy_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_heavy_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_heavy_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_floors_with_heavy_damage) FILTER (WHERE number_of_floors_with_heavy_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_heavy_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_heavy_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_floors_with_heavy_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_heavy_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_floors_with_heavy_damage, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_extreme_damage' AS column_name,
  COUNT(*) FILTER (WHERE number_of_floors_with_extreme_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_extreme_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_extreme_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_floors_with_extreme_damage) FILTER (WHERE number_of_floors_with_extreme_damage IS NOT NULL AND (CASE WHEN regexp_matches(number_of_floors_with_extreme_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_extreme_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_floors_with_extreme_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_extreme_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_floors_with_extreme_damage, '.')) AS rounded_rows
FROM incident_rows
UNION ALL
SELECT 'number_of_sprinkler_heads_operating' AS column_name,
  COUNT(*) FILTER (WHERE number_of_sprinkler_heads_operating IS NOT NULL AND (CASE WHEN regexp_matches(number_of_sprinkler_heads_operating, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_sprinkler_heads_operating, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS failed_rows,
  COUNT(DISTINCT number_of_sprinkler_heads_operating) FILTER (WHERE number_of_sprinkler_heads_operating IS NOT NULL AND (CASE WHEN regexp_matches(number_of_sprinkler_heads_operating, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_sprinkler_heads_operating, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NULL) AS distinct_failed,
  COUNT(*) FILTER (WHERE (CASE WHEN regexp_matches(number_of_sprinkler_heads_operating, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_sprinkler_heads_operating, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END) IS NOT NULL AND contains(number_of_sprinkler_heads_operating, '.')) AS rounded_rows
FROM incident_rows
