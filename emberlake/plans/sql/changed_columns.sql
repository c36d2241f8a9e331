-- For ids with one distinct source row and one different stored row: the fields that differ.
WITH source AS (SELECT * FROM (SELECT CASE WHEN regexp_matches(incident_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(incident_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS incident_number,
       CASE WHEN regexp_matches(exposure_number, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(exposure_number, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS exposure_number,
       id,
       address,
       incident_date,
       call_number,
       alarm_dttm,
       arrival_dttm,
       close_dttm,
       city,
       zipcode,
       NULLIF(battalion, '') AS battalion,
       station_area,
       box,
       CASE WHEN regexp_matches(suppression_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS suppression_units,
       CASE WHEN regexp_matches(suppression_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(suppression_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS suppression_personnel,
       CASE WHEN regexp_matches(ems_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS ems_units,
       CASE WHEN regexp_matches(ems_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(ems_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS ems_personnel,
       CASE WHEN regexp_matches(other_units, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_units, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS other_units,
       CASE WHEN regexp_matches(other_personnel, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(other_personnel, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS other_personnel,
       first_unit_on_scene,
       CASE WHEN regexp_matches(fire_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS fire_fatalities,
       CASE WHEN regexp_matches(fire_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(fire_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS fire_injuries,
       CASE WHEN regexp_matches(civilian_fatalities, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_fatalities, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS civilian_fatalities,
       CASE WHEN regexp_matches(civilian_injuries, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(civilian_injuries, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS civilian_injuries,
       CASE WHEN regexp_matches(number_of_alarms, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_alarms, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_alarms,
       primary_situation,
       mutual_aid,
       action_taken_primary,
       action_taken_secondary,
       action_taken_other,
       detector_alerted_occupants,
       property_use,
       area_of_fire_origin,
       ignition_cause,
       ignition_factor_primary,
       ignition_factor_secondary,
       heat_source,
       item_first_ignited,
       human_factors_associated_with_ignition,
       structure_type,
       structure_status,
       CASE WHEN regexp_matches(floor_of_fire_origin, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(floor_of_fire_origin, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS floor_of_fire_origin,
       fire_spread,
       no_flame_spead,
       CASE WHEN regexp_matches(number_of_floors_with_minimum_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_minimum_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_floors_with_minimum_damage,
       CASE WHEN regexp_matches(number_of_floors_with_significant_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_significant_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_floors_with_significant_damage,
       CASE WHEN regexp_matches(number_of_floors_with_heavy_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_heavy_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_floors_with_heavy_damage,
       CASE WHEN regexp_matches(number_of_floors_with_extreme_damage, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_floors_with_extreme_damage, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_floors_with_extreme_damage,
       detectors_present,
       detector_type,
       detector_operation,
       detector_effectiveness,
       detector_failure_reason,
       automatic_extinguishing_system_present,
       automatic_extinguishing_system_type,
       automatic_extinguishing_system_performance,
       automatic_extinguishing_system_failure_reason,
       CASE WHEN regexp_matches(number_of_sprinkler_heads_operating, '^\s*[+-]?\.\d*\s*$') THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(number_of_sprinkler_heads_operating, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER) END AS number_of_sprinkler_heads_operating,
       supervisor_district,
       NULLIF(neighborhood_district, '') AS neighborhood_district,
       point,
       CASE WHEN regexp_matches(substr(incident_date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(incident_date, 1, 10) AS DATE) END AS incident_day
FROM incident_rows) WHERE incident_day IS NOT NULL),
tagged AS (
  SELECT incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point, SUM(src) AS src, SUM(dst) AS dst FROM (
    SELECT incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point, 1 AS src, 0 AS dst FROM source
    UNION ALL SELECT incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point, 0 AS src, 1 AS dst FROM lake_incidents)
  GROUP BY incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point),
sides AS (SELECT id, src, dst, struct_pack(incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point) AS r FROM tagged),
pairs AS (
  SELECT id, any_value(r) FILTER (WHERE src > 0) AS a, any_value(r) FILTER (WHERE dst > 0) AS b
  FROM sides GROUP BY id
  HAVING COUNT(*) FILTER (WHERE src > 0) = 1 AND COUNT(*) FILTER (WHERE dst > 0) = 1
     AND COUNT(*) FILTER (WHERE src > 0 AND dst > 0) = 0)
SELECT id, 'incident_number' AS column_name FROM pairs WHERE a.incident_number IS DISTINCT FROM b.incident_number
UNION ALL SELECT id, 'exposure_number' AS column_name FROM pairs WHERE a.exposure_number IS DISTINCT FROM b.exposure_number
UNION ALL SELECT id, 'id' AS column_name FROM pairs WHERE a.id IS DISTINCT FROM b.id
UNION ALL SELECT id, 'address' AS column_name FROM pairs WHERE a.address IS DISTINCT FROM b.address
UNION ALL SELECT id, 'incident_date' AS column_name FROM pairs WHERE a.incident_date IS DISTINCT FROM b.incident_date
UNION ALL SELECT id, 'call_number' AS column_name FROM pairs WHERE a.call_number IS DISTINCT FROM b.call_number
UNION ALL SELECT id, 'alarm_dttm' AS column_name FROM pairs WHERE a.alarm_dttm IS DISTINCT FROM b.alarm_dttm
UNION ALL SELECT id, 'arrival_dttm' AS column_name FROM pairs WHERE a.arrival_dttm IS DISTINCT FROM b.arrival_dttm
UNION ALL SELECT id, 'close_dttm' AS column_name FROM pairs WHERE a.close_dttm IS DISTINCT FROM b.close_dttm
UNION ALL SELECT id, 'city' AS column_name FROM pairs WHERE a.city IS DISTINCT FROM b.city
UNION ALL SELECT id, 'zipcode' AS column_name FROM pairs WHERE a.zipcode IS DISTINCT FROM b.zipcode
UNION ALL SELECT id, 'battalion' AS column_name FROM pairs WHERE a.battalion IS DISTINCT FROM b.battalion
UNION ALL SELECT id, 'station_area' AS column_name FROM pairs WHERE a.station_area IS DISTINCT FROM b.station_area
UNION ALL SELECT id, 'box' AS column_name FROM pairs WHERE a.box IS DISTINCT FROM b.box
UNION ALL SELECT id, 'suppression_units' AS column_name FROM pairs WHERE a.suppression_units IS DISTINCT FROM b.suppression_units
UNION ALL SELECT id, 'suppression_personnel' AS column_name FROM pairs WHERE a.suppression_personnel IS DISTINCT FROM b.suppression_personnel
UNION ALL SELECT id, 'ems_units' AS column_name FROM pairs WHERE a.ems_units IS DISTINCT FROM b.ems_units
UNION ALL SELECT id, 'ems_personnel' AS column_name FROM pairs WHERE a.ems_personnel IS DISTINCT FROM b.ems_personnel
UNION ALL SELECT id, 'other_units' AS column_name FROM pairs WHERE a.other_units IS DISTINCT FROM b.other_units
UNION ALL SELECT id, 'other_personnel' AS column_name FROM pairs WHERE a.other_personnel IS DISTINCT FROM b.other_personnel
UNION ALL SELECT id, 'first_unit_on_scene' AS column_name FROM pairs WHERE a.first_unit_on_scene IS DISTINCT FROM b.first_unit_on_scene
UNION ALL SELECT id, 'fire_fatalities' AS column_name FROM pairs WHERE a.fire_fatalities IS DISTINCT FROM b.fire_fatalities
UNION ALL SELECT id, 'fire_injuries' AS column_name FROM pairs WHERE a.fire_injuries IS DISTINCT FROM b.fire_injuries
UNION ALL SELECT id, 'civilian_fatalities' AS column_name FROM pairs WHERE a.civilian_fatalities IS DISTINCT FROM b.civilian_fatalities
UNION ALL SELECT id, 'civilian_injuries' AS column_name FROM pairs WHERE a.civilian_injuries IS DISTINCT FROM b.civilian_injuries
UNION ALL SELECT id, 'number_of_alarms' AS column_name FROM pairs WHERE a.number_of_alarms IS DISTINCT FROM b.number_of_alarms
UNION ALL SELECT id, 'primary_situation' AS column_name FROM pairs WHERE a.primary_situation IS DISTINCT FROM b.primary_situation
UNION ALL SELECT id, 'mutual_aid' AS column_name FROM pairs WHERE a.mutual_aid IS DISTINCT FROM b.mutual_aid
UNION ALL SELECT id, 'action_taken_primary' AS column_name FROM pairs WHERE a.action_taken_primary IS DISTINCT FROM b.action_taken_primary
UNION ALL SELECT id, 'action_taken_secondary' AS column_name FROM pairs WHERE a.action_taken_secondary IS DISTINCT FROM b.action_taken_secondary
UNION ALL SELECT id, 'action_taken_other' AS column_name FROM pairs WHERE a.action_taken_other IS DISTINCT FROM b.action_taken_other
UNION ALL SELECT id, 'detector_alerted_occupants' AS column_name FROM pairs WHERE a.detector_alerted_occupants IS DISTINCT FROM b.detector_alerted_occupants
UNION ALL SELECT id, 'property_use' AS column_name FROM pairs WHERE a.property_use IS DISTINCT FROM b.property_use
UNION ALL SELECT id, 'area_of_fire_origin' AS column_name FROM pairs WHERE a.area_of_fire_origin IS DISTINCT FROM b.area_of_fire_origin
UNION ALL SELECT id, 'ignition_cause' AS column_name FROM pairs WHERE a.ignition_cause IS DISTINCT FROM b.ignition_cause
UNION ALL SELECT id, 'ignition_factor_primary' AS column_name FROM pairs WHERE a.ignition_factor_primary IS DISTINCT FROM b.ignition_factor_primary
UNION ALL SELECT id, 'ignition_factor_secondary' AS column_name FROM pairs WHERE a.ignition_factor_secondary IS DISTINCT FROM b.ignition_factor_secondary
UNION ALL SELECT id, 'heat_source' AS column_name FROM pairs WHERE a.heat_source IS DISTINCT FROM b.heat_source
UNION ALL SELECT id, 'item_first_ignited' AS column_name FROM pairs WHERE a.item_first_ignited IS DISTINCT FROM b.item_first_ignited
UNION ALL SELECT id, 'human_factors_associated_with_ignition' AS column_name FROM pairs WHERE a.human_factors_associated_with_ignition IS DISTINCT FROM b.human_factors_associated_with_ignition
UNION ALL SELECT id, 'structure_type' AS column_name FROM pairs WHERE a.structure_type IS DISTINCT FROM b.structure_type
UNION ALL SELECT id, 'structure_status' AS column_name FROM pairs WHERE a.structure_status IS DISTINCT FROM b.structure_status
UNION ALL SELECT id, 'floor_of_fire_origin' AS column_name FROM pairs WHERE a.floor_of_fire_origin IS DISTINCT FROM b.floor_of_fire_origin
UNION ALL SELECT id, 'fire_spread' AS column_name FROM pairs WHERE a.fire_spread IS DISTINCT FROM b.fire_spread
UNION ALL SELECT id, 'no_flame_spead' AS column_name FROM pairs WHERE a.no_flame_spead IS DISTINCT FROM b.no_flame_spead
UNION ALL SELECT id, 'number_of_floors_with_minimum_damage' AS column_name FROM pairs WHERE a.number_of_floors_with_minimum_damage IS DISTINCT FROM b.number_of_floors_with_minimum_damage
UNION ALL SELECT id, 'number_of_floors_with_significant_damage' AS column_name FROM pairs WHERE a.number_of_floors_with_significant_damage IS DISTINCT FROM b.number_of_floors_with_significant_damage
UNION ALL SELECT id, 'number_of_floors_with_heavy_damage' AS column_name FROM pairs WHERE a.number_of_floors_with_heavy_damage IS DISTINCT FROM b.number_of_floors_with_heavy_damage
UNION ALL SELECT id, 'number_of_floors_with_extreme_damage' AS column_name FROM pairs WHERE a.number_of_floors_with_extreme_damage IS DISTINCT FROM b.number_of_floors_with_extreme_damage
UNION ALL SELECT id, 'detectors_present' AS column_name FROM pairs WHERE a.detectors_present IS DISTINCT FROM b.detectors_present
UNION ALL SELECT id, 'detector_type' AS column_name FROM pairs WHERE a.detector_type IS DISTINCT FROM b.detector_type
UNION ALL SELECT id, 'detector_operation' AS column_name FROM pairs WHERE a.detector_operation IS DISTINCT FROM b.detector_operation
UNION ALL SELECT id, 'detector_effectiveness' AS column_name FROM pairs WHERE a.detector_effectiveness IS DISTINCT FROM b.detector_effectiveness
UNION ALL SELECT id, 'detector_failure_reason' AS column_name FROM pairs WHERE a.detector_failure_reason IS DISTINCT FROM b.detector_failure_reason
UNION ALL SELECT id, 'automatic_extinguishing_system_present' AS column_name FROM pairs WHERE a.automatic_extinguishing_system_present IS DISTINCT FROM b.automatic_extinguishing_system_present
UNION ALL SELECT id, 'automatic_extinguishing_system_type' AS column_name FROM pairs WHERE a.automatic_extinguishing_system_type IS DISTINCT FROM b.automatic_extinguishing_system_type
UNION ALL SELECT id, 'automatic_extinguishing_system_performance' AS column_name FROM pairs WHERE a.automatic_extinguishing_system_performance IS DISTINCT FROM b.automatic_extinguishing_system_performance
UNION ALL SELECT id, 'automatic_extinguishing_system_failure_reason' AS column_name FROM pairs WHERE a.automatic_extinguishing_system_failure_reason IS DISTINCT FROM b.automatic_extinguishing_system_failure_reason
UNION ALL SELECT id, 'number_of_sprinkler_heads_operating' AS column_name FROM pairs WHERE a.number_of_sprinkler_heads_operating IS DISTINCT FROM b.number_of_sprinkler_heads_operating
UNION ALL SELECT id, 'supervisor_district' AS column_name FROM pairs WHERE a.supervisor_district IS DISTINCT FROM b.supervisor_district
UNION ALL SELECT id, 'neighborhood_district' AS column_name FROM pairs WHERE a.neighborhood_district IS DISTINCT FROM b.neighborhood_district
UNION ALL SELECT id, 'point' AS column_name FROM pairs WHERE a.point IS DISTINCT FROM b.point
