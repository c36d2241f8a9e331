-- Ids whose source and stored rows differ as multisets.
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
  GROUP BY incident_number, exposure_number, id, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, action_taken_secondary, action_taken_other, detector_alerted_occupants, property_use, area_of_fire_origin, ignition_cause, ignition_factor_primary, ignition_factor_secondary, heat_source, item_first_ignited, human_factors_associated_with_ignition, structure_type, structure_status, floor_of_fire_origin, fire_spread, no_flame_spead, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, detectors_present, detector_type, detector_operation, detector_effectiveness, detector_failure_reason, automatic_extinguishing_system_present, automatic_extinguishing_system_type, automatic_extinguishing_system_performance, automatic_extinguishing_system_failure_reason, number_of_sprinkler_heads_operating, supervisor_district, neighborhood_district, point)
SELECT id, CASE WHEN SUM(dst) = 0 THEN 'only_source' WHEN SUM(src) = 0 THEN 'only_stored' ELSE 'changed' END AS status,
       CAST(SUM(src) AS BIGINT) AS source_rows, CAST(SUM(dst) AS BIGINT) AS stored_rows
FROM tagged GROUP BY id HAVING bool_or(src <> dst)
