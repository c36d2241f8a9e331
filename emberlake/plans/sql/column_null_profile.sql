-- Per field: all rows, null rows and blank rows of the source.
SELECT 'incident_number' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE incident_number IS NULL) AS null_rows, COUNT(*) FILTER (WHERE incident_number IS NOT NULL AND regexp_matches(incident_number, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'exposure_number' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE exposure_number IS NULL) AS null_rows, COUNT(*) FILTER (WHERE exposure_number IS NOT NULL AND regexp_matches(exposure_number, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE id IS NULL) AS null_rows, COUNT(*) FILTER (WHERE id IS NOT NULL AND regexp_matches(id, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'address' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE address IS NULL) AS null_rows, COUNT(*) FILTER (WHERE address IS NOT NULL AND regexp_matches(address, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'incident_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE incident_date IS NULL) AS null_rows, COUNT(*) FILTER (WHERE incident_date IS NOT NULL AND regexp_matches(incident_date, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'call_number' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE call_number IS NULL) AS null_rows, COUNT(*) FILTER (WHERE call_number IS NOT NULL AND regexp_matches(call_number, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'alarm_dttm' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE alarm_dttm IS NULL) AS null_rows, COUNT(*) FILTER (WHERE alarm_dttm IS NOT NULL AND regexp_matches(alarm_dttm, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'arrival_dttm' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE arrival_dttm IS NULL) AS null_rows, COUNT(*) FILTER (WHERE arrival_dttm IS NOT NULL AND regexp_matches(arrival_dttm, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'close_dttm' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE close_dttm IS NULL) AS null_rows, COUNT(*) FILTER (WHERE close_dttm IS NOT NULL AND regexp_matches(close_dttm, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'city' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE city IS NULL) AS null_rows, COUNT(*) FILTER (WHERE city IS NOT NULL AND regexp_matches(city, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'zipcode' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE zipcode IS NULL) AS null_rows, COUNT(*) FILTER (WHERE zipcode IS NOT NULL AND regexp_matches(zipcode, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'battalion' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE battalion IS NULL) AS null_rows, COUNT(*) FILTER (WHERE battalion IS NOT NULL AND regexp_matches(battalion, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'station_area' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE station_area IS NULL) AS null_rows, COUNT(*) FILTER (WHERE station_area IS NOT NULL AND regexp_matches(station_area, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'box' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE box IS NULL) AS null_rows, COUNT(*) FILTER (WHERE box IS NOT NULL AND regexp_matches(box, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'suppression_units' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE suppression_units IS NULL) AS null_rows, COUNT(*) FILTER (WHERE suppression_units IS NOT NULL AND regexp_matches(suppression_units, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'suppression_personnel' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE suppression_personnel IS NULL) AS null_rows, COUNT(*) FILTER (WHERE suppression_personnel IS NOT NULL AND regexp_matches(suppression_personnel, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'ems_units' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ems_units IS NULL) AS null_rows, COUNT(*) FILTER (WHERE ems_units IS NOT NULL AND regexp_matches(ems_units, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'ems_personnel' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ems_personnel IS NULL) AS null_rows, COUNT(*) FILTER (WHERE ems_personnel IS NOT NULL AND regexp_matches(ems_personnel, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'other_units' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE other_units IS NULL) AS null_rows, COUNT(*) FILTER (WHERE other_units IS NOT NULL AND regexp_matches(other_units, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'other_personnel' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE other_personnel IS NULL) AS null_rows, COUNT(*) FILTER (WHERE other_personnel IS NOT NULL AND regexp_matches(other_personnel, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'first_unit_on_scene' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE first_unit_on_scene IS NULL) AS null_rows, COUNT(*) FILTER (WHERE first_unit_on_scene IS NOT NULL AND regexp_matches(first_unit_on_scene, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'fire_fatalities' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE fire_fatalities IS NULL) AS null_rows, COUNT(*) FILTER (WHERE fire_fatalities IS NOT NULL AND regexp_matches(fire_fatalities, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'fire_injuries' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE fire_injuries IS NULL) AS null_rows, COUNT(*) FILTER (WHERE fire_injuries IS NOT NULL AND regexp_matches(fire_injuries, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'civilian_fatalities' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE civilian_fatalities IS NULL) AS null_rows, COUNT(*) FILTER (WHERE civilian_fatalities IS NOT NULL AND regexp_matches(civilian_fatalities, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'civilian_injuries' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE civilian_injuries IS NULL) AS null_rows, COUNT(*) FILTER (WHERE civilian_injuries IS NOT NULL AND regexp_matches(civilian_injuries, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_alarms' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_alarms IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_alarms IS NOT NULL AND regexp_matches(number_of_alarms, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'primary_situation' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE primary_situation IS NULL) AS null_rows, COUNT(*) FILTER (WHERE primary_situation IS NOT NULL AND regexp_matches(primary_situation, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'mutual_aid' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE mutual_aid IS NULL) AS null_rows, COUNT(*) FILTER (WHERE mutual_aid IS NOT NULL AND regexp_matches(mutual_aid, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'action_taken_primary' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE action_taken_primary IS NULL) AS null_rows, COUNT(*) FILTER (WHERE action_taken_primary IS NOT NULL AND regexp_matches(action_taken_primary, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'action_taken_secondary' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE action_taken_secondary IS NULL) AS null_rows, COUNT(*) FILTER (WHERE action_taken_secondary IS NOT NULL AND regexp_matches(action_taken_secondary, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'action_taken_other' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE action_taken_other IS NULL) AS null_rows, COUNT(*) FILTER (WHERE action_taken_other IS NOT NULL AND regexp_matches(action_taken_other, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detector_alerted_occupants' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detector_alerted_occupants IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detector_alerted_occupants IS NOT NULL AND regexp_matches(detector_alerted_occupants, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'property_use' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE property_use IS NULL) AS null_rows, COUNT(*) FILTER (WHERE property_use IS NOT NULL AND regexp_matches(property_use, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'area_of_fire_origin' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE area_of_fire_origin IS NULL) AS null_rows, COUNT(*) FILTER (WHERE area_of_fire_origin IS NOT NULL AND regexp_matches(area_of_fire_origin, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'ignition_cause' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ignition_cause IS NULL) AS null_rows, COUNT(*) FILTER (WHERE ignition_cause IS NOT NULL AND regexp_matches(ignition_cause, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'ignition_factor_primary' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ignition_factor_primary IS NULL) AS null_rows, COUNT(*) FILTER (WHERE ignition_factor_primary IS NOT NULL AND regexp_matches(ignition_factor_primary, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'ignition_factor_secondary' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ignition_factor_secondary IS NULL) AS null_rows, COUNT(*) FILTER (WHERE ignition_factor_secondary IS NOT NULL AND regexp_matches(ignition_factor_secondary, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'heat_source' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE heat_source IS NULL) AS null_rows, COUNT(*) FILTER (WHERE heat_source IS NOT NULL AND regexp_matches(heat_source, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'item_first_ignited' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE item_first_ignited IS NULL) AS null_rows, COUNT(*) FILTER (WHERE item_first_ignited IS NOT NULL AND regexp_matches(item_first_ignited, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'human_factors_associated_with_ignition' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE human_factors_associated_with_ignition IS NULL) AS null_rows, COUNT(*) FILTER (WHERE human_factors_associated_with_ignition IS NOT NULL AND regexp_matches(human_factors_associated_with_ignition, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'structure_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE structure_type IS NULL) AS null_rows, COUNT(*) FILTER (WHERE structure_type IS NOT NULL AND regexp_matches(structure_type, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'structure_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE structure_status IS NULL) AS null_rows, COUNT(*) FILTER (WHERE structure_status IS NOT NULL AND regexp_matches(structure_status, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'floor_of_fire_origin' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE floor_of_fire_origin IS NULL) AS null_rows, COUNT(*) FILTER (WHERE floor_of_fire_origin IS NOT NULL AND regexp_matches(floor_of_fire_origin, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'fire_spread' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE fire_spread IS NULL) AS null_rows, COUNT(*) FILTER (WHERE fire_spread IS NOT NULL AND regexp_matches(fire_spread, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'no_flame_spead' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE no_flame_spead IS NULL) AS null_rows, COUNT(*) FILTER (WHERE no_flame_spead IS NOT NULL AND regexp_matches(no_flame_spead, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_minimum_damage' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_floors_with_minimum_damage IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_floors_with_minimum_damage IS NOT NULL AND regexp_matches(number_of_floors_with_minimum_damage, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_significant_damage' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_floors_with_significant_damage IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_floors_with_significant_damage IS NOT NULL AND regexp_matches(number_of_floors_with_significant_damage, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_heavy_damage' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_floors_with_heavy_damage IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_floors_with_heavy_damage IS NOT NULL AND regexp_matches(number_of_floors_with_heavy_damage, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_floors_with_extreme_damage' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_floors_with_extreme_damage IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_floors_with_extreme_damage IS NOT NULL AND regexp_matches(number_of_floors_with_extreme_damage, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detectors_present' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detectors_present IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detectors_present IS NOT NULL AND regexp_matches(detectors_present, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detector_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detector_type IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detector_type IS NOT NULL AND regexp_matches(detector_type, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detector_operation' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detector_operation IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detector_operation IS NOT NULL AND regexp_matches(detector_operation, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detector_effectiveness' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detector_effectiveness IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detector_effectiveness IS NOT NULL AND regexp_matches(detector_effectiveness, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'detector_failure_reason' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE detector_failure_reason IS NULL) AS null_rows, COUNT(*) FILTER (WHERE detector_failure_reason IS NOT NULL AND regexp_matches(detector_failure_reason, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'automatic_extinguishing_system_present' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_present IS NULL) AS null_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_present IS NOT NULL AND regexp_matches(automatic_extinguishing_system_present, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'automatic_extinguishing_system_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_type IS NULL) AS null_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_type IS NOT NULL AND regexp_matches(automatic_extinguishing_system_type, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'automatic_extinguishing_system_performance' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_performance IS NULL) AS null_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_performance IS NOT NULL AND regexp_matches(automatic_extinguishing_system_performance, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'automatic_extinguishing_system_failure_reason' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_failure_reason IS NULL) AS null_rows, COUNT(*) FILTER (WHERE automatic_extinguishing_system_failure_reason IS NOT NULL AND regexp_matches(automatic_extinguishing_system_failure_reason, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'number_of_sprinkler_heads_operating' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE number_of_sprinkler_heads_operating IS NULL) AS null_rows, COUNT(*) FILTER (WHERE number_of_sprinkler_heads_operating IS NOT NULL AND regexp_matches(number_of_sprinkler_heads_operating, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'supervisor_district' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE supervisor_district IS NULL) AS null_rows, COUNT(*) FILTER (WHERE supervisor_district IS NOT NULL AND regexp_matches(supervisor_district, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'neighborhood_district' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE neighborhood_district IS NULL) AS null_rows, COUNT(*) FILTER (WHERE neighborhood_district IS NOT NULL AND regexp_matches(neighborhood_district, '^\s*$')) AS blank_rows FROM incident_rows
UNION ALL
SELECT 'point' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE point IS NULL) AS null_rows, COUNT(*) FILTER (WHERE point IS NOT NULL AND (point.coordinates IS NULL OR len(point.coordinates) = 0)) AS blank_rows FROM incident_rows
