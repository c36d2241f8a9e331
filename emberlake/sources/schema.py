"""The 62-field incident record and its typed form.

The feed returns every scalar as text; the stored copy types nineteen count and identifier
fields as 32-bit integers and adds ``incident_day``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The feed's field names, in the order the source declares them.
FIELD_NAMES = [
    "incident_number", "exposure_number", "id", "address", "incident_date", "call_number",
    "alarm_dttm", "arrival_dttm", "close_dttm", "city", "zipcode", "battalion", "station_area",
    "box", "suppression_units", "suppression_personnel", "ems_units", "ems_personnel",
    "other_units", "other_personnel", "first_unit_on_scene", "fire_fatalities", "fire_injuries",
    "civilian_fatalities", "civilian_injuries", "number_of_alarms", "primary_situation",
    "mutual_aid", "action_taken_primary", "action_taken_secondary", "action_taken_other",
    "detector_alerted_occupants", "property_use", "area_of_fire_origin", "ignition_cause",
    "ignition_factor_primary", "ignition_factor_secondary", "heat_source", "item_first_ignited",
    "human_factors_associated_with_ignition", "structure_type", "structure_status",
    "floor_of_fire_origin", "fire_spread", "no_flame_spead",
    "number_of_floors_with_minimum_damage", "number_of_floors_with_significant_damage",
    "number_of_floors_with_heavy_damage", "number_of_floors_with_extreme_damage",
    "detectors_present", "detector_type", "detector_operation", "detector_effectiveness",
    "detector_failure_reason", "automatic_extinguishing_system_present",
    "automatic_extinguishing_system_type", "automatic_extinguishing_system_performance",
    "automatic_extinguishing_system_failure_reason", "number_of_sprinkler_heads_operating",
    "supervisor_district", "neighborhood_district", "point",
]

# The nineteen fields the stored copy types as 32-bit integers.
INT_FIELDS = [
    "incident_number", "exposure_number", "suppression_units", "suppression_personnel",
    "ems_units", "ems_personnel", "other_units", "other_personnel", "fire_fatalities",
    "fire_injuries", "civilian_fatalities", "civilian_injuries", "number_of_alarms",
    "floor_of_fire_origin", "number_of_floors_with_minimum_damage",
    "number_of_floors_with_significant_damage", "number_of_floors_with_heavy_damage",
    "number_of_floors_with_extreme_damage", "number_of_sprinkler_heads_operating",
]

# Count measures that the summaries add up.
MEASURE_FIELDS = [
    "suppression_units", "suppression_personnel", "ems_units", "ems_personnel", "other_units",
    "other_personnel", "fire_fatalities", "fire_injuries", "civilian_fatalities",
    "civilian_injuries",
]

POINT_TYPE = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("coordinates", T.ArrayType(T.StringType(), True), True),
])

DAY_COLUMN = "incident_day"


def raw_schema() -> T.StructType:
    """The feed record: 61 nullable strings and the ``point`` struct."""
    return T.StructType([
        T.StructField(name, POINT_TYPE if name == "point" else T.StringType(), True)
        for name in FIELD_NAMES
    ])


def typed_schema() -> T.StructType:
    """The record after the integer fields are typed; same names and order."""
    ints = set(INT_FIELDS)
    fields = []
    for f in raw_schema().fields:
        dtype = T.IntegerType() if f.name in ints else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def stored_schema() -> T.StructType:
    """The stored copy: the typed record plus the ``incident_day`` date."""
    return T.StructType(typed_schema().fields + [T.StructField(DAY_COLUMN, T.DateType(), True)])
