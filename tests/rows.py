"""Building small raw records for tests."""

from __future__ import annotations

from emberlake.sources.schema import FIELD_NAMES, raw_schema


def raw(**fields) -> tuple:
    """A raw record tuple in declared order; unnamed fields are null."""
    unknown = set(fields) - set(FIELD_NAMES)
    if unknown:
        raise KeyError(unknown)
    return tuple(fields.get(name) for name in FIELD_NAMES)


def raw_frame(spark, records):
    return spark.createDataFrame([raw(**r) for r in records], raw_schema())


def record(rid: str, day: str | None, district: str | None = "North", battalion: str = "B01", **extra):
    """A made-up incident record on ``day`` (a yyyy-MM-dd text or None)."""
    fields = dict(id=rid, incident_number=rid, exposure_number="0",
                  incident_date=None if day is None else f"{day}T00:00:00.000",
                  neighborhood_district=district, battalion=battalion, suppression_units="1")
    fields.update(extra)
    return fields
