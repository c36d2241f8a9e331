"""Cleaning rules for the feed's free-text dimensions.

Each rule is a column expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def squeeze(text: Column) -> Column:
    """Trim and turn every run of white space into one space."""
    return F.regexp_replace(strip(text), r"\s+", " ")


def empty_to_null(text: Column) -> Column:
    """The text itself, or null when it is empty."""
    return F.when(text != "", text)


def clean_battalion(text: Column) -> Column:
    """Trimmed and upper-cased; empty becomes null."""
    return empty_to_null(F.upper(strip(text)))


def clean_station_area(text: Column) -> Column:
    """Trimmed; all-digit text left-padded with '0' to at least two characters; empty is null."""
    s = strip(text)
    padded = F.when(s.rlike(r"^\d+$") & (F.length(s) < 2), F.lpad(s, 2, "0")).otherwise(s)
    return empty_to_null(padded)


def clean_district(text: Column) -> Column:
    """Trimmed with white-space runs made one space; empty is null; case and accents kept."""
    return empty_to_null(squeeze(text))


def address_key(text: Column) -> Column:
    """Trimmed, white-space runs made one space, upper-cased; null or empty gives null."""
    return empty_to_null(F.upper(squeeze(text)))


def zip5(text: Column) -> Column:
    """The first five characters of the trimmed zip code when they are all digits, else null."""
    head = F.substring(strip(text), 1, 5)
    return F.when(head.rlike(r"^\d{5}$"), head)


def situation_category(text: Column) -> Column:
    """The leading digit of the trimmed situation code, or null when it does not start with one."""
    head = F.substring(strip(text), 1, 1)
    return F.when(head.rlike(r"^[0-9]$"), head)
