"""Partition values kept in object paths (``name=value`` segments).

Spark escapes partition values when it writes folders (':' as %3A, '/' as %2F) and writes null
or empty values as ``__HIVE_DEFAULT_PARTITION__``. These expressions undo that.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The folder value Spark writes for a null or empty partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The characters that Spark escapes in a folder's name.
ESCAPED = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def partition_segment(name: str, value: object) -> str:
    """The folder ``name=value`` as Spark names it; null and empty text give the default-partition marker."""
    text = "" if value is None else str(value)
    return f"{name}={ESCAPED.sub(lambda found: f'%{ord(found[0]):02X}', text) or DEFAULT_PARTITION}"


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes once as UTF-8; '+' stays '+' and a stray '%' stays as it is."""
    protected = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    protected = F.replace(protected, F.lit("+"), F.lit("%2B"))
    return F.when(F.instr(text, "%") > 0, F.try_url_decode(protected)).otherwise(text)


def partition_value(text: Column) -> Column:
    """A folder value decoded, with the default-partition marker as null."""
    return F.when(text != DEFAULT_PARTITION, percent_decode(text))


def segment_text(path: Column, name: str) -> Column:
    """The raw text of the last ``name=value`` segment of ``path``, '' when absent."""
    return F.regexp_extract(path, rf"^.*(?:^|/)({name}=[^/]*)", 1)


def segment_value(segment: Column, name: str) -> Column:
    """The decoded value of a segment found by ``segment_text``; null when absent or marker.

    Project ``segment_text`` first and pass the resulting column, so the expression that
    searches the path runs once per row.
    """
    return F.when(segment != "", partition_value(F.substring(segment, len(name) + 2, 1 << 30)))
