"""The whole-number rule that types the feed's integer fields.

The feed sends counts as free text. A plain cast is too strict for it under ANSI mode and too
lenient in other engines, so the rule is spelled out as expressions:

* text that is only a sign, a point and optional digits (``'.5'``, ``'-.'``) reads as 0;
* otherwise the leading signed digits of ``digits[.digits]`` (surrounding white space allowed)
  are cast to a 32-bit int, so ``'2.9'`` reads as 2 and ``' 07 '`` as 7;
* anything else, and overflow, reads as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.sources.schema import INT_FIELDS

# Text made only of an optional sign, a decimal point and optional digits: reads as zero.
FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d*\s*$"
# Signed digits with an optional fraction part; group 1 holds the whole part.
WHOLE_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def whole_number(text: Column) -> Column:
    """Read ``text`` as a 32-bit integer by the whole-number rule; null when it does not read."""
    whole = F.regexp_extract(text, WHOLE_PATTERN, 1)
    return (
        F.when(text.rlike(FRACTION_ONLY_PATTERN), F.lit(0))
        .otherwise(F.when(whole != "", whole.try_cast("int")))
        .cast("int")
    )


def cast_ints(df: DataFrame, columns: Iterable[str] = INT_FIELDS) -> DataFrame:
    """Type the named columns in place with the whole-number rule; other columns pass through."""
    return df.withColumns({name: whole_number(F.col(name)) for name in columns})
