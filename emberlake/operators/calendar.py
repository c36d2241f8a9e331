"""Calendar series: dense day, month and year grids with zero-filled counts.

The grid spans the table's first to last period. Only the two bounds reach the driver; the
grid itself is generated per key on the executors and zero rows are added by a union and a
re-aggregation rather than an outer join, so null keys need no special join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpoint_root


def zero_filled(counts: DataFrame, keys: Sequence[str], period: str, step: str | None = None,
                value: str = "rows") -> DataFrame:
    """``counts`` (keys, period, value) with a zero row for every key seen and every period.

    ``step`` is the sequence step (``interval 1 month`` for months, None for days or integers).
    The counts are computed once and kept in the checkpoint folder, since the first and last period
    must be known before the grid can be laid.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select(*keys, period, F.col(value).cast("bigint").alias(value)).checkpoint()
    lo, hi = counts.agg(F.min(period), F.max(period)).first()
    if lo is None:
        return counts
    lo_col, hi_col = F.lit(lo), F.lit(hi)
    seq = F.sequence(lo_col, hi_col, F.expr(step)) if step else F.sequence(lo_col, hi_col)
    grid = (counts.select(*keys).distinct()
            .select(*keys, F.explode(seq).alias(period), F.lit(0).cast("bigint").alias(value)))
    return (counts.unionByName(grid)
            .groupBy(*keys, period).agg(F.sum(value).cast("bigint").alias(value)))
