"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import fresh_folder


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for each row of ``a`` and ``b``.

    Each round points every node's neighbours at the smallest of them, first the larger ones, then
    the smaller ones, until nothing changes. Rounds grow with the logarithm of the longest chain
    and are written to the shared checkpoint folder. Nodes that are their own root are left out.
    """
    spark = links.sparkSession

    def written(table: DataFrame) -> tuple[DataFrame, tuple]:
        folder = fresh_folder(spark, "links")
        table.write.parquet(folder)
        table = spark.read.parquet(folder)
        return table, tuple(table.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    pairs, state = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs, after = written(smaller.union(lowest.select("a", "low")).distinct())
        if after == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
