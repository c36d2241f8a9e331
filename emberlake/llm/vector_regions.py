"""Deals vectors to regions around split points, so that a search can leave regions out before any
vector is sent to it.

Inner products become distances by one more component: a vector x gets sqrt(M² - |x|²), where M is the
largest norm, and a query q gets 0. Then |q - x|² = |q|² + M² - 2 q·x: the larger the product, the closer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192  # vectors that a task holds at once, of either side


@dataclass
class Shape:
    """How many vectors there are, how long they are, and the largest norm."""

    rows: int
    length: int
    norm: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def known_vectors(table: DataFrame, vec_id: str, vector: str, *others: str) -> DataFrame:
    """The rows with an id and a vector of finite numbers, as ``id``, ``vector`` and the other columns."""
    rows = table.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    return rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others)


def shape(vectors: DataFrame) -> Shape:
    """Of the most frequent length; vectors of other lengths cannot be compared with these."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    found = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.max(F.sqrt(square)).alias("norm"))
    best = found.orderBy(F.desc("rows"), F.desc("length")).first()
    return Shape(best["rows"], best["length"], best["norm"]) if best else Shape(0, 0, 0.0)


def matrix(vectors: pd.Series, length: int) -> np.ndarray:
    return np.stack(vectors).astype(float) if len(vectors) else np.empty((0, length))


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with the component that turns products into distances."""
    rest = np.sqrt(np.maximum(0, norm ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum("ij,ij->i", right, right) - 2 * left @ right.T
    return np.sqrt(np.maximum(0, squares))


def sample(vectors: DataFrame, of: Shape, rows: int) -> np.ndarray:
    """At most ``rows`` of the vectors, picked by a hash of the id."""
    share = int(min(1, 1.1 * rows / max(1, of.rows)) * 2 ** 20)
    some = vectors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2 ** 20)) < share).limit(rows).select("vector").toPandas()
    return matrix(some["vector"], of.length)


def spread_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows far from each other: each next one is the farthest from those before."""
    chosen, away = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


class Best:
    """The ``k`` highest scores of each query and whose they are; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take candidates, each for one query, into account."""
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = order[place < self.k], query[place < self.k], place[place < self.k]
        self.scores[query, place], self.ids[query, place] = scores[order], ids[order]


def search_regions(data: DataFrame, queries: DataFrame, search, schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``search(queries, data)`` on every block of vectors and the queries that visit its region.

    ``data`` has ``id`` and ``region``; ``queries`` has ``id``, its own ``region`` and ``visits``, the
    regions to search. Both are read several times, so give written tables. A region with very many
    vectors is dealt to several blocks, and queries of one region stay together, so that a block of
    vectors is only sent to groups of queries that need it.
    """
    def numbered(table: DataFrame) -> DataFrame:
        """Rows with their ``place``: regions follow each other, ids are spread within each."""
        sizes = table.groupBy("region").count().orderBy("region").toPandas()
        sizes["first"] = sizes["count"].cumsum() - sizes["count"]
        sizes = data.sparkSession.createDataFrame(sizes, "region int, count long, first long")
        return table.join(F.broadcast(sizes), "region").withColumn(
            "place", F.expr("first + pmod(xxhash64(id), count)")).drop("first", "count")

    spread = numbered(data).withColumn("part", F.expr(f"place div {block_rows}L"))
    grouped = numbered(queries).withColumn("group", F.expr(f"place div {block_rows}L")).drop("region", "place")
    visiting = grouped.withColumn("region", F.explode("visits")).drop("visits")
    parts = spread.select("region", "part").distinct()
    wanted = visiting.select("region", "group").distinct()
    keys = ["region", "part", "group"]

    def keyed(table: DataFrame):
        # Both sides come from one table, so its columns need names of their own on each.
        return table.select([F.col(c).alias(c) for c in table.columns]).groupBy(*keys)

    left, right = visiting.join(parts, "region"), spread.drop("place").join(wanted, "region")
    return keyed(left).cogroup(keyed(right)).applyInPandas(search, schema)
