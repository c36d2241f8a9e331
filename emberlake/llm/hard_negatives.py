"""Mines hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

The search uses a multiway hyperplane tree. Every node has a few split points; a vector goes to the
nearest one, and the node keeps how near and how far the vectors below each split point are from every
split point. An anchor that looks for scores within a window needs the vectors within a ring of
distances around it; subtrees whose ranges miss that ring are left out. The top node deals vectors to
regions across the cluster, the rest of the tree is built over each block of vectors where it is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.vector_regions import (BLOCK_ROWS, Best, Shape, distances, known_vectors, lifted, matrix, sample,
                                          search_regions, shape, spread_points)
from emberlake.session import fresh_folder

LEAF = 256
SPLITS = 8
MOST_REGIONS = 64
SAMPLE_ROWS = 4_096  # from which the top split points are chosen


@dataclass
class Node:
    """``rows`` are set in leaves only; ``near[i, j]`` and ``far[i, j]`` are the least and largest
    distance of split point i from the vectors below split point j."""

    rows: np.ndarray | None = None
    points: np.ndarray | None = None
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def ranges(away: np.ndarray, child: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """From each row's distances to the split points, and its own split point."""
    near, far = np.full((count, count), np.inf), np.full((count, count), -np.inf)
    for j in np.unique(child):
        near[:, j], far[:, j] = away[child == j].min(0), away[child == j].max(0)
    return near, far


def hyperplane_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    if len(rows) <= LEAF:
        return Node(rows)
    splits = spread_points(points[rows[:: len(rows) // LEAF]], SPLITS)
    away = distances(points[rows], splits)
    child = away.argmin(1)
    if len(np.unique(child)) == 1:  # equal vectors, or nearly so
        return Node(rows)
    near, far = ranges(away, child, len(splits))
    return Node(None, splits, near, far, [hyperplane_tree(points, rows[child == j]) for j in range(len(splits))])


def rings(norms: np.ndarray, low: np.ndarray, high: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances at which vectors with scores from ``low`` to ``high`` lie, slightly widened for rounding."""
    inner, outer = (np.sqrt(np.maximum(0, norms ** 2 + norm ** 2 - 2 * score)) for score in (high, low))
    slack = 1e-6 * (norms + norm)
    return inner - slack, outer + slack


def reached(away: np.ndarray, near: np.ndarray, far: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Which subtrees can hold a vector in each query's ring, by the triangle inequality at every split point."""
    low = np.maximum(inner[:, None] - away, away - outer[:, None])
    high = away + outer[:, None]
    return ((near[None] <= high[:, :, None]) & (far[None] >= low[:, :, None])).all(1)


class WindowSearch:
    """The ``k`` highest scores within each query's window, among vectors of its label or of all others."""

    def __init__(self, data: dict[str, np.ndarray], queries: dict[str, np.ndarray], k: int, same_label: bool):
        self.data, self.queries, self.same_label = data, queries, same_label
        self.best, self.compared = Best(len(queries["id"]), k), 0
        self.norm = float(np.sqrt(np.einsum("ij,ij->i", data["vector"], data["vector"]).max()))
        self.norms = np.sqrt(np.einsum("ij,ij->i", queries["vector"], queries["vector"]))
        self.lifted = np.column_stack([queries["vector"], np.zeros(len(self.norms))])
        tree = hyperplane_tree(lifted(data["vector"], self.norm), np.arange(len(data["id"])))
        self._visit(tree, np.arange(len(self.norms)))

    def _floor(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.queries["low"][rows], self.best.scores[rows, -1])

    def _visit(self, node: Node, rows: np.ndarray) -> None:
        if node.rows is not None:
            self._compare(rows, node.rows)
            return
        away = distances(self.lifted[rows], node.points)
        own = away.argmin(1)
        for nearest in (True, False):  # its own subtree first narrows a query's ring
            for j, child in enumerate(node.children):
                here = (own == j) == nearest
                ring = rings(self.norms[rows], self._floor(rows), self.queries["high"][rows], self.norm)
                here &= reached(away, node.near[:, j:j + 1], node.far[:, j:j + 1], *ring)[:, 0]
                if here.any():
                    self._visit(child, rows[here])

    def _compare(self, rows: np.ndarray, leaf: np.ndarray) -> None:
        for some in np.array_split(rows, -(-len(rows) * len(leaf) // 4_000_000)):
            scores = self.queries["vector"][some] @ self.data["vector"][leaf].T
            same = self.queries["label"][some][:, None] == self.data["label"][leaf]
            fits = (same == self.same_label) & (scores >= self._floor(some)[:, None]) & (scores <= self.queries["high"][some][:, None])
            fits &= self.queries["id"][some][:, None] != self.data["id"][leaf]
            query, column = np.nonzero(fits)
            self.compared += scores.size
            if len(query):
                self.best.offer(some[query], self.data["id"][leaf][column], scores[query, column])


def search_block(length: int, k: int, same_label: bool):
    """One row for each vector found: the query's id, its window's number, and the vector's id and score."""
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.drop_duplicates("id"), right.drop_duplicates("id")
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "positive": [], "found": [], "score": []})
        data = {"id": right["id"].to_numpy(), "label": right["label"].to_numpy(), "vector": matrix(right["vector"], length)}
        owner = np.repeat(np.arange(len(left)), left["windows"].map(len))
        windows = [w for row in left["windows"] for w in row]
        queries = {name: left[name].to_numpy()[owner] for name in ("id", "label")}
        queries |= {"vector": matrix(left["vector"], length)[owner]}
        queries |= {name: np.array([w[name] for w in windows], float) for name in ("low", "high")}
        best = WindowSearch(data, queries, k, same_label).best
        row, column = np.nonzero(np.isfinite(best.scores))
        positive = np.array([w["positive"] for w in windows], np.int64)
        return pd.DataFrame({"id": queries["id"][row], "positive": positive[row], "found": best.ids[row, column],
                             "score": best.scores[row, column]})
    return search


class TopNode:
    """Split points for the whole table, chosen from a bounded sample, and the ranges around them."""

    def __init__(self, vectors: DataFrame, of: Shape, block_rows: int):
        some = lifted(sample(vectors, of, SAMPLE_ROWS), of.norm)
        self.norm, self.points = of.norm, spread_points(some, min(MOST_REGIONS, -(-of.rows // block_rows)))

    def region(self) -> Column:
        """The nearest split point of a vector."""
        points, norm = self.points, self.norm

        @F.pandas_udf("int")
        def nearest(vectors: pd.Series) -> pd.Series:
            return pd.Series(distances(lifted(matrix(vectors, points.shape[1] - 1), norm), points).argmin(1))
        return nearest("vector")

    def measure(self, dealt: DataFrame) -> None:
        """Take the ranges from all vectors: each task sends one row for each region that it holds."""
        points, norm = self.points, self.norm

        def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                away = distances(lifted(matrix(batch["vector"], points.shape[1] - 1), norm), points)
                near, far = ranges(away, batch["region"].to_numpy(), len(points))
                i, j = np.nonzero(np.isfinite(near))
                yield pd.DataFrame({"i": i, "j": j, "near": near[i, j], "far": far[i, j]})

        found = dealt.select("vector", "region").mapInPandas(measured, "i int, j int, near double, far double")
        found = found.groupBy("i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
        self.near, self.far = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
        self.near[found["i"], found["j"]], self.far[found["i"], found["j"]] = found["near"], found["far"]

    def visits(self) -> Column:
        """The regions that can hold a vector in any of a query's windows."""
        points, norm, near, far = self.points, self.norm, self.near, self.far

        @F.pandas_udf("array<int>")
        def visited(vectors: pd.Series, windows: pd.Series) -> pd.Series:
            queries = matrix(vectors, points.shape[1] - 1)
            norms, out = np.linalg.norm(queries, axis=1), []
            away = distances(np.column_stack([queries, np.zeros(len(queries))]), points)
            for row, found in enumerate(windows):
                low, high = (np.array([w[name] for w in found], float) for name in ("low", "high"))
                ring = rings(norms[row], low, high, norm)
                out.append(np.flatnonzero(reached(np.repeat(away[row:row + 1], len(low), 0), near, far, *ring).any(0)))
            return pd.Series(out)
        return visited("vector", "windows")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), block_rows: int = BLOCK_ROWS,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every row of ``vectors`` that meets ``anchors`` and each of its closest ``positives`` of the same
    label: the closest ``negatives`` of other labels whose score is within ``window`` percent of the positive's.

    Scores are inner products (exact for whole-number vectors below 2^53); equal scores go to the smaller
    id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive with a negative score has no window, and one without negatives no rows.

    Rows without an id, label or usable vector take no part, nor do vectors whose length is not the most
    frequent one. An id names one row; exact repeats of a row count once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    marked = vectors.withColumn("is_anchor", F.coalesce(anchors, F.lit(False)))
    rows = known_vectors(marked, vec_id, vector, F.col(label).alias("label"), "is_anchor").where("label is not null")
    rows = rows.withColumn("label", F.xxhash64("label"))  # only compared
    of = shape(rows)
    if not of.rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score double, negative_score double")
    rows = rows.where(F.size("vector") == of.length)
    top = TopNode(rows, of, block_rows)
    folder = fresh_folder(spark, "regions")
    rows.withColumn("region", top.region()).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    top.measure(dealt)
    data, queries = dealt.drop("is_anchor"), dealt.where("is_anchor").drop("is_anchor")
    found = "id long, positive long, found long, score double"

    def searched(windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        folder = fresh_folder(spark, "windows")
        windows.withColumn("visits", top.visits()).write.parquet(folder)
        best = search_regions(data, spark.read.parquet(folder), search_block(of.length, k, same_label), found, block_rows)
        order = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = F.array(F.struct(F.lit(0).cast("long").alias("positive"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    folder = fresh_folder(spark, "positives")
    searched(queries.withColumn("windows", everything), positives, True).write.parquet(folder)
    close = spark.read.parquet(folder).select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    windows = close.groupBy("id").agg(F.collect_list(F.struct("positive", low.alias("low"), high.alias("high"))).alias("windows"))
    result = searched(queries.join(windows, "id"), negatives, False)
    return result.join(close, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
