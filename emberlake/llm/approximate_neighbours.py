"""Approximate nearest neighbours by inner product: a few lists of similar vectors are probed, and most
candidates in them are given up after a part of their dimensions.

Vectors are rotated at random and kept in blocks of columns. The distance over the first columns, scaled
up, estimates the whole one; a candidate goes as soon as a test shows that it is hardly among the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.vector_regions import (BLOCK_ROWS, Best, distances, known_vectors, lifted, matrix, sample, search_regions,
                                          shape)
from emberlake.session import fresh_folder

COLUMNS = 16  # in each block
FIRST_ROWS = 512  # of a list that are read before the first look at the worst kept distance; then twice as many each time
DOUBT = 2.1  # how far, in units of 1/sqrt(columns), an estimate must lie beyond the worst kept distance
MOST_LISTS = 1_024
SAMPLE_ROWS = 16_384  # to place the lists and choose how many to probe
TRIALS = 256  # sampled queries among these


def rotation(length: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(length, length)))
    return q * np.sign(np.diag(r))


def list_centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Means of groups of near points."""
    centres = points[np.random.default_rng(7).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        near = distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(1, sizes), centres)
    return centres


def probes_needed(points: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query must probe to find this share of its ``k`` best, by a trial on a sample."""
    queries = points[:TRIALS].copy()
    queries[:, -1] = 0
    away = distances(queries, points)
    away[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    best = np.argsort(away, axis=1)[:, :min(k, len(points) - 1)]
    turn = distances(queries, centres).argsort(1).argsort(1)
    found = np.take_along_axis(turn, distances(points, centres).argmin(1)[best], 1)
    shares = np.bincount(found.ravel(), minlength=len(centres)).cumsum() / max(1, found.size)
    return min(len(centres), int((shares < recall).sum()) + 1)


class ListScan:
    """One list's vectors, rotated, as blocks of columns."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, doubt: float = DOUBT):
        self.ids, self.vectors, self.norm, self.doubt = ids, vectors, norm, doubt
        self.turn = rotation(vectors.shape[1] + 1)
        rotated = lifted(vectors, norm) @ self.turn
        self.blocks = [np.ascontiguousarray(rotated[:, i:i + COLUMNS]) for i in range(0, rotated.shape[1], COLUMNS)]
        self.read = 0  # components compared so far

    def near(self, query: np.ndarray, rows: np.ndarray, limit: float) -> np.ndarray:
        """Those of ``rows`` that may lie within the squared distance ``limit`` of a rotated query."""
        away, done, length = np.zeros(len(rows)), 0, len(query)
        for block in self.blocks:
            part = block[rows] - query[done:done + block.shape[1]]
            self.read += part.size
            away += np.einsum("ij,ij->i", part, part)
            done += block.shape[1]
            slack = (1 + self.doubt / np.sqrt(done)) ** 2 if done < length else 1 + 1e-9
            keep = away * length <= limit * slack * done
            rows, away = rows[keep], away[keep]
        return rows

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Best:
        best = Best(len(queries), k)
        rotated = np.column_stack([queries, np.zeros(len(queries))]) @ self.turn
        steps = FIRST_ROWS * (2 ** np.arange(1, 20) - 1)
        parts = np.split(np.arange(len(self.ids)), steps[steps < len(self.ids)])
        for row, query in enumerate(queries):
            for rows in parts:
                worst = best.scores[row, -1]
                if np.isfinite(worst):
                    rows = self.near(rotated[row], rows, max(0, query @ query + self.norm ** 2 - 2 * worst) + 1e-9 * self.norm ** 2)
                rows = rows[self.ids[rows] != query_ids[row]]
                self.read += len(rows) * len(query)
                # Summed component by component, so that equal vectors get equal scores.
                scores = (self.vectors[rows] * query).T.copy().sum(0)
                if len(rows):
                    best.offer(np.full(len(rows), row), self.ids[rows], scores)
        return best


def search_list(of, k: int):
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.drop_duplicates("id"), right.drop_duplicates("id")
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        scan = ListScan(right["id"].to_numpy(), matrix(right["vector"], of.length), of.norm)
        ids = left["id"].to_numpy()
        best = scan.search(ids, matrix(left["vector"], of.length), k)
        row, column = np.nonzero(np.isfinite(best.scores))
        return pd.DataFrame({"query_id": ids[row], "vec_id": best.ids[row, column], "score": best.scores[row, column]})
    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.95, list_rows: int = BLOCK_ROWS,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row of ``vectors`` that meets ``queries``: about the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, which is exact for the rows found; equal
    scores go to the smaller id. The lists are placed by a bounded sample, every vector is in one of them, and
    the number of lists that a query probes is the least that found ``recall`` of the true neighbours in the
    sample. With few vectors there is one list.

    Rows without an id or a usable vector, zero vectors, and vectors whose length is not the most frequent one
    take no part. An id names one row; exact repeats of a row count once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    marked = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False)))
    rows = known_vectors(marked, vec_id, vector, "is_query").where(F.exists("vector", lambda x: x != 0))
    of = shape(rows)
    if not of.rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == of.length)
    some = lifted(sample(rows, of, SAMPLE_ROWS), of.norm)
    centres = list_centres(some, min(MOST_LISTS, -(-of.rows // list_rows)))
    probes = probes_needed(some, centres, k, recall)

    @F.pandas_udf("int")
    def own_list(found: pd.Series) -> pd.Series:
        return pd.Series(distances(lifted(matrix(found, of.length), of.norm), centres).argmin(1))

    @F.pandas_udf("array<int>")
    def nearest_lists(found: pd.Series) -> pd.Series:
        points = matrix(found, of.length)
        return pd.Series(list(distances(np.column_stack([points, np.zeros(len(points))]), centres).argsort(1)[:, :probes]))

    folder = fresh_folder(spark, "lists")
    rows.withColumn("region", own_list("vector")).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    wanted = dealt.where("is_query").withColumn("visits", nearest_lists("vector"))
    found = search_regions(dealt.drop("is_query"), wanted.drop("is_query"), search_list(of, k), "query_id long, vec_id long, score double", list_rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
