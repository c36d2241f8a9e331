"""Exact top-k search by inner product with a cover tree over the queries and one over the data.

Vectors are dealt to balls around a few of them. Every query is searched in its most promising ball
first; the kth score found there tells which other balls can hold a better vector, and only to those
is the query sent. Within a ball, two tree nodes are skipped if their centres and covering radii show
that no vector can reach the worst kth score among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.vector_regions import (BLOCK_ROWS, Best, Shape, distances, known_vectors, matrix, sample,
                                          search_regions, shape, spread_points)
from emberlake.session import stored

LEAF = 256
MOST_CHILDREN = 8
DEEPEST = 64  # levels, for vectors that get ever closer to one point
MOST_BALLS = 256
SAMPLE_ROWS = 4_096  # from which the balls' centres are chosen
COMPARED = 2 ** 20  # pairs scored at once
FOUND = "id long, found long, score double"


@dataclass
class Node:
    """The points ``rows``, all within ``radius`` of ``centre``; leaves have no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray) -> Node:
    """Each level covers a node's points by balls around some of them that lie far from each other.

    Centres are added, the farthest point first, until all points are within half the node's radius
    of one. Points without clusters would need a ball each, so a node stops at ``MOST_CHILDREN``; its
    children's radii are then larger than half, but still cover all their points.
    """
    def build(rows: np.ndarray, centre: int, level: int) -> Node:
        away = np.linalg.norm(points[rows] - points[centre], axis=1)
        node = Node(points[centre], float(away.max()), rows)
        if len(rows) <= LEAF or node.radius == 0 or level == DEEPEST:
            return node
        centres, nearest = [centre], np.zeros(len(rows), int)
        while away.max() > node.radius / 2 and len(centres) < MOST_CHILDREN:
            centres.append(int(rows[away.argmax()]))
            new = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            nearest[new < away] = len(centres) - 1
            away = np.minimum(away, new)
        node.children = [build(rows[nearest == i], c, level + 1) for i, c in enumerate(centres)]
        return node

    return build(np.arange(len(points)), 0, 0)


def highest(products, norms, radii, centre_norms):
    """No query has a larger inner product with a vector within the radius of a centre."""
    return products + norms * radii + 1e-9 * norms * (centre_norms + radii)  # the last term is for rounding


class DualSearch:
    """The ``k`` best data rows of each query that reach the query's ``floor``; ``compared`` counts scored pairs."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
                 data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.floor, self.data, self.ids = queries, query_ids, floor, data, ids
        self.best, self.compared = Best(len(queries), k), 0
        self._visit(cover_tree(queries), cover_tree(data))

    def _worst(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self.best.scores[queries, -1], self.floor[queries])

    @staticmethod
    def _bound(q: Node, d: Node) -> float:
        """No query of ``q`` has a larger inner product with a vector of ``d``."""
        return highest(q.centre @ d.centre + q.radius * d.norm, q.norm + q.radius, d.radius, d.norm)

    def _visit(self, q: Node, d: Node) -> None:
        if self._bound(q, d) < self._worst(q.rows).min():
            return
        if q.children and (q.radius >= d.radius or not d.children):
            for child in q.children:
                self._visit(child, d)
        elif d.children:
            for child in sorted(d.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        else:
            self._compare(q.rows, d.rows)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        self.compared += len(queries) * len(rows)
        step = max(1, COMPARED // len(queries))
        for part in (rows[start:start + step] for start in range(0, len(rows), step)):
            scores = self.queries[queries] @ self.data[part].T
            others = self.query_ids[queries][:, None] != self.ids[part]
            query, row = np.nonzero((scores >= self._worst(queries)[:, None]) & others)
            if len(query):
                self.best.offer(queries[query], self.ids[part][row], scores[query, row])


def search_ball(length: int, k: int):
    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"id": [], "found": [], "score": []})
        ids = queries["id"].to_numpy()
        best = DualSearch(matrix(queries["vector"], length), ids, queries["floor"].to_numpy(float),
                          matrix(data["vector"], length), data["id"].to_numpy(), k).best
        row, column = np.nonzero(np.isfinite(best.scores))
        return pd.DataFrame({"id": ids[row], "found": best.ids[row, column], "score": best.scores[row, column]})
    return search


def leading(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, with their ``rank`` from 1."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_length(vectors: DataFrame, queries: DataFrame, of: Shape, k: int, block_rows: int) -> DataFrame:
    """Candidates that hold each query's ``k`` best among vectors of one length; both tables have ``id`` and ``vector``."""
    centres = spread_points(sample(vectors, of, SAMPLE_ROWS), min(MOST_BALLS, -(-of.rows // block_rows)))
    centre_norms = np.linalg.norm(centres, axis=1)

    @F.pandas_udf("region int, away double")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        points = matrix(rows, of.length)
        region = distances(points, centres).argmin(1)
        return pd.DataFrame({"region": region, "away": np.linalg.norm(points - centres[region], axis=1)})

    data = stored(vectors.withColumn("ball", nearest("vector")).select("id", "vector", "ball.*"), "balls").rows
    radii = np.zeros(len(centres))
    for ball in data.groupBy("region").agg(F.max("away").alias("radius")).collect():  # a row for each centre
        radii[ball["region"]] = ball["radius"]
    data = data.drop("away")

    @F.pandas_udf("int")
    def promising(rows: pd.Series) -> pd.Series:
        return pd.Series((matrix(rows, of.length) @ centres.T).argmax(1))

    @F.pandas_udf("array<int>")
    def others(rows: pd.Series, searched: pd.Series, floor: pd.Series) -> pd.Series:
        points = matrix(rows, of.length)
        reach = highest(points @ centres.T, np.linalg.norm(points, axis=1)[:, None], radii, centre_norms)
        useful = ~(reach < floor.to_numpy(float)[:, None])
        useful[np.arange(len(points)), searched] = False
        return pd.Series([np.flatnonzero(row) for row in useful])

    asked = stored(queries.select("id", "vector", promising("vector").alias("region"), F.lit(float("-inf")).alias("floor")),
                   "queries").rows
    search = search_ball(of.length, k)
    first = search_regions(data, asked.withColumn("visits", F.array("region")), search, FOUND, block_rows)
    first = stored(leading(first, k), "first-found").rows
    floors = first.where(F.col("rank") == k).select("id", F.col("score").alias("floor"))
    again = (asked.drop("floor").join(floors, "id", "left").fillna(float("-inf"), "floor")
             .withColumn("visits", others("vector", "region", "floor")))
    more = search_regions(data, stored(again, "queries").rows, search, FOUND, block_rows)
    return first.drop("rank").unionByName(more)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products among ``vectors``, except rows with its own id.

    Both tables hold an integer id and an array of numbers; arrays are only compared with those of the
    same length, and each length is a search of its own. Unusable vectors and null ids take no part.
    Of rows that share an id and length, the one with the smallest vector counts. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller id, and an empty table
    gives no rows. Scores are exact for whole-number vectors while they stay below 2^53.
    """
    def once(table: DataFrame) -> DataFrame:
        rows = known_vectors(table, vec_id, vector).groupBy("id", F.size("vector").alias("length"))
        return stored(rows.agg(F.min("vector").alias("vector")), "vectors").rows

    data, asked = once(vectors), once(queries)
    found = [data.sparkSession.createDataFrame([], FOUND)]
    for row in asked.where("length > 0").select("length").distinct().collect():
        alike, wanted = (t.where(F.col("length") == row["length"]).drop("length") for t in (data, asked))
        of = shape(alike)
        if of.rows:
            found.append(search_length(alike, wanted, of, k, block_rows))
    best = leading(reduce(DataFrame.unionByName, found), k)
    return best.select(F.col("id").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")
