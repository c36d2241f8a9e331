import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.llm.approximate_neighbours import ListScan, nearest

COLUMNS = "vec_id long, embedding array<double>, score string"


@pytest.mark.parametrize("list_rows", [8192, 300])
def test_finds_most_true_neighbours_with_exact_scores(spark, list_rows):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(3000, 24)) * pick.uniform(0.5, 2, size=(3000, 1))
    vectors[::3] = vectors[0]  # a third share one vector
    odd = [(None, [1.0] * 24, ""), (9000, None, ""), (9001, [float("inf")] * 24, ""), (9002, [0.0] * 24, ""), (9003, [1.0], "")]
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *odd, *rows[:5]], COLUMNS).repartition(3)
    found = nearest(table, F.col("vec_id") % 20 == 0, k=10, list_rows=list_rows).toPandas()
    assert len(found) == 150 * 10 and not found.duplicated(["query_id", "vec_id"]).any()
    hits = 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, 11)) and query not in set(group["vec_id"])
        scores = vectors @ vectors[query]
        assert np.allclose(group["score"], scores[group["vec_id"]], rtol=1e-12)
        assert list(group["vec_id"]) == list(group.sort_values(["score", "vec_id"], ascending=[False, True])["vec_id"])
        scores[query] = -np.inf
        hits += (group["score"] >= np.sort(scores)[-10] - 1e-9).sum()
    assert hits >= 0.9 * len(found)


def test_candidates_are_given_up_early():
    pick = np.random.default_rng(3)
    vectors = np.repeat(pick.normal(size=(50, 128)), 100, axis=0) + 0.1 * pick.normal(size=(5000, 128))
    vectors = pick.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    scan = ListScan(np.arange(5000), vectors, 1.0)
    best = scan.search(np.arange(40), vectors[:40], 10)
    assert scan.read < 40 * vectors.size / 2
    scores = vectors[:40] @ vectors.T
    scores[np.arange(40), np.arange(40)] = -np.inf
    assert np.mean(best.scores >= np.sort(scores)[:, -10:-9] - 1e-9) > 0.95


def test_few_or_no_vectors(spark):
    everyone = F.col("vec_id") >= 0
    for rows in ([], [(1, [1.0], "")], [(1, [0.0], ""), (2, [1.0], "")]):
        assert nearest(spark.createDataFrame(rows, COLUMNS), everyone).collect() == []
    two = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0, 4.0], "")], COLUMNS)
    assert sorted(map(tuple, nearest(two, everyone).collect())) == [(1, 1, 2, 11.0), (2, 1, 1, 11.0)]
