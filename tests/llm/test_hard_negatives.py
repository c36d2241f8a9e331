import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.llm.hard_negatives import WindowSearch, hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label string, rank double"


def plain_negatives(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    """Every anchor against every row."""
    found = set()
    for a, vector, label, _ in filter(lambda r: is_anchor(r[0]), rows):
        scores = sorted((-int(np.dot(vector, v)), i, other == label) for i, v, other, _ in rows if i != a)
        for s, p, _ in [x for x in scores if x[2]][:positives]:
            fit = [(n, i) for n, i, same in scores if not same and low * -s <= 100 * -n <= high * -s]
            found |= {(a, p, rank, i, float(-s), float(-n)) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return found


def made_up_rows(n, clusters=9):
    pick = np.random.default_rng(5)
    centres = pick.integers(-90, 90, (clusters, 8))
    rows = [(i, [float(x) for x in centres[i % clusters] + pick.integers(-25, 25, 8)], "abc"[i % 7 % 3], 0.5) for i in range(n)]
    return [(i, rows[3][1] if i % 4 == 0 else v, label, x) for i, v, label, x in rows]  # a quarter share one vector


@pytest.mark.parametrize("block_rows", [8192, 150])
def test_same_negatives_as_comparing_everything(spark, block_rows):
    rows = made_up_rows(1200)
    odd = [(None, [1.0] * 8, "a", 0.0), (7000, None, "a", 0.0), (7001, [float("nan")] * 8, "a", 0.0), (7002, [900.0] * 8, None, 0.0),
           (7003, [1.0], "a", 0.0), (7004, [], "b", 0.0)]
    table = spark.createDataFrame([*rows, *odd, *rows[:9]], COLUMNS).repartition(3)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 25 == 0, block_rows=block_rows).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == plain_negatives(rows, lambda i: i % 25 == 0)


def test_subtrees_outside_the_window_are_left_out():
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(40, 8)) * 100
    vectors = np.vstack([c + pick.normal(size=(200, 8)) for c in centres])
    data = {"id": np.arange(len(vectors)), "label": np.arange(len(vectors)) % 3, "vector": vectors}
    queries = {"id": np.arange(50), "label": np.zeros(50), "vector": vectors[:50], "low": np.full(50, -np.inf), "high": np.full(50, np.inf)}
    search = WindowSearch(data, queries, 3, same_label=False)
    assert search.compared < 50 * len(vectors) / 4
    scores = np.where(data["label"] == 0, -np.inf, vectors[:50] @ vectors.T)
    assert np.allclose(np.sort(scores)[:, :-4:-1], search.best.scores)


def test_tables_without_an_answer(spark):
    anchors = F.col("vec_id") >= 0
    for rows in ([], [(1, [1.0], "a", 0.0)], [(1, [1.0], "a", 0.0), (2, [1.0], "a", 0.0)], [(1, None, "a", 0.0)]):
        assert hard_negatives(spark.createDataFrame(rows, COLUMNS), anchors).collect() == []
