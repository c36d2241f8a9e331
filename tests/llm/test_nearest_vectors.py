import numpy as np

from emberlake.llm.nearest_vectors import DualSearch, cover_tree, top_k


def test_same_answers_as_scoring_everything(spark):
    pick = np.random.default_rng(4)
    centres = pick.integers(-200, 200, (6, 8))
    data = [(centres[i % 6] + pick.integers(-20, 20, 8)).tolist() for i in range(1500)]
    data[10] = data[20] = data[30] = data[0]  # ties
    rows = [(i, v, 1.0) for i, v in enumerate(data)]
    table = spark.createDataFrame([(i, list(map(float, v)), x) for i, v, x in rows], "vec_id long, embedding array<double>, score double")
    odd = spark.createDataFrame([(5000, None), (5001, [float("nan")] * 8), (5002, [None] * 8), (None, [9e3] * 8), (5003, [1.0, 2.0])],
                                "vec_id long, embedding array<double>")
    table = table.select("vec_id", "embedding").union(odd).union(table.select("vec_id", "embedding").limit(5))
    for block in (8192, 300):  # one pair of blocks, then several
        found = top_k(table, table.where("vec_id % 10 = 0"), k=5, block_rows=block).collect()
        scores = np.array(data) @ np.array(data).T
        expected = {(q, rank + 1, int(v), float(scores[q, v])) for q in range(0, 1500, 10)
                    for rank, v in enumerate(sorted((v for v in range(1500) if v != q), key=lambda v: (-scores[q, v], v))[:5])}
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert top_k(empty, empty).collect() == top_k(one, one).collect() == top_k(empty, one).collect() == []


def levels(node):
    return 1 + max(map(levels, node.children), default=0)


def test_nodes_cover_their_points():
    points = np.random.default_rng(1).normal(size=(5000, 16))
    nodes = [cover_tree(points)]
    assert levels(nodes[0]) > 2
    while nodes:
        node = nodes.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        nodes += node.children


def test_clustered_vectors_are_mostly_skipped():
    pick = np.random.default_rng(2)
    centres = pick.integers(-200, 200, (40, 12))
    data = (centres[np.arange(8000) % 40] + pick.integers(-9, 9, (8000, 12))).astype(float)
    queries, ids = data[::20], np.arange(8000)
    search = DualSearch(queries, ids[::20], np.full(len(queries), -np.inf), data, ids, 5)
    assert search.compared < 0.3 * len(queries) * len(data)
    scores = queries @ data.T
    scores[np.arange(len(queries)), ids[::20]] = -np.inf
    assert (search.best.scores == -np.sort(-scores, axis=1)[:, :5]).all()
