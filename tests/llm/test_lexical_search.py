import math
import re
from collections import Counter

import pytest

from emberlake.llm.lexical_search import rank_documents
from tests.llm.corpus import documents, empty_documents, made_up_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(texts, queries, k):
    """Every document scored for every query, by the formula."""
    docs = [Counter(words(t)) for t in texts]
    n, total = sum(map(bool, docs)), sum(d.total() for d in docs)
    holders = Counter(w for d in docs for w in d)
    rows = set()
    for query, text in queries:
        scores = []
        for doc_id, doc in enumerate(docs):
            m = 25 + 75 * doc.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
                        * (10 ** 9 * doc[w] // (1000 * doc[w] + 8 * m)) for w in words(text) if doc[w])
            scores.append((-score, doc_id))
        rows |= {(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


@pytest.mark.parametrize("block_bytes", [1_000_000, 200])
def test_same_ranking_as_scoring_everything(spark, block_bytes):
    texts = made_up_texts(400)
    queries = [(i, t) for i, t in enumerate([*made_up_texts(40, seed=2), "amber AMBER amber1 x", "nowhere found"])]
    table = spark.createDataFrame([*queries, (None, "amber")], "item_id int, text string")
    found = rank_documents(documents(spark, texts), table, k=7, block_bytes=block_bytes)
    assert found.schema["query_id"].dataType.simpleString() == "int"
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(texts, queries, 7)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "amber birch"), (1, "amber birch"), (None, "amber"), (2, "cedar")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "birch")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in rank_documents(docs, queries).orderBy("rank").collect()] == [(1, 1), (2, 1)]


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert rank_documents(empty_documents(spark), queries).collect() == []
    assert rank_documents(documents(spark, ["amber"]), queries.limit(0)).collect() == []
