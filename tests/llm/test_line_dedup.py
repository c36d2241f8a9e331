import re

import numpy as np

from emberlake.llm import line_dedup
from emberlake.llm.line_dedup import (CuckooFilter, add_documents, drop_repeated_lines, empty_index,
                                      remove_documents, repeated_lines)
from tests.llm.corpus import documents, empty_documents, made_up_texts


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(texts):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = {}
    for i, parts in lines.items():
        for line in parts:
            holders.setdefault(key(line), set()).add(i)
    kept = {i: [x for x in parts if len(key(x)) < 10 or min(holders[key(x)]) == i] for i, parts in lines.items()}
    return {i: ("\n".join(kept[i]), len(lines[i]), len(lines[i]) - len(kept[i])) for i in texts}


def texts_with_shared_lines():
    texts = made_up_texts(150)
    for i in range(20, 150, 3):
        texts[i] = (texts[i] or "") + "\n  A line that MANY share \t\nééééé\nééééééééé\n" + "same line here" * (i % 2)
    return texts


def rows(found):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}


def test_same_lines_as_brute_force(spark):
    texts = texts_with_shared_lines()
    assert rows(drop_repeated_lines(documents(spark, texts))) == brute_force(dict(enumerate(texts)))


def test_removed_documents_leave_no_trace(spark):
    texts = texts_with_shared_lines()
    docs = documents(spark, texts)
    early, late = docs.where("doc_id < 70"), docs.where("doc_id >= 70")
    index = add_documents(add_documents(empty_index(spark), early), late)
    assert rows(drop_repeated_lines(docs, index)) == brute_force(dict(enumerate(texts)))
    index = remove_documents(index, early.select("doc_id").where("doc_id != 30"))
    left = docs.where("doc_id >= 70 or doc_id = 30")
    fresh = add_documents(empty_index(spark), left)
    assert sorted(index.counts.collect()) == sorted(fresh.counts.collect())
    assert sorted(repeated_lines(index).collect()) == sorted(repeated_lines(fresh).collect())
    assert rows(drop_repeated_lines(left, index)) == brute_force({i: t for i, t in enumerate(texts) if i >= 70 or i == 30})


def test_a_growing_index_gets_more_filters(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1)
    monkeypatch.setattr(line_dedup, "PART_ROWS", 1)
    texts = [f"shared line number {i % 100}\nanother line {i}" for i in range(200)]
    docs = documents(spark, texts)
    few = add_documents(empty_index(spark), docs.where("doc_id < 110"))
    index = add_documents(few, docs.where("doc_id >= 110"))
    assert (few.shards, index.shards) == (64, 128)  # 10 and then 100 shared lines
    assert rows(drop_repeated_lines(docs, index)) == brute_force(dict(enumerate(texts)))


def test_filters_keep_working_as_the_index_grows(spark):
    texts = ["\n".join(f"shared line number {i}" for i in range(n)) for n in (100, 100, 12_000, 12_000)]
    docs = documents(spark, texts)
    index = add_documents(empty_index(spark), docs.where("doc_id < 2"))
    index = add_documents(index, docs.where("doc_id >= 2"))
    filters = [CuckooFilter(np.frombuffer(r.cells, np.uint16).reshape(-1, 4)) for r in index.filters.collect()]
    unknown = [np.random.default_rng(i).bytes(16) for i in range(500)]
    assert len(filters) == 64 and all(f.contains(unknown).mean() < 0.1 for f in filters)
    assert rows(drop_repeated_lines(docs, index)) == brute_force(dict(enumerate(texts)))


def test_filter_forgets_removed_keys():
    keys = [np.random.default_rng(i).bytes(16) for i in range(3000)]
    cells = CuckooFilter.sized(2000)
    cells.insert(keys[:2000])
    assert len(cells.cells) and cells.contains(keys[:2000]).all() and cells.contains(keys[2000:]).mean() < 0.01
    cells.remove(keys[:1000])
    assert cells.contains(keys[1000:2000]).all() and cells.contains(keys[:1000]).mean() < 0.01
    small = CuckooFilter.sized(1)
    small.insert(keys)
    assert small.contains(keys).all()


def test_empty_table_and_repeated_rows(spark):
    assert drop_repeated_lines(empty_documents(spark)).collect() == []
    docs = documents(spark, ["one line of text"])
    assert [r.n_dropped for r in drop_repeated_lines(docs.union(docs)).collect()] == [0, 0]
