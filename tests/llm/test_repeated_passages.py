import random
from collections import Counter

import numpy as np

from emberlake.llm import repeated_passages
from emberlake.llm.repeated_passages import crowded_keys, remove_repeats, repeated_starts, runs, suffix_array
from tests.llm.corpus import documents, empty_documents, made_up_texts


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), np.flatnonzero(gone).tolist(), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def edited_texts():
    texts = made_up_texts(120)
    base = next(t for t in texts if t and len(t) > 500)
    texts += [base[:i * 7] + "#" + base[i * 7:] for i in range(25)]  # near copies, each with one edit
    texts += ["abc" * 150, "0123456789" * 30 + "x" + "0123456789" * 15, "unique start " + "xyzzy " * 60, "é" * 300]
    return texts


def removed(spark, texts, length):
    return {r.doc_id: (r.n_bytes, [i for s in r.spans for i in range(s.start, s.end)], bytes(r.kept))
            for r in remove_repeats(documents(spark, texts), length).collect()}


def test_same_bytes_as_brute_force(spark):
    texts = edited_texts()
    for length in (40, 200):
        assert removed(spark, texts, length) == dict(enumerate(brute_force(texts, length)))


def test_crowded_keys_change_no_result(spark, monkeypatch):
    texts = edited_texts()
    keys = {key for t in texts for *_, key, _ in runs((t or "").encode(), 40)}
    for chosen in (keys, {k for k in keys if k % 2}):
        monkeypatch.setattr(repeated_passages, "crowded_keys", lambda *_: frozenset(chosen))
        assert removed(spark, texts, 40) == dict(enumerate(brute_force(texts, 40)))


def test_forms_filled_in_differently_crowd_a_key(spark):
    form = "This made-up form has one long line that all of its copies share, and a number: "
    filled = documents(spark, [f"{form}{i}" for i in range(200)])
    assert crowded_keys(filled, 60, shards=8, share=1.0)
    assert not crowded_keys(documents(spark, made_up_texts(100)).dropna(), 60, shards=8, share=1.0, least=150)


def test_suffix_array_and_repeated_strings():
    pick = random.Random(2)
    for _ in range(60):
        texts = ["".join(pick.choice("ab") for _ in range(pick.randint(0, 60))).encode() for _ in range(4)]
        joined = b"".join(texts)
        if not joined:
            continue
        order, _ = suffix_array(np.frombuffer(joined, np.uint8), 12)
        assert [joined[i:i + 12] for i in order] == sorted(joined[i:i + 12] for i in range(len(joined)))
        counts = Counter(t[i:i + 12] for t in texts for i in range(len(t) - 11))
        assert [r.tolist() for r in repeated_starts(texts, 12)] == [
            [i for i in range(len(t) - 11) if counts[t[i:i + 12]] > 1] for t in texts]


def test_empty_table(spark):
    assert remove_repeats(empty_documents(spark)).collect() == []
