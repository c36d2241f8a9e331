import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from emberlake.llm.language_model import DISCOUNT, STRENGTH, pack, pack_keys, score_texts, seat, unpack, unpack_keys
from tests.llm.corpus import documents, empty_documents, made_up_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_base_score_equal_brute_force(spark):
    texts = made_up_texts(150)
    docs = documents(spark, texts).withColumn("trained", F.col("doc_id") % 3 > 0)
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    for size in (2_000_000, 500):  # one batch per task, then several
        found = {r.doc_id: r for r in score_texts(docs, "trained", batch_tokens=size).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = tokens(text)
            base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
            assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
                len(words), sum(counts[w] > 0 for w in words), counts.total())
            assert math.isclose(found[i].base_score, base, rel_tol=1e-9)


def test_probabilities_sum_to_one(spark):
    texts = ["xa ya xa za", "xa ya ya", "za xa", "ya"] * 5
    words = ["xa", "ya", "za", "unseena"]
    probes = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    docs = documents(spark, texts + probes).withColumn("trained", F.col("doc_id") < len(texts))
    chance = {(texts + probes)[r.doc_id]: 10 ** r.score for r in score_texts(docs, "trained").where("not doc_id < 20").collect()}
    # What one more word does to the probability of a text, and from that the sum over texts of any length.
    longer = np.array([[chance[f"{v} {w}"] / chance[v] for w in words] for v in words])
    rest = np.array([chance[w] for w in words]) @ np.linalg.inv(np.eye(len(words)) - longer)
    assert math.isclose(chance[""] + rest.sum(), 1, rel_tol=1e-4)


def draws(customers, odds):
    return seat(np.full(5000, customers), lambda g, t: g[0] + 0 * t, np.full((1, 5000), odds), np.random.default_rng(2).random((2, 5000)))


def test_tables_are_those_of_moving_one_customer_at_a_time():
    pick = np.random.default_rng(1)
    assert draws(0, 1.0).max() == 0 and (draws(1, 1.0) == 1).all()
    for customers, odds in ((2, 0.5), (6, 0.5), (40, 2.0)):
        sizes, seen = [1] * customers, []
        for move in range(400 * customers):
            table = pick.choice(len(sizes), p=np.array(sizes) / customers)
            sizes[table] -= 1
            sizes = [n for n in sizes if n]
            weights = np.array([*(n - DISCOUNT for n in sizes), odds])
            table = pick.choice(len(weights), p=weights / weights.sum())
            sizes = sizes + [1] if table == len(sizes) else [n + (i == table) for i, n in enumerate(sizes)]
            if move > 40 * customers:
                seen.append(len(sizes))
        assert abs(draws(customers, odds).mean() / np.mean(seen) - 1) < 0.1


def test_tables_of_many_customers():
    """Against adding up all ways to seat them, which takes too long for every dish of a corpus."""
    for customers, odds in ((300, 0.5), (300, 5.0), (2000, 40.0)):
        tables = np.arange(customers + 1)
        ways = (tables == 1).astype(float)
        for n in range(1, customers):
            ways = odds * np.concatenate([[0], ways[:-1]]) + np.maximum(0, n - DISCOUNT * tables) * ways
            ways /= ways.max()
        assert abs(draws(customers, odds).mean() / (ways @ tables / ways.sum()) - 1) < 0.05


def test_held_out_texts_are_likelier_than_under_the_base(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).withColumn("trained", F.col("doc_id") % 7 > 0)
    held = score_texts(docs, "trained").where("doc_id % 7 = 0")
    assert held.where("score > base_score").count() > 0.9 * held.count()


def test_empty_table(spark):
    assert score_texts(empty_documents(spark).withColumn("trained", F.lit(True)), "trained").collect() == []
    nothing = documents(spark, ["a b"]).withColumn("trained", F.lit(False))
    assert score_texts(nothing, "trained").first().train_tokens == 0


def test_the_whole_word_before_counts(spark):
    texts = ["xa ya", "za wa"] * 20  # "xa" and "za" end alike
    docs = documents(spark, texts + ["xa ya", "xa wa"]).withColumn("trained", F.col("doc_id") < len(texts))
    for size in (2_000_000, 7):  # one batch per task, then several
        likely, unlikely = (r.score for r in score_texts(docs, "trained", batch_tokens=size).where("doc_id >= 40").orderBy("doc_id").collect())
        assert likely > unlikely + 1


def plain_scores(trained, texts, samples=60):
    """Customers leave and sit down again one by one; chances are averaged over all samples after the first ten."""
    pick, words = random.Random(3), [tokens(t) for t in trained]
    pairs = [(a, b) for w in words for a, b in zip([None, *w], w)]
    vocabulary = {b for _, b in pairs}
    rooms = defaultdict(lambda: defaultdict(list))  # context, then word: customers at each table; "top" is the parent

    def chance(room, word):
        below = 1 / (len(vocabulary) + 1) if room == "top" else chance("top", word)
        every = [n for at in rooms[room].values() for n in at]
        at = rooms[room].get(word, [])
        return (sum(at) - DISCOUNT * len(at) + (STRENGTH + DISCOUNT * len(every)) * below) / (STRENGTH + sum(every))

    def sit(room, word):
        below = 1 / (len(vocabulary) + 1) if room == "top" else chance("top", word)
        at, every = rooms[room][word], sum(map(len, rooms[room].values()))
        new = (STRENGTH + DISCOUNT * every) * below
        choice = pick.choices(range(len(at) + 1), [*(n - DISCOUNT for n in at), new])[0]
        if choice < len(at):
            at[choice] += 1
        else:
            at.append(1)
            if room != "top":
                sit("top", word)

    def leave(room, word):
        at = rooms[room][word]
        table = pick.choices(range(len(at)), at)[0]
        at[table] -= 1
        if not at[table]:
            at.pop(table)
            if room != "top":
                leave("top", word)

    for context, word in pairs:
        sit((context,), word)
    sums = Counter()
    for sample in range(samples):
        for context, word in pairs:
            leave((context,), word)
            sit((context,), word)
        if sample >= 10:
            for t in texts:
                for a, b in set(zip([None, *tokens(t)], tokens(t))):
                    sums[t, a, b] += chance((a,), b) / (samples - 10)
    return [sum(math.log10(sums[t, a, b]) for a, b in zip([None, *tokens(t)], tokens(t))) for t in texts]


def test_scores_are_close_to_seating_one_by_one(spark):
    pick = random.Random(6)
    trained = [" ".join(pick.choice(["xa ya", "ya za", "za", "wa xa", "va"]) for _ in range(pick.randint(1, 9))) for _ in range(80)]
    texts = ["xa ya", "ya xa wa", "va va va", "za unseena xa", "", "wa ya za xa ya za"]
    docs = documents(spark, trained + texts).withColumn("trained", F.col("doc_id") < 80)
    found = [r.score for r in score_texts(docs, "trained", sweeps=4, number=8).where("doc_id >= 80").orderBy("doc_id").collect()]
    assert np.allclose(found, plain_scores(trained, texts), rtol=0.1, atol=0.1)


def test_packed_numbers_come_back():
    for values in ([], [0], [0, 0], [255], [256, 0, 3], [2**62, 1]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
    keys = np.array([0, 5, 2**63 + 1, 2**64 - 1], np.uint64)
    assert (unpack_keys(pack_keys(keys)) == keys).all()
    assert unpack(pack(np.array([1.0, 0.0, 7.0]))).tolist() == [1, 0, 7]
    assert unpack(pack(np.array([True, False]))).tolist() == [1, 0]
