"""Scores texts with a hierarchical Pitman-Yor word model learned from the whole corpus.

Every context - the whole word before - is a restaurant whose dishes are words, and all contexts
share one parent restaurant over a uniform base. Tables are seated by Gibbs sampling, and predictive
probabilities are averaged over independent chains.

Documents are encoded in batches. Shards of hashed word pairs tell each batch how often its pairs
occur in the whole corpus, and shards of words add up the customers and tables of each word, as a
dish and as a context. Tables are drawn where the pairs are, from random numbers that depend only on
the pair, so that all batches that hold a pair seat it alike. Neither texts nor single tokens are
sent to a shard, and a word that occurs everywhere costs one entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from emberlake.session import stored

END = 0  # stands for the end of a text, which counts as a word and comes before the next text's first
DISCOUNT, STRENGTH = 0.75, 1.0
MOST = 128  # customers of one dish up to which the number of their tables is drawn exactly
TEXTS = "batch long, docs binary, sizes binary, tokens binary, words binary, contexts binary, dishes binary, counts binary"
FOUND = "batch long, shard int, found binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte of equal weight, without the bytes that are zero in all."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(7, "little") + bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, width = int.from_bytes(data[:7], "little"), data[7]
    out = np.zeros((size, 8), np.uint8)
    if width:
        out[:, :width] = np.frombuffer(pa.decompress(data[8:], width * size, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    return out.view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data).view(np.uint64), dtype=np.uint64)


def mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of two hashes, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted hashes belong to, in order, and where the hashes of each stand."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)


def chances(keys: np.ndarray, seed: int) -> np.ndarray:
    """Two random numbers from 0 to 1 for each key; they depend on nothing but the key and the seed."""
    return np.array([(mixed(keys, np.uint64(2 * seed + i)) >> np.uint64(11)) * 2.0**-53 for i in (0, 1)])


def encoded(docs: DataFrame, batch_tokens: int) -> DataFrame:
    """A row per batch of documents: its words as sorted hashes, its different pairs of words in order (as
    places among the words, with their counts in training texts), and the pair of each token."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Places(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = len(self)
                return self[word]

        known = Places({None: 0})
        batch = TaskContext.get().partitionId() << 32
        held: list[tuple[int, bool, np.ndarray]] = []

        def finish() -> pa.RecordBatch:
            hashes = [END, *(xxhash.xxh3_64_intdigest(w) or 1 for w in known if w is not None)]
            words, place = np.unique(np.array(hashes, np.uint64), return_inverse=True)
            docs, trained, tokens = zip(*held)
            sizes, tokens = np.array([len(t) for t in tokens]), place[np.concatenate(tokens)]
            before = np.roll(tokens, 1)  # every text ends with END, the last one too
            _, first, pair = np.unique(before * len(words) + tokens, return_index=True, return_inverse=True)
            counts = np.bincount(pair, np.repeat(trained, sizes))
            row = (batch, np.array(docs).tobytes(), pack(sizes), pack(pair), pack_keys(words),
                   pack(np.diff(before[first], prepend=0)), pack(tokens[first]), pack(counts))
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [f.split()[0] for f in TEXTS.split(", ")])

        total = 0
        for part in batches:
            for row, train, text in zip(*(part.column(i) for i in range(3))):
                words = (text.as_py() or "").encode().lower().split()
                held.append((row.as_py(), train.as_py(), np.array([*map(known.__getitem__, words), 0], np.int32)))
                total += len(words) + 1
                if total >= batch_tokens:
                    yield finish()
                    batch, total, known = batch + 1, 0, Places({None: 0})
                    held.clear()
        if held:
            yield finish()

    return docs.mapInArrow(encode, TEXTS)


def merged(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For hashes of several batches: the place of each among the different ones, how to sort them,
    where each different one starts in that order, and where to split by batch."""
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    new = np.concatenate([[True], np.diff(every[order]) != 0])
    place = np.empty(len(every), np.int64)
    place[order] = np.cumsum(new) - 1
    return place, order, np.flatnonzero(new), np.cumsum([len(k) for k in keys])[:-1]


def pair_counts(asks: pd.DataFrame) -> pd.DataFrame:
    """How often each pair of one shard occurs, doubled, plus one for the first batch that holds it."""
    asks = asks.sort_values("batch")
    place, order, starts, ends = merged([unpack_keys(k) for k in asks["keys"]])
    counts = np.concatenate([unpack(c) for c in asks["found"]])
    answer = 2 * np.add.reduceat(counts[order], starts)[place]
    answer[order[starts]] += 1
    return pd.DataFrame({"batch": asks["batch"], "shard": asks["shard"], "found": [pack(a) for a in np.split(answer, ends)]})


@cache
def arrangements() -> np.ndarray:
    """Row n, column t: the logarithm of how many ways n customers can share t tables, each way weighted by
    how it draws them to tables. The last row holds for any larger n, up to a factor of its own."""
    ways = np.full((MOST + 2, MOST + 1), -np.inf)
    ways[1, 1] = 0
    t = np.arange(1, MOST + 1)
    for n in range(1, MOST):
        stay = np.log(np.maximum(n - DISCOUNT * t, 1e-300)) + ways[n, 1:]
        ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], stay)
    ways[-1, 1:] = -np.cumsum(np.log(DISCOUNT * np.maximum(1, t - 1))) + np.log(DISCOUNT)
    return ways


def seat(customers: np.ndarray, odds: Callable[[np.ndarray, np.ndarray], np.ndarray], given: np.ndarray,
         chance: np.ndarray) -> np.ndarray:
    """A draw of how many tables each dish's customers share, given everybody else.

    ``odds(given, t)`` are a new table's when the dish has t, with a column of ``given`` and two random
    numbers for each dish. Up to ``MOST`` customers the draw is exact; for more it takes the limit for many
    customers, in which the tables after the first are Poisson distributed if the odds do not change.
    """
    tables = np.minimum(customers, 1).astype(float)
    kind = np.minimum(customers, MOST + 1).astype(np.int64)
    order = np.argsort(kind, kind="stable")
    for n, rows in zip(np.unique(kind), np.split(order, np.flatnonzero(np.diff(kind[order])) + 1)):
        if n < 2:
            continue
        if n > MOST:
            some = given[:, rows]
            mean = odds(some, odds(some, 1.0) / DISCOUNT / 2) / DISCOUNT
            normal = np.sqrt(-2 * np.log1p(-chance[0][rows])) * np.cos(2 * np.pi * chance[1][rows])
            tables[rows] = np.clip(np.rint(1 + mean + np.sqrt(mean) * normal), 1, customers[rows])
            rows = rows[mean < MOST / 4]
        t = np.arange(1, min(n, MOST) + 1)
        for part in np.array_split(rows, len(rows) * len(t) // 250_000 + 1):
            opened = np.log(odds(given[:, part, None], t[:-1].astype(float)))
            weight = arrangements()[n, t] + np.pad(np.cumsum(opened, axis=1), ((0, 0), (1, 0)))
            share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[part] = 1 + (share < chance[0][part][:, None] * share[:, -1:]).sum(axis=1)
    return tables


@dataclass
class Restaurants:
    """A batch's different pairs. ``own`` marks the pairs that this batch adds to the sums,
    ``many`` are the places of those that occur more than once, most frequent first."""

    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    many: np.ndarray


def pairs_of(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The context and the dish of each pair, as places among the batch's words."""
    return np.cumsum(unpack(row["contexts"])), unpack(row["dishes"])


def pair_keys(row: pd.Series, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs' hashes, sorted, and which pair each belongs to."""
    contexts, dishes = pairs_of(row)
    keys = mixed(names[contexts], names[dishes])
    order = np.argsort(keys)
    return keys[order], order


def restaurants(row: pd.Series, found: np.ndarray) -> Restaurants:
    """From what the shards answered about each pair."""
    counts, own = found >> 1, found & 1
    many = np.flatnonzero(counts > 1)
    many = many[np.argsort(-counts[many], kind="stable")]
    return Restaurants(*pairs_of(row), counts, own, many)


@dataclass
class Totals:
    """Sums over the corpus: tokens, different words, and the parent's customers and tables by chain."""

    tokens: float
    words: float
    customers: np.ndarray
    tables: np.ndarray

    def base(self) -> np.ndarray:
        return (STRENGTH + DISCOUNT * self.tables) / (self.words + 1)


@dataclass
class Words:
    """What the shards know of a batch's words: how often each occurs and, by chain, its customers and
    tables in the parent and its tables as a context. A word occurs as often as a context as it does."""

    seen: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    opened: np.ndarray

    def shares(self, totals: Totals) -> np.ndarray:
        """By chain, each word's probability in the parent."""
        return (self.customers - DISCOUNT * self.tables + totals.base()[:, None]) / (STRENGTH + totals.customers[:, None])


def words_of(answers: pd.DataFrame, chains: int) -> Words:
    found = np.concatenate([unpack(a).reshape(1 + 3 * chains, -1) for a in answers.sort_values("shard")["found"]], axis=1)
    return Words(found[0], *np.split(found[1:], 3))


def seatings(of: Restaurants, names: np.ndarray, before: np.ndarray, words: Words, totals: Totals, sweep: int) -> np.ndarray:
    """By chain, the tables of the batch's pairs that occur more than once. A pair's customers all get up,
    with the tables that they had ``before`` here and their seats in the parent, and sit down again."""
    contexts, dishes = of.contexts[of.many], of.dishes[of.many]
    keys, out = mixed(names[contexts], names[dishes]), []
    for i, own in enumerate(before):
        others = words.customers[i][dishes] - own
        parent = others - DISCOUNT * np.maximum(1, np.minimum(words.tables[i][dishes], others)) + totals.base()[i]
        given = np.array([STRENGTH + DISCOUNT * (words.opened[i][contexts] - own), parent, STRENGTH + totals.customers[i] - own])
        out.append(seat(of.counts[of.many], lambda g, t: (g[0] + DISCOUNT * t) * (g[1] + t) / (g[2] + t), given,
                        chances(keys, sweep * len(before) + i)))
    return np.array(out)


def table_sums(row: pd.Series, of: Restaurants, names: np.ndarray, tables: np.ndarray, shards: int) -> pd.DataFrame:
    """For each shard its words in this batch, how often they occur, and the tables of the batch's own pairs
    by dish and by context; as shard -1 what is known of the pairs, and the tables themselves."""
    once, own = (of.counts == 1) & (of.own == 1), of.own[of.many]
    sums = [np.bincount(of.dishes, unpack(row["counts"]), len(names))]
    for words in (of.dishes, of.contexts):
        ones = np.bincount(words[once], minlength=len(names))
        sums += [ones + np.bincount(words[of.many], t * own, len(names)) for t in tables]
    sums = np.array(sums)
    rows = [(row["batch"], i, pack_keys(names[s]), pack(sums[:, s].ravel())) for i, s in by_shard(names, shards)]
    return pd.DataFrame([*rows, (row["batch"], -1, pack(2 * of.counts + of.own), pack(tables.ravel()))], columns=["batch", "shard", "keys", "found"])


def word_totals(asks: pd.DataFrame, totals: Totals | None, sweep: int, chains: int) -> pd.DataFrame:
    """Add up one shard's words over all batches, seat the parent's customers, and answer each batch."""
    asks = asks.sort_values("batch")
    place, order, starts, ends = merged([unpack_keys(k) for k in asks["keys"]])
    sums = np.concatenate([unpack(s).reshape(1 + 2 * chains, -1) for s in asks["found"]], axis=1)
    sums = np.add.reduceat(sums[:, order], starts, axis=1)
    customers = sums[1:1 + chains]
    chance = np.random.default_rng([int(asks["shard"].iloc[0]), sweep])
    tables = np.minimum(customers, 1)
    if totals:
        others = STRENGTH + DISCOUNT * totals.tables * (1 - 1 / totals.words)  # without a word's own, on average
        tables = np.array([seat(c, lambda g, t: (g[0] + DISCOUNT * t) / (totals.words + 1), np.full((1, len(c)), x),
                                chance.random((2, len(c)))) for c, x in zip(customers, others)])
    answer = np.concatenate([sums[:1 + chains], tables, sums[1 + chains:]])
    whole = [sums[0].sum(), (sums[0] > 0).sum(), *customers.sum(axis=1), *tables.sum(axis=1)]
    return pd.DataFrame({"batch": asks["batch"], "shard": asks["shard"],
                         "found": [pack(answer[:, p].ravel()) for p in np.split(place, ends)],
                         "totals": [[float(x) for x in whole], *[None] * (len(asks) - 1)]})


def scores(row: pd.Series, of: Restaurants, tables: np.ndarray, words: Words, totals: Totals) -> pd.DataFrame:
    sizes, pair, shares = unpack(row["sizes"]), unpack(row["tokens"]), words.shares(totals)
    chance = len(tables) * np.where(of.counts == 1, 1 - DISCOUNT, of.counts)
    for t, opened, share in zip(tables, words.opened, shares):
        chance[of.many] -= DISCOUNT * t
        chance += (STRENGTH + DISCOUNT * opened)[of.contexts] * share[of.dishes]
    logs = np.log10(chance / len(tables) / (STRENGTH + words.seen)[of.contexts])
    plain = np.log10((words.seen + 1) / (totals.tokens + totals.words + 1))[of.dishes]
    known = (words.seen > 0)[of.dishes].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    return pd.DataFrame({
        "doc_id": np.frombuffer(row["docs"], np.int64), "n_tokens": sizes, "n_known": np.add.reduceat(known[pair], starts),
        "train_tokens": int(totals.tokens), "base_score": np.add.reduceat(plain[pair], starts),
        "score": np.add.reduceat(logs[pair], starts)})


def score_texts(docs: DataFrame, trained: str, doc_id: str = "doc_id", text: str = "text", sweeps: int = 2,
                number: int = 3, batch_tokens: int = 2_000_000) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` of them seen in training,
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10 probabilities.

    ``trained`` names the boolean column of documents to learn from. Words are separated by white
    space and lower-cased (A-Z). Null texts have no words. Ids must be whole numbers; repeated rows
    stay repeated and count as often as they occur. With nothing to learn from, every word is
    equally likely. ``number`` chains are seated anew ``sweeps`` times, at least once, each time given
    the seating before; the last seating of each counts.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(trained), F.lit(False)), F.col(text).cast("string"))
    numbered = rows.select(F.coalesce(rows[0], F.lit(-2**63)), rows[1], rows[2])
    texts = stored(encoded(numbered, batch_tokens), "encoded").rows
    asked = "batch long, shard int, keys binary, found binary"

    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, row in part.iterrows():
                keys, order = pair_keys(row, unpack_keys(row["words"]))
                counts = unpack(row["counts"])[order]
                yield pd.DataFrame([(row["batch"], i, pack_keys(keys[s]), pack(counts[s])) for i, s in by_shard(keys, shards)],
                                   columns=["batch", "shard", "keys", "found"])

    pairs = ["words", "contexts", "dishes", "counts"]
    counted = stored(texts.select("batch", *pairs).mapInPandas(ask, asked).groupBy("shard").applyInPandas(pair_counts, FOUND), "pairs")

    def with_answers(columns: list[str], **answers: DataFrame) -> PandasCogroupedOps:
        """Each batch beside what the shards of pairs or of words have answered it, and its last seating."""
        named = [rows.select("batch", "shard", "found", (F.col("keys") if "keys" in rows.columns else F.lit(None)).alias("keys"),
                             F.lit(name).alias("of")) for name, rows in answers.items()]
        return texts.select("batch", *columns).groupBy("batch").cogroup(reduce(DataFrame.union, named).groupBy("batch"))

    last, totals = {"pairs": counted}, None

    def known() -> dict[str, DataFrame]:
        return {name: step.rows.where((F.col("shard") < 0) == (name == "tables")) for name, step in last.items()}

    def last_seating(parts: dict[str, pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        row = parts["tables"].iloc[0]
        return unpack(row["keys"]), unpack(row["found"]).reshape(number, -1)

    for sweep in range(sweeps + 1):
        def seated(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            """At first one table for each pair, then all customers anew given the seating before."""
            row, parts = batch.iloc[0], dict(list(found.groupby("of")))
            names = unpack_keys(row["words"])
            if totals is None:
                answers = np.concatenate([unpack(f) for f in parts["pairs"].sort_values("shard")["found"]])
                of = restaurants(row, answers[np.argsort(pair_keys(row, names)[1])])
                tables = np.ones((number, len(of.many)))
            else:
                known_pairs, before = last_seating(parts)
                of = restaurants(row, known_pairs)
                tables = seatings(of, names, before, words_of(parts["words"], number), totals, sweep)
            return table_sums(row, of, names, tables, shards)

        tables = stored(with_answers(pairs, **known()).applyInPandas(seated, asked), "tables")
        words = stored(tables.rows.where("shard >= 0").groupBy("shard").applyInPandas(
            lambda asks: word_totals(asks, totals, sweep, number), f"{FOUND}, totals array<double>"), "words")
        for step in last.values():
            step.drop()
        last = {"tables": tables, "words": words}
        added = words.rows.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").sum("col").orderBy("pos").collect()
        added = np.array([r[1] for r in added] or [0.0] * (2 + 2 * number))
        totals = Totals(added[0], added[1], *np.split(added[2:], 2))

    def score(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, parts = batch.iloc[0], dict(list(found.groupby("of")))
        known_pairs, tables = last_seating(parts)
        return scores(row, restaurants(row, known_pairs), tables, words_of(parts["words"], number), totals)

    scored = with_answers(["docs", "sizes", "tokens", "contexts", "dishes"], **known()).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))
