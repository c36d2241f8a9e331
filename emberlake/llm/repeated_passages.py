"""Removes passages that occur more than once in a corpus, byte for byte.

Strings of the given length are gathered by the smallest hash among the short grams they contain, so
equal strings always meet in one shard, as part of a run of neighbours with the same smallest hash.
Runs that occur more than once are repeated throughout and need no text. Only where different runs
meet do shards receive text - once per different run - and find its repeated strings with a suffix
array and common prefixes. Blocks of documents look up the shards' answers by binary search.

Where very many different runs share a key, as in a form that every document fills in differently,
one shard could not hold them. Their strings are counted one by one, by digest, over all shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import fresh_folder


def runs(text: bytes, length: int, loops: bool = False) -> list[tuple[int, int, int, bool]]:
    """(first, last, key, loop): the strings that start from ``first`` to ``last`` share their key.

    Keys hash grams of a sixth to a third of the length, long enough that common phrases do not
    bring strangers together. If asked for, ``loop`` says whether the key's gram occurs in the run
    again, as it does wherever two of its strings are equal.
    """
    if len(text) < length:
        return []
    low, gram = sliding_window_view(np.frombuffer(text, np.uint8), 8).copy().view("<u8")[:, 0], 8
    while True:
        low = (low ^ (low >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        if 6 * gram > length:
            break
        low = (low[:-gram] * np.uint64(0x9E3779B97F4A7C15)) ^ (low[gram:] * np.uint64(0xC2B2AE3D27D4EB4F))
        gram *= 2
    grams, width, step = low, length - gram + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[:step - width], low[width - step:])
    starts = np.flatnonzero(np.diff(low, prepend=~low[:1]))
    lasts, keys = np.append(starts[1:], len(low)) - 1, low[starts]
    again = [loops and np.count_nonzero(grams[a:b + width] == k) > 1 for a, b, k in zip(starts, lasts, keys)]
    return list(zip(starts.tolist(), lasts.tolist(), keys.view(np.int64).tolist(), again))


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by their next ``depth`` bytes (at least 8), and each position's rank.

    Ranks by 8 bytes are refined to 16, 32 and so on; positions that are already alone keep theirs.
    """
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    first = sliding_window_view(padded, 8)[:len(text)].copy().view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    sorted_keys = first[order]
    heads = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    rank = np.empty(len(text) + depth, np.int64)
    rank[len(text):] = -1
    rank[order] = np.repeat(heads, np.diff(heads, append=len(order)))
    known = 8
    while known < depth:
        step = min(known, depth - known)
        sizes = np.bincount(rank[:len(text)], minlength=len(text))
        slots = np.flatnonzero(np.repeat(sizes[sizes > 0] > 1, sizes[sizes > 0]))
        if not len(slots):
            break
        open_ = order[slots]
        group, after = rank[open_], rank[open_ + step]
        by = np.argsort(group * (len(text) + 1) + after + 1)
        open_, group, after = open_[by], group[by], after[by]
        order[slots] = open_
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        rank[open_] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        known += step
    return order, rank[:len(text)]


def common_prefixes(text: bytes, order: np.ndarray, most: int, wanted: np.ndarray) -> np.ndarray:
    """How many bytes (up to ``most``) each ``wanted`` position shares with the one before it in order.

    Going from left to right, a position shares at least one byte less than its left neighbour did,
    unless that one shared ``most``: positions that are equal so far are in no order.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(wanted & (before >= 0))
    shared, last, end, out = 0, -2, len(text), np.zeros(len(text), np.int32)
    found = []
    for i, j in zip(places.tolist(), before[places].tolist()):
        if text[i:i + most] == text[j:j + most] and max(i, j) + most <= end:
            found.append(most)
            last = -2
            continue
        shared = max(0, shared - 1) if last == i - 1 else 0
        top = min(most, end - max(i, j))
        while shared < top and text[i + shared] == text[j + shared]:
            shared += 1
        found.append(shared)
        last = i
    out[places] = found
    return out


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each text strings of ``length`` start that also start elsewhere in ``texts``."""
    joined = b"".join(texts)
    order, rank = suffix_array(np.frombuffer(joined, np.uint8), length)
    begins = np.cumsum([0, *map(len, texts)])
    inside = np.zeros(len(joined), bool)  # strings that do not run over the end of their text
    for a, b in zip(begins, begins[1:]):
        inside[a:max(a, b - length + 1)] = True
    crowded = np.bincount(rank, minlength=len(joined))[rank] > 1  # others stand alone in the order
    linked = common_prefixes(joined, order, length, crowded)[order] >= length
    group = np.cumsum(~linked)
    members = np.bincount(group[inside[order]], minlength=len(joined) + 1)
    found = np.zeros(len(joined), bool)
    found[order] = members[group] > 1
    found &= inside
    return [np.flatnonzero(found[a:b]) for a, b in zip(begins, begins[1:])]


def run_digest(text: bytes, first: int, last: int, length: int) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text[first:last + length]), "big", signed=True)


def string_digests(text: bytes, first: int, last: int, length: int) -> np.ndarray:
    """A row of two numbers for each string of a run."""
    digests = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(first, last + 1)]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def crowded_keys(rows: DataFrame, length: int, shards: int, share: float = 0.02, least: int = 20) -> frozenset[int]:
    """Keys whose different runs would fill more than a quarter of an average shard.

    They are found in a random ``share`` of the texts, where at least ``least`` runs must have the
    key. The choice only says where runs are compared, not with which others, so it changes no
    result. There are fewer than four such keys per shard.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(key, run_digest(data, first, last, length)) for value in batch.column(0)
                     for data in [value.as_py().encode()] for first, last, key, _ in runs(data, length)}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["key", "digest"])

    folder = fresh_folder(rows.sparkSession, "crowds")
    sampled = rows.select("text").sample(share, seed=3).mapInArrow(keys, "key long, digest long").distinct()
    sampled.groupBy("key").count().write.parquet(folder)
    crowds = rows.sparkSession.read.parquet(folder)
    total = crowds.agg(F.sum("count")).first()[0] or 0
    return frozenset(r.key for r in crowds.where(F.col("count") >= max(least, total / (4 * shards))).collect())


def _judge(shard: pd.DataFrame) -> pd.DataFrame:
    """Which of a shard's runs repeat as a whole, and which block sends the text of which run."""
    shard = shard.sort_values(["key", "digest", "block"], ignore_index=True)
    same = shard.groupby(["key", "digest"], sort=False)
    first = ~shard.duplicated(["key", "digest"])
    kinds = first.groupby(shard["key"]).transform("sum")
    shard["whole"] = same["n"].transform("sum") > 1
    shard["send"] = first & (shard["crowded"] | (kinds > 1) | (shard["loops"] & ~shard["whole"]))
    return shard.loc[shard["whole"] | shard["send"], ["block", "key", "digest", "whole", "send"]]


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, the removed ``spans`` of bytes [start, end) and what is
    ``kept``, as bytes.

    A byte goes if a string of ``length`` bytes (at least 8) that covers it also starts anywhere
    else in the corpus, in the same text or another; strings never reach from one text into the next,
    and all are judged on the input. Null texts are empty. Repeated rows count as often as they occur,
    so each of them loses all it can.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * partitions
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    crowded = crowded_keys(rows, length, parts)

    def describe(block: pd.DataFrame) -> pd.DataFrame:
        counts: dict[tuple[int, int], int] = defaultdict(int)
        loops = set()
        for value in block["text"]:
            data = value.encode()
            for first, last, key, loop in runs(data, length, loops=True):
                run = key, run_digest(data, first, last, length)
                counts[run] += 1
                if loop:
                    loops.add(run)
        return pd.DataFrame({"block": block["block"].iloc[0], "key": [k for k, _ in counts], "digest": [d for _, d in counts],
                             "n": list(counts.values()), "loops": [run in loops for run in counts],
                             "crowded": [k in crowded for k, _ in counts]})

    def send(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        left = {d: (k, w) for d, k, w in zip(wanted["digest"], wanted["key"], wanted["whole"])}
        name, out, strings = block["block"].iloc[:1].tolist(), [], []
        for value in block["text"] if left else ():
            data = value.encode()
            for first, last, key, _ in runs(data, length):
                if left.get(mark := run_digest(data, first, last, length), (None,))[0] == key:
                    whole = left.pop(mark)[1]
                    if key in crowded:
                        strings.append(string_digests(data, first, last, length))
                    else:
                        out.append((*name, key, mark, whole, None, data[first:last + length]))
        if strings:
            pairs, n = np.unique(np.concatenate(strings), axis=0, return_counts=True)
            table = np.column_stack([pairs, n])[np.argsort(pairs[:, 0] % parts, kind="stable")]
            for part in np.split(table, np.flatnonzero(np.diff(table[:, 0] % parts)) + 1):  # one row for each shard
                out.append((*name, int(part[0, 0]), 0, False, part.tobytes(), None))
        return pd.DataFrame(out, columns=["block", "key", "digest", "whole", "strings", "run"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        texts, packed, answers = shard[shard["run"].notna()], shard[shard["run"].isna()], []
        if len(packed):
            tables = [np.frombuffer(t, np.int64).reshape(-1, 3) for t in packed["strings"]]
            table = np.concatenate(tables)
            _, which = np.unique(table[:, :2], axis=0, return_inverse=True)
            again = np.split(np.bincount(which, table[:, 2])[which] > 1, np.cumsum([len(t) for t in tables])[:-1])
            answers.append(packed.assign(starts=None, strings=[t[a, 1].tolist() for t, a in zip(tables, again)]))
        if len(texts):
            texts = texts.assign(starts=[s.tolist() for s in repeated_starts(texts["run"].tolist(), length)])
            answers.append(texts[~texts["whole"].astype(bool) & (texts["starts"].map(len) > 0)])
        return pd.concat(answers)[["block", "digest", "starts", "strings"]]

    def cut(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        strings = np.concatenate([np.empty(0, np.int64), *answers["strings"].dropna()])
        answers = answers[answers["strings"].isna()].sort_values("digest")
        marks, starts = answers["digest"].to_numpy(np.int64), answers["starts"].tolist()
        out = []
        for name, value in zip(block["doc_id"], block["text"]):
            data = value.encode()
            edge = np.zeros(len(data) + 1, np.int64)
            found = runs(data, length) if len(marks) or len(strings) else []
            digests = np.array([run_digest(data, a, b, length) for a, b, *_ in found], np.int64)
            at = np.minimum(np.searchsorted(marks, digests), len(marks) - 1)
            for i in np.flatnonzero(marks[at] == digests) if found and len(marks) else ():
                first, last, *_ = found[i]
                where = starts[at[i]]
                where = np.arange(first, last + 1) if where is None else first + np.asarray(where)
                edge[where] += 1
                edge[where + length] -= 1
            for first, last, key, _ in found if len(strings) else ():
                if key in crowded:
                    where = first + np.flatnonzero(np.isin(string_digests(data, first, last, length)[:, 1], strings))
                    edge[where] += 1
                    edge[where + length] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            ends = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(ends[::2], ends[1::2])]
            kept = b"".join(data[a:b] for a, b in zip([0, *ends[1::2]], [*ends[::2], len(data)]))
            out.append((name, len(data), spans, kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])

    def by_shard(table: DataFrame, key: Column | str = "key"):
        return table.withColumn("shard", F.pmod(key, F.lit(parts))).groupBy("shard")

    described = rows.groupBy("block").applyInPandas(describe, "block int, key long, digest long, n long, loops boolean, crowded boolean")
    judged = by_shard(described, F.when(F.col("crowded"), F.col("digest")).otherwise(F.col("key"))).applyInPandas(_judge, "block int, key long, digest long, whole boolean, send boolean")
    texts = rows.groupBy("block").cogroup(judged.where("send").groupBy("block")).applyInPandas(
        send, "block int, key long, digest long, whole boolean, strings binary, run binary")
    found = by_shard(texts).applyInPandas(search, "block int, digest long, starts array<long>, strings array<long>")
    nothing = F.lit(None).cast("array<long>")
    whole = judged.where("whole").select("block", "digest", nothing.alias("starts"), nothing.alias("strings"))
    return rows.groupBy("block").cogroup(whole.union(found).groupBy("block")).applyInPandas(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
