"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks; if two differ in at most n bits, at least two of n + 2 blocks are
equal. Fingerprints are therefore compared only where two blocks agree, and each such group reports
a spanning set of its links instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.components import components
from emberlake.session import fresh_folder

BITS = 64
DIRECT = 512  # groups up to this size are compared pair by pair


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The majority of each bit over the hashes of all runs of words; 0 without words (signed)."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[size - 1:])]), np.uint8)
    ones = sum(np.unpackbits(hashes[i:i + 2**19]).reshape(-1, BITS).sum(0, np.int64) for i in range(0, len(hashes), 2**19))
    return int.from_bytes(np.packbits(2 * ones > len(hashes) // 8).tobytes(), "big", signed=True)


def group_links(prints: np.ndarray, max_bits: int, free: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all distinct ``prints`` within ``max_bits`` of each other, directly or not.

    ``prints`` differ only in the ``free`` bits. Large groups are cut again by those bits, so work
    stays far below comparing all pairs.
    """
    if len(prints) < 2:
        return
    if len(prints) <= DIRECT:
        close = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
        label = np.arange(len(prints))
        while True:
            lower = np.where(close, label, len(prints)).min(1)
            if (lower == label).all():
                break
            label = lower
        other = np.flatnonzero(label != np.arange(len(prints)))
        yield prints[other], prints[label[other]]
        return
    parts = [free[i::max_bits + 1] for i in range(max_bits + 1)]
    for part in parts:
        rest = [b for b in free if b not in part]
        key = prints & np.uint64(sum(1 << b for b in part))
        order = np.argsort(key, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(key[order])) + 1):
            yield from group_links(group, max_bits, rest)


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``), enough to connect them."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(*span)) for span in zip(edges, edges[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in pairs]
    keys = F.array(*(F.struct(F.lit(i).alias("which"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    rows = prints.select("print", F.explode(keys).alias("k")).select("k.which", "k.key", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []  # the last group may go on in the next batch

        def links(which: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            found = [(np.empty(0, np.uint64),) * 2]
            starts = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
            sizes = np.diff(starts, append=len(key))
            for at, n in zip(starts[sizes > 1], sizes[sizes > 1]):
                free = [b for b in range(BITS) if not pairs[which[at]] >> b & 1]
                found += group_links(np.unique(values[at:at + n].view(np.uint64)), max_bits, free)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], ["a", "b"])

        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if kept:
                columns = [np.concatenate(c) for c in zip(kept, columns)]
            which, key, _ = columns
            last = np.flatnonzero((which != which[-1]) | (key != key[-1])) if len(key) else []
            cut = last[-1] + 1 if len(last) else 0
            yield links(*(c[:cut] for c in columns))
            kept = [c[cut:] for c in columns]
        if kept:
            yield links(*kept)

    return rows.repartition("which", "key").sortWithinPartitions("which", "key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id reachable
    over fingerprints that differ in at most ``max_bits`` bits.

    Words are lower-cased (A-Z) and separated by white space; a text of fewer words than a shingle
    is one shingle, and one without words has fingerprint zero. Repeated rows stay repeated; rows
    without an id belong to their component but never name it.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    folder = fresh_folder(spark, "fingerprints")
    docs.select(doc_id, F.col(text).cast("string")).mapInArrow(hashed, f"doc_id {kind}, print long").write.parquet(folder)
    prints = spark.read.parquet(folder)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(linked_prints(first.select("print"), max_bits)).withColumnRenamed("node", "print")
    linked = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    found = linked.select("print", "root").join(named, "root").select("print", "component_id")
    return prints.join(found, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
