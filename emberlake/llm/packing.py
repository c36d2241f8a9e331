"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing needs only how many pieces there are of each length, so the placement of any
number of pieces is computed from at most ``length`` counts: pieces of one length are seated in
runs of equal bins, and a segment tree over remaining capacities finds the tightest open bins.
Executors cut the documents, number the pieces of each length, and read their places off that plan.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import fresh_folder

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_workers: dict[str, "WordIds"] = {}


class WideGap(Exception):
    """More than one white-space character separates two words."""


class WordIds(dict):
    """Token ids of words after a space, as little-endian unsigned 32-bit bytes.

    The split pattern always starts a token at a space between two other characters, so texts
    without wider gaps are encoded word by word, and words seen before cost one lookup. At most
    ``room`` words are kept.
    """

    def __init__(self, tokenizer_file: str, room: int = 600_000):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        shown = {chr(b): b for b in kept}  # how the vocabulary spells bytes
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(shown[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE whose ids follow its merges")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.special, self.room = list(special), room

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.special):
            ids = array("I", self.encoding.encode(text, allowed_special="all"))
        else:
            ids = array("I", self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideGap
        if len(self) >= self.room:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            with suppress(WideGap):
                return self.encode(first) + b"".join(map(self.__getitem__, rest))
        return self.encode(text)


class Run(NamedTuple):
    """``count`` pieces of one length, from number ``first`` on, ``per_bin`` to a bin."""

    length: int
    first: int
    count: int
    per_bin: int
    bin: int
    offset: int


class OpenBins:
    """Runs of equal open bins by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def push(self, room: int, first: int, bins: int) -> None:
        if room and bins:
            self.runs[room].append((first, bins))
            self._add(room, 1)

    def pop(self, room: int) -> tuple[int, int]:
        self._add(room, -1)
        return self.runs[room].pop()

    def tightest(self, need: int) -> int | None:
        """The least remaining capacity of ``need`` or more among open bins."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything larger lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where best-fit decreasing puts ``counts[n]`` pieces of each length n."""
    bins, used, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, start, n = capacity, used, -(-left // (capacity // length))
                used += n
            else:
                start, n = bins.pop(room)
            # A bin that took a piece is now the tightest, so it fills up before the next one.
            fit = room // length
            full = min(n, left // fit)
            for here, pieces in ((full, fit), (int(full < n and left > full * fit), left - full * fit)):
                if here:
                    plan.append(Run(length, first, here * pieces, pieces, start, capacity - room))
                    bins.push(room - pieces * length, start, here)
                    first, left, start, n = first + here * pieces, left - here * pieces, start + here, n - here
            bins.push(room, start, n)
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
               summary: Callable[[bytes], int] | None = None, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Tokenize each document, end it with ``end_id`` and cut it into pieces of ``capacity``.

    Only the first piece of a document may be shorter. Rows hold ``doc_id``, ``piece``, ``start``,
    ``length``, the piece's ids as bytes (``ids``) or, if given, their ``summary`` (a long), and
    ``task`` and ``nth``, which number the pieces of equal length. Null texts count as empty.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    column, arrow = ("summary long", pa.int64()) if summary else ("ids binary", pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _workers.get(tokenizer_file)
        if words is None:
            words = _workers[tokenizer_file] = WordIds(tokenizer_file)
        task, nth = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            source, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = words.ids(value.as_py()) + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a:4 * b]
                    source.append(i)
                    rows.append((piece, a, b - a, summary(part) if summary else part, task, nth[b - a]))
                    nth[b - a] += 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), arrow, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "piece", "start", "length", column.split()[0], "task", "nth"])

    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, {column}, task int, nth long")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
         summary: Callable[[bytes], int] | None = None, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Place every piece of every document: the columns of ``cut_pieces`` without its numbering,
    plus ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``tokenizer_file`` is a byte-level BPE in JSON that every executor can open. The pieces are
    written to the shared checkpoint folder first, so that their numbers survive a lost executor.
    Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "pieces")
    cut_pieces(docs, tokenizer_file, capacity, end_id, summary, doc_id, text).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(best_fit_plan(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    lengths, firsts, _, per_bin, bins, starts = (np.array(c, np.int64) for c in (zip(*plan) if plan else [()] * 6))
    keys = (lengths << 48) + firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            turn = rank - firsts[run]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(bins[run] + turn // per_bin[run]),
                 pa.array(starts[run] + turn % per_bin[run] * length)], [*kept, "sequence_id", "offset"])

    numbered = pieces.join(offsets, ["task", "length"]).withColumn("rank", F.col("nth") + F.col("before"))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return numbered.select(*kept, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")
