"""Drops lines that an earlier document already holds, and can take documents back out again.

An index keeps which document holds which line, exact counts per line, and sharded cuckoo filters
of the lines that several documents share. The filters sort out nearly all unshared lines, and the
exact counts decide on the rest, so a filter's false positives cost time but no line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import fresh_folder

SHARDS, SALTS = 64, 8  # the least number of filters, and of parts that look lines up in each
SHARD_KEYS = 500_000  # lines that a filter holds on average before the index gets twice as many
PART_ROWS = 1_000_000  # lines that a part looks up on average
SLOTS = 4


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of the line without outer white space and in lower case; None if it is too short."""
    line = line.strip().lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """16-bit marks in buckets of four; each key has two buckets it may lie in.

    A filter that finds no place for a key lets everything pass from then on.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def sized(cls, keys: int) -> "CuckooFilter":
        return cls(np.zeros((1 << max(4, (2 * keys // SLOTS).bit_length()), SLOTS), np.uint16))

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        return (halves[:, 0] % 65535 + 1).astype(np.uint16), (halves[:, 1] % len(self.cells)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 % len(self.cells))

    def insert(self, keys: list[bytes], rounds: int = 500) -> None:
        if not len(self.cells) or not keys:
            return
        mark, bucket = self._places(keys)
        for turn in range(rounds):
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            first = np.searchsorted(bucket, bucket)
            rank = np.arange(len(bucket)) - first
            taken = self.cells[bucket] != 0
            placed = rank < SLOTS - taken.sum(1)
            slot = np.take_along_axis(np.argsort(taken, axis=1, kind="stable"), np.minimum(rank, SLOTS - 1)[:, None], 1)[:, 0]
            self.cells[bucket[placed], slot[placed]] = mark[placed]
            mark, bucket = mark[~placed], bucket[~placed]
            if not len(mark):
                return
            if turn % 2:  # both buckets were full: one key of each bucket pushes another out
                _, one = np.unique(bucket, return_index=True)
                column = (turn // 2) % SLOTS
                pushed = self.cells[bucket[one], column].copy()
                self.cells[bucket[one], column] = mark[one]
                mark[one] = pushed
            bucket = self._other(mark, bucket)
        self.cells = self.cells[:0]

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not len(self.cells) or not keys:
            return np.ones(len(keys), bool)
        mark, bucket = self._places(keys)
        return ((self.cells[bucket] == mark[:, None]) | (self.cells[self._other(mark, bucket)] == mark[:, None])).any(1)

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that were inserted before, once each."""
        if not len(self.cells) or not keys:
            return
        for mark, bucket in zip(*self._places(keys)):
            for place in (bucket, self._other(mark, bucket)):
                slots = np.flatnonzero(self.cells[place] == mark)
                if len(slots):
                    self.cells[place, slots[0]] = 0
                    break


@dataclass
class LineIndex:
    """Tables of an index: ``references`` (key, doc_id), ``counts`` (key, n, first, last document)
    and ``filters`` (shard, cells) for each of ``shards`` parts of the keys, sized for ``room`` shared
    lines in all. Each change writes new tables to the shared folder."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = SHARDS
    room: int = 0


def shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def shared(counts: DataFrame) -> DataFrame:
    """Keys of the lines that several documents hold."""
    return counts.where(F.col("first") < F.col("last")).select("key")


def _written(table: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def line_references(docs: DataFrame, least: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``doc_id`` for each different line of at least ``least`` characters."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{k for line in t.as_py().encode().split(b"\n") if (k := line_key(line, least))} for t in batch.column(1)]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array([k for f in found for k in f], pa.binary()),
                                              batch.column(0).take(pa.array(owner))], ["key", "doc_id"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, F.col(text).cast("string")).dropna().mapInArrow(keys, f"key binary, doc_id {kind}")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))


def _changed(index: LineIndex, references: DataFrame, counts: DataFrame) -> LineIndex:
    """The index with new tables, and with filters from which the lines that ceased to be shared
    were taken out and into which those that became shared went. Filters are built anew once
    there are half as many lines again as they were sized for, and in larger number if they would grow too large."""
    shards, keys = index.shards, shared(counts).count()
    while keys > SHARD_KEYS * shards:
        shards *= 2
    before, filters, room = index.counts, index.filters, index.room or keys
    if shards > index.shards or keys > 1.5 * room:
        before, filters, room = before.limit(0), filters.limit(0), keys
    changes = shared(counts).join(shared(before), "key", "left_anti").withColumn("added", F.lit(True)).union(
        shared(before).join(shared(counts), "key", "left_anti").withColumn("added", F.lit(False)))

    def change(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        added = keys["added"].astype(bool)
        cells = CuckooFilter(np.frombuffer(old["cells"].iloc[0], np.uint16).reshape(-1, SLOTS).copy()) if len(old) else CuckooFilter.sized(int(added.sum()))
        cells.remove(keys["key"][~added].tolist())
        cells.insert(keys["key"][added].tolist())
        return pd.DataFrame({"shard": [(old if len(old) else keys)["shard"].iloc[0]], "cells": [cells.cells.tobytes()]})

    filters = filters.groupBy("shard").cogroup(changes.withColumn("shard", shard(shards)).groupBy("shard")).applyInPandas(
        change, "shard int, cells binary")
    return LineIndex(references, counts, _written(filters, "filters"), shards, room)


def empty_index(spark: SparkSession, id_type: str = "long") -> LineIndex:
    return LineIndex(*(spark.createDataFrame([], s) for s in (
        f"key binary, doc_id {id_type}", f"key binary, n long, first {id_type}, last {id_type}", "shard int, cells binary")))


def add_documents(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with the lines of more documents."""
    new = _written(line_references(docs, doc_id=doc_id, text=text), "references")
    counts = _written(index.counts.union(_counted(new)).groupBy("key").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")), "counts")
    return _changed(index, index.references.union(new), counts)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` (column ``doc_id``) had never been added."""
    kept = _written(index.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id"), "references")
    touched = index.references.join(doc_ids, "doc_id", "left_semi").select("key").distinct()
    counts = _written(index.counts.join(touched, "key", "left_anti").union(
        _counted(kept.join(touched, "key", "left_semi"))), "counts")
    return _changed(index, kept, counts)


def repeated_lines(index: LineIndex) -> DataFrame:
    """``doc_id`` and ``key`` of each line that a document with a smaller id also holds."""
    salts = max(SALTS, -(-index.references.count() // (PART_ROWS * index.shards)))
    salted = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")
    lines = index.references.withColumns({"shard": shard(index.shards), "salt": salted})
    filters = index.filters.withColumn("salt", F.explode(F.expr(f"sequence(0, {salts - 1})")))
    kind = index.references.schema["doc_id"].dataType.simpleString()

    def passing(rows: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        if not len(cells):
            return rows[["key", "doc_id"]][:0]
        table = CuckooFilter(np.frombuffer(cells["cells"].iloc[0], np.uint16).reshape(-1, SLOTS))
        return rows.loc[table.contains(rows["key"].tolist()), ["key", "doc_id"]]

    likely = lines.groupBy("shard", "salt").cogroup(filters.groupBy("shard", "salt")).applyInPandas(
        passing, f"key binary, doc_id {kind}")
    return likely.join(index.counts, "key").where(F.col("doc_id") > F.col("first")).select("doc_id", "key")


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, least: int = 10,
                        doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``text`` without repeated lines, ``n_lines`` before, ``n_dropped`` and
    the columns to ``carry`` along (whose names must differ from these).

    A line of at least ``least`` characters (outer white space and case of A-Z aside) that several
    documents hold stays only in the one with the smallest id. Without an ``index``, one is built
    from ``docs``. Null texts are one empty line; rows that share an id are one document; rows
    without an id keep every line.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    index = index or add_documents(empty_index(docs.sparkSession, kind), docs, doc_id, text)
    drops = repeated_lines(index).groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), *carry)
    more = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carry)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for value, keys in zip(batch.column("text"), batch.column("drops")):
                lines = value.as_py().encode().split(b"\n")
                keys = set(keys.as_py() or ())
                kept = [x for x in lines if line_key(x, least) not in keys] if keys else lines
                texts.append(b"\n".join(kept).decode())
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(dropped, pa.int64()), *(batch.column(c) for c in carry)],
                ["doc_id", "text", "n_lines", "n_dropped", *carry])

    return rows.join(drops, "doc_id", "left").select("doc_id", "text", "drops", *carry).mapInArrow(
        rebuild, f"doc_id {kind}, text string, n_lines long, n_dropped long{more}")
