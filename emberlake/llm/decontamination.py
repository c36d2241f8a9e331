"""Finds benchmark passages in documents with a Wu-Manber search for many strings at once.

Benchmark items are cut into windows of consecutive words. A table of byte blocks tells how far
the search may jump; where it may not, the block picks the few windows worth comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import fresh_folder

# Digits, a-z and bytes beyond ASCII stay, A-Z are lower-cased, anything else separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
BLOCK = 6
SHORT = 32


def normal_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


class WindowSearch:
    """The windows of some items, grouped by length so that short ones do not shorten every jump."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.windows: dict[bytes, tuple[int, set[str]]] = {}
        for item, words in items:
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if words else 0):
                text = b" " + b" ".join(words[i:i + n]) + b" "
                self.windows.setdefault(text, (n, set()))[1].add(item)
        groups: dict[int, list[bytes]] = {}
        for text in self.windows:
            groups.setdefault(min(SHORT, 1 << len(text).bit_length() - 1), []).append(text)
        self.tables = [self._table(group) for group in groups.values()]

    @staticmethod
    def _table(windows: list[bytes]) -> tuple[int, int, dict[bytes, int], dict[bytes, list[bytes]]]:
        reach = min(map(len, windows))
        block = min(BLOCK, reach)
        shift: dict[bytes, int] = {}
        buckets: dict[bytes, list[bytes]] = {}
        for text in windows:
            for end in range(block, reach + 1):
                part = text[end - block:end]
                shift[part] = min(shift.get(part, reach), reach - end)
            buckets.setdefault(text[reach - block:reach], []).append(text)
        return reach, block, shift, buckets

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (position, window) in ``text``: words each with one space before and after."""
        for reach, block, shift, buckets in self.tables:
            end, last, jump = reach, len(text), reach - block + 1
            while end <= last:
                part = text[end - block:end]
                if step := shift.get(part, jump):
                    end += step
                    continue
                for window in buckets[part]:
                    if text.startswith(window, end - reach):
                        yield end - reach, window
                end += 1

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence, and the items whose windows occur."""
        text = b" " + b" ".join(words) + b" "
        found = list(self.find(text))
        hit, items = np.zeros(len(words), bool), set()
        if found:
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            for first, (_, window) in zip(np.searchsorted(spaces, [at for at, _ in found]), found):
                n, names = self.windows[window]
                hit[first:first + n] = True
                items |= names
        return hit, items


def item_blocks(benchmark: DataFrame, item_id: str, text: str,
                block_bytes: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``block_bytes`` of text, so that a search table stays small."""
    block, size = [], 0
    known = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).dropna()
    for item, value in known.toLocalIterator():
        block.append((item, normal_words(value)))
        size += len(value)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_bytes: int = 2_000_000, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``text``, ``n_words``, ``spans`` of words [start, end) that lie in
    an occurrence of a benchmark window, and ``items``, the ids (as strings, sorted) found in it.

    An item shorter than ``window`` words is one window; items without words, id or text take no
    part. Null texts have no words. Repeated rows stay repeated, an empty benchmark finds nothing.
    Each block of items costs one pass over the documents.
    """
    spark, source = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    schema = (f"doc_id {source}, text string, n_words long, "
              "spans array<struct<start: long, end: long>>, items array<string>")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))

    def searched(shared) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = WindowSearch(shared.value, window)
            for batch in batches:
                counts, spans, items = [], [], []
                for value, old, names in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                    words = normal_words(value.as_py())
                    hit, new = table.match(words)
                    for s in old.as_py():
                        hit[s["start"]:s["end"]] = True
                    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)) if hit.any() else []
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    items.append(sorted(new.union(names.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "spans", "items"])

        return found.mapInArrow(search, schema)

    blocks = item_blocks(benchmark, item_id, item_text, block_bytes)
    result = searched(spark.sparkContext.broadcast(next(blocks, [])))
    for block in blocks:
        folder = fresh_folder(spark, "passages")
        result.write.parquet(folder)
        found = spark.read.parquet(folder)
        result = searched(spark.sparkContext.broadcast(block))
    return result
