"""Ranks documents for queries by the words they share, with the Best Position Algorithm.

Documents are reduced once to the query words they hold. Every task then sorts its documents into one
list per word, largest contribution first. A query reads its words' lists from the top; each document
that turns up is looked up in all lists at once. The positions seen without a gap bound what any other
document can still score, so most lists are left before their end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.decontamination import normal_words
from emberlake.session import fresh_folder

STEP = 32  # positions read from each list at first; doubled each time


class Queries:
    """Some queries' words, numbered, each query with how often it holds which word."""

    def __init__(self, rows: list[tuple[str, list[bytes]]]):
        self.names = [name for name, _ in rows]
        self.number = {word: i for i, word in enumerate(sorted({w for _, words in rows for w in words}))}
        self.words = [np.unique([self.number[w] for w in words], return_counts=True) for _, words in rows]


def query_blocks(queries: DataFrame, query_id: str, text: str, block_bytes: int) -> Iterator[Queries]:
    """The queries in blocks of about ``block_bytes`` of text, which is what each task gets to hold."""
    block, size = [], 0
    for name, value in queries.select(F.col(query_id).cast("string"), F.col(text).cast("string")).dropna().toLocalIterator():
        if words := normal_words(value):
            block.append((name, words))
            size += len(value)
        if size >= block_bytes:
            yield Queries(block)
            block, size = [], 0
    if block:
        yield Queries(block)


def word_counts(number: dict[bytes, int]):
    """Per document: all its words, and how often it holds each numbered one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, keys = [], []
            for row, text in enumerate(batch.column("text")):
                words = normal_words(text.as_py())
                totals.append(len(words))
                keys.append(np.array([number[w] for w in words if w in number], np.int64) + row * len(number))
            found, counts = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.empty(0, int),) * 2
            ends = pa.array(np.searchsorted(found, np.arange(len(totals) + 1) * len(number)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found % max(1, len(number)), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["id", "n_words", "words", "counts"])
    return count


class ImpactLists:
    """For each word the documents that hold it, by falling contribution to a score."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_words: int):
        order = np.lexsort((rows, -impacts, words))
        self.ids, self.rows, self.impacts = ids, rows[order], impacts[order]
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))

    def improve(self, words: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``best`` and these documents; equal scores go to the smaller id."""
        scores, ids = best
        first, last = self.starts[words], self.starts[words + 1]
        words, times, first, last = (x[last > first] for x in (words, times, first, last))
        # All lists of the query in one row, each followed by an empty place that is never seen.
        sizes = last - first
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        impacts = np.zeros(starts[-1] + 1, np.int64)
        places = np.full((len(words), len(self.ids)), starts[-1])  # of each document; those absent share the last
        rows = np.zeros(starts[-1], np.int64)
        for i, (a, b, at) in enumerate(zip(first, last, starts)):
            rows[at:at + b - a] = self.rows[a:b]
            impacts[at:at + b - a] = self.impacts[a:b] * times[i]
            places[i, self.rows[a:b]] = np.arange(at, at + b - a)
        seen, known = np.zeros(len(impacts), bool), np.zeros(len(self.ids), bool)
        at, ends, step = starts[:-1].copy(), starts[1:] - 1, STEP  # ``at``: the first position not seen yet
        while (at < ends).any():
            if len(scores) == k and impacts[at - (at > starts[:-1])][at < ends].sum() < scores[-1]:
                break
            new = np.unique(np.concatenate([rows[a:min(a + step, b)] for a, b in zip(at, ends)]))
            new = new[~known[new]]
            known[new] = True
            found = places[:, new]
            seen[found] = True
            seen[ends] = seen[-1] = False
            at = np.array([a + seen[a:b + 1].argmin() for a, b in zip(at, ends)])
            total = impacts[found].sum(0)
            good = total >= (scores[-1] if len(scores) == k else 1)
            scores, ids = np.concatenate([scores, total[good]]), np.concatenate([ids, self.ids[new[good]]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids, step = scores[order], ids[order], step * 2
        return scores, ids


def search(shared, k: int, n_docs: int, all_words: int):
    """Each query's best documents among those of one task, taken batch by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.names)
        for batch in batches:
            words, counts = batch.column("words"), batch.column("counts").flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), np.diff(words.offsets.to_numpy()))
            words = words.flatten().to_numpy()
            length = 25 + 75 * batch.column("n_words").to_numpy()[rows] * n_docs // all_words
            impacts = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
            lists = ImpactLists(batch.column("id").to_numpy(), rows, words, impacts, len(weights))
            best = [lists.improve(*query, found, k) for query, found in zip(queries.words, best)]
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(queries.names, object), sizes), pa.string()),
             pa.array(np.concatenate([ids for _, ids in best]), pa.int64()),
             pa.array(np.concatenate([scores for scores, _ in best]), pa.int64())], ["query_id", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = 1_000_000,
                   doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Each query's ``k`` documents with the highest scores above 0: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A word counts
    more the fewer documents hold it, the more often a document repeats it and the shorter the document
    is (BM25 in whole numbers, so that scores are the same on every machine); a word that a query
    repeats counts as often. Equal scores are ranked by id.

    Document ids are integers; documents without an id take no part, null or empty texts have no words.
    Rows that share an id are ranked each on its own. Queries without words, id or text find nothing,
    and neither does any query among no documents. Each block of queries costs one pass over the texts.
    """
    spark, kind = docs.sparkSession, queries.schema[query_id].dataType
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    result = spark.createDataFrame([], "query_id string, doc_id long, score long")
    for block in query_blocks(queries, query_id, query_text, block_bytes):
        folder = fresh_folder(spark, "word-counts")
        number = spark.sparkContext.broadcast(block.number)
        counted = texts.mapInArrow(lambda batches, number=number: word_counts(number.value)(batches),
                                   "id long, n_words long, words array<int>, counts array<long>")
        counted.write.parquet(folder)
        counted = spark.read.parquet(folder)
        n_docs, all_words = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        weights = np.zeros(len(block.number), np.int64)
        for word, holders in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        shared = spark.sparkContext.broadcast((block, weights))
        found = counted.where(F.size("words") > 0).mapInArrow(search(shared, k, n_docs, all_words), result.schema)
        result = result.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query_id").cast(kind), "rank", "doc_id", "score")
