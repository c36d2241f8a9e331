"""Exact token counts of whole texts without moving a single word between machines.

Subword tokenizers that mark spaces never merge across the start of a word, so a text's count is
the sum of its words' counts. Each task looks words up in two tiers: a broadcast table of frequent
words, then a cache that its Python worker keeps between tasks; only words in neither are encoded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # what the tokenizer writes for a space
_WORDS_AFTER_SPACE = re.compile(r" ( *[^ ]*)")
_workers: dict[str, "WordLengths"] = {}


class WordLengths(dict):
    """Tokens per word, where a word's key leaves out the one space before it.

    Holds at most ``room`` words besides the frequent ones; a full cache starts afresh, which
    costs time but never changes a count.
    """

    def __init__(self, model_file: str, frequent: dict[str, int], room: int = 300_000):
        import sentencepiece

        super().__init__(frequent)
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.frequent, self.room = frequent, room + len(frequent)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        self.separable = (self.model.encode("  a", out_type=str)[0].startswith(SPACE * 2)
                          and not any(SPACE in p.lstrip(SPACE) for p in pieces))

    def __missing__(self, word: str) -> int:
        if len(self) >= self.room:
            self.clear()
            self.update(self.frequent)
        self[word] = n = len(self.model.encode(word, num_threads=1)) if word else 1
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.separable or SPACE in text:
            return len(self.model.encode(text, num_threads=1))
        return sum(map(self.__getitem__, words(text)))


def words(text: str) -> list[str]:
    """The text's words; of a run of spaces, all but one belong to the word that follows."""
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _WORDS_AFTER_SPACE.findall(" " + text)
    return text.split(" ")


def frequent_words(docs: DataFrame, text: str = "text", sample_rows: int = 2_000,
                   size: int = 20_000) -> list[str]:
    """The most frequent words of about ``sample_rows`` random rows, at most ``size`` of them.

    They only fill the first tier of the lookup, so the sample affects speed and no result.
    """
    total = docs.count()
    if not total:
        return []

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(words(value) if value else ())
        top = [(w, n) for w, n in seen.most_common(size) if n > 1]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    sample = docs.select(F.col(text).cast("string")).sample(min(1.0, sample_rows / total), seed=7)
    merged: Counter[str] = Counter()
    for row in sample.mapInArrow(tally, "word string, n long").toLocalIterator():
        merged[row.word] += row.n
    return [w for w, _ in merged.most_common(size)]


def count_tokens(docs: DataFrame, model_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model_file`` is a sentencepiece model that every executor can open. Counts equal those of
    encoding the whole text without begin or end tokens. Null and empty texts count zero; repeated
    rows stay repeated; other columns are left out; an empty table gives an empty result.
    """
    first_tier = WordLengths(model_file, {})
    shared = docs.sparkSession.sparkContext.broadcast(
        {w: first_tier[w] for w in frequent_words(docs, text)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _workers.get(model_file)
        if lengths is None or lengths.frequent != shared.value:
            lengths = _workers[model_file] = WordLengths(model_file, shared.value)
        for batch in batches:
            ids, texts = batch.columns
            yield pa.RecordBatch.from_arrays(
                [ids, pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array([lengths.count(t.as_py()) for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long")
