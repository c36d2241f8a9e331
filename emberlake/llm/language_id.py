"""Labels the language of texts word by word, so that mixed texts split into spans.

Each word is scored by the letter trigrams of every language written in its script. A Viterbi pass
then picks the labels, paying a penalty for each change of language.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # vowel signs and accents belong to the letter before
# First code point and name of the ranges that tell scripts apart.
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"),
           (0x590, "hebrew"), (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
           (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
           (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
_STARTS = [start for start, _ in SCRIPTS]
UNKNOWN = "und"
EXCLUDED = -30.0  # score of a language that is not written in the word's script


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def trigrams(word: str) -> list[str]:
    word = f"^{word}$"
    return [word[i:i + 3] for i in range(len(word) - 2)]


def script_of(word: str) -> str:
    return SCRIPTS[bisect(_STARTS, ord(word[0])) - 1][1]


class LanguageModel:
    """Trigram and script counts of each language."""

    def __init__(self, languages: list[str], grams: dict[str, list[int]], scripts: dict[str, list[int]]):
        self.languages = languages
        counts = np.array(list(grams.values()), float).reshape(len(grams), len(languages)) + 0.5
        totals = counts.sum(0) + 0.5
        self.rows = {gram: i for i, gram in enumerate(grams)}
        self.logs = np.vstack([np.log(counts / totals), np.log(0.5 / totals)])
        share = {s: np.array(n) / np.maximum(1, np.sum(list(scripts.values()), axis=0)) for s, n in scripts.items()}
        self.scripts = {s: i for i, s in enumerate(share)}
        # The last row is for scripts that no language uses: their words tell nothing.
        self.excluded = np.vstack([*(np.where(x >= 0.01, 0.0, EXCLUDED) for x in share.values()),
                                   np.zeros(len(languages))])

    def score(self, words: list[str]) -> np.ndarray:
        """A row per word with each language's log probability of its trigrams."""
        find = self.rows.get
        grams = [find(w[i:i + 3], -1) for w in map("^{}$".format, words) for i in range(len(w) - 2)]
        starts = np.cumsum([0, *map(len, words[:-1])])
        script = np.array([self.scripts.get(script_of(w), -1) for w in words])
        scores = np.add.reduceat(self.logs[grams], starts, axis=0) + self.excluded[script]
        scores[script < 0] = 0
        return scores


def fit(labelled: DataFrame, rows_per_language: int = 1_000, text: str = "text",
        lang: str = "lang") -> LanguageModel:
    """Learn from about ``rows_per_language`` random labelled rows of each language.

    That bound is the only limit on what is learned; the sampled texts are read whole.
    """
    known = labelled.select(F.col(text).cast("string").alias("text"),
                            F.col(lang).cast("string").alias("lang")).dropna()
    rows = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(rows)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[name].update(words_of(value.as_py()))
        counts: Counter[tuple[str, str]] = Counter()
        for name, words in seen.items():
            for word, n in words.items():
                counts[name, "script " + script_of(word)] += n
                for gram in trigrams(word):
                    counts[name, gram] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in counts], pa.string()) for i in (0, 1)]
            + [pa.array(counts.values(), pa.int64())], ["lang", "feature", "n"])

    sample = known.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in rows.items()}, seed=11)
    features = (sample.mapInArrow(tally, "lang string, feature string, n long")
                .groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    grams: dict[str, list[int]] = defaultdict(lambda: [0] * len(languages))
    for r in features.orderBy("feature", "lang").toLocalIterator():
        grams[r.feature][languages.index(r.lang)] = r.n
    scripts = {k[7:]: n for k, n in grams.items() if k.startswith("script ")}
    return LanguageModel(languages, {k: n for k, n in grams.items() if k[:7] != "script "}, scripts)


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word when every change of label costs ``penalty``."""
    value, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(value)
        source, floor = value.index(top), top - penalty
        back.append([k if v >= floor else source for k, v in enumerate(value)])
        value = [(v if v >= floor else floor) + s for v, s in zip(value, row)]
    label, labels = value.index(max(value)), np.empty(len(scores), int)
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = back[i][label]
    return labels


def one_language(scores: np.ndarray, starts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best single language, and whether no path with changes can beat it.

    None can if no stretch of words prefers another language by more than half a penalty: k such
    stretches then gain at most k/2 penalties, and cost k - 1 of them even if they fill the text.
    """
    best = np.add.reduceat(scores, starts, axis=0).argmax(1)
    text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(scores)))
    lead = np.cumsum(scores - scores[np.arange(len(scores)), best[text]][:, None], axis=0)
    before = np.vstack([np.zeros(scores.shape[1]), lead])[starts]
    lead -= before[text]
    apart = (4 * np.abs(lead).max() + 1) * text[:, None]  # keeps the texts' running minima apart
    low = np.minimum(np.minimum.accumulate(lead - apart, axis=0) + apart, 0)
    return best, np.maximum.reduceat((lead - low).max(1), starts) <= penalty / 2


class Labeller:
    """Labels batches of texts, remembering the scores of up to ``room`` words."""

    def __init__(self, model: LanguageModel, penalty: float, room: int = 400_000):
        self.model, self.penalty, self.room = model, penalty, room
        self.known: dict[str, int] = {}
        self.scores = np.zeros((room, len(model.languages)), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.known) + len(words) > self.room:
            self.known.clear()
            if len(words) > self.room:
                return np.vstack([self._rows(words[i:i + self.room]) for i in range(0, len(words), self.room)])
        if new := list(set(words).difference(self.known)):
            n = len(self.known)
            self.scores[n:n + len(new)] = self.model.score(new)
            self.known.update(zip(new, range(n, n + len(new))))
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> list[list[tuple[str, int, int]]]:
        """Per text its spans: language, words and letters."""
        sizes = np.array([len(t) for t in texts])
        full = np.flatnonzero(sizes)
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        if not len(full) or not self.model.languages:
            return out
        scores = self._rows([w for t in texts for w in t]).astype(float)
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for i, a, best, sure in zip(full, starts, *one_language(scores, starts, self.penalty)):
            words, name = texts[i], self.model.languages
            if sure:
                out[i] = [(name[best], len(words), sum(map(len, words)))]
                continue
            labels = viterbi(scores[a:a + len(words)], self.penalty)
            edges = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(words)]
            out[i] = [(name[labels[x]], int(y - x), sum(map(len, words[x:y]))) for x, y in zip(edges, edges[1:])]
        return out


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``lang`` with the most letters (``und`` without letters), ``score``, its
    share of the letters, and ``spans`` of consecutive words of one language, in order.

    Only the text is looked at. Repeated rows stay repeated; an empty table gives an empty result;
    a model that has seen no language labels every text ``und``. Ties go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[doc_id].dataType.simpleString()
    span = pa.struct([("lang", pa.string()), ("words", pa.int64())])

    def chunks(column: pa.Array, most: int = 100_000) -> Iterator[list[list[str]]]:
        chunk, size = [], 0
        for value in column:
            chunk.append(words_of(value.as_py()))
            size += len(chunk[-1])
            if size >= most:
                yield chunk
                chunk, size = [], 0
        yield chunk

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value, penalty)
        for batch in batches:
            names, shares, spans = [], [], []
            for chunk in chunks(batch.column(1)):
                for found in labeller.label(chunk):
                    letters: Counter[str] = Counter()
                    for name, _, n in found:
                        letters[name] += n
                    top = min(letters, key=lambda k: (-letters[k], k), default=UNKNOWN)
                    names.append(top)
                    shares.append(letters[top] / max(1, letters.total()))
                    spans.append([{"lang": name, "words": n} for name, n, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(span))], ["doc_id", "lang", "score", "spans"])

    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang string, score double, spans array<struct<lang: string, words: long>>")
