"""Small made-up corpora for the operators' tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n", "\n\n a  b \n", "a", "A", "ß ﬁ　x", "'s 's", "word " * 3000, "x" * 5000,
             "same line here\nsame line here", "tab\tand\x0bvertical\r\n", "▁odd ▁▁ marks", "é é 中文字 русский",
             "<|endoftext|> in <|endoftext|>", "\x1c\x1d controls \x1f x", "1,234.5 — 50%", "  two  spaces  "]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random sentences of few words, with copies, shared passages and the odd texts above."""
    pick = random.Random(seed)
    words = ["amber", "birch", "cedar", "dune", "ember", "Fern", "grove", "HEATH", "iris", "jade", "über", "x1"]
    passage = " ".join(pick.choice(words) + str(i) for i in range(60))
    texts: list[str | None] = list(ODD_TEXTS)
    while len(texts) < n:
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(pick.randint(1, 120)))
        kind = pick.random()
        if kind < 0.2:
            text += passage
        elif kind < 0.4:
            text = pick.choice([t for t in texts if t] or ["x"])
        elif kind < 0.5:
            text = passage[pick.randint(0, 200):] + text
        texts.append(text)
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table with ids from 0, and extra columns named like the operators' own."""
    rows = [(i, t, "en", "s", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string, rank int").repartition(3)


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string, lang string")
