import itertools

import numpy as np
from pyspark.sql import functions as F

from emberlake.llm.language_id import fit, identify, one_language, viterbi, words_of
from emberlake.llm.reports import document_languages
from tests.llm.corpus import ODD_TEXTS, documents, empty_documents

# Short made-up sentences, repeated with shuffled words, in three languages and two scripts.
SENTENCES = {"en": "the house is on the hill and the river runs below it with three boats",
             "de": "das haus steht auf dem berg und der fluss liegt darunter mit drei booten",
             "ru": "дом стоит на горе и река течет внизу с тремя лодками"}


def labelled(spark):
    rows = [(lang, " ".join(np.random.default_rng(i).permutation(text.split())))
            for lang, text in SENTENCES.items() for i in range(30)]
    return spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string")


def test_viterbi_and_its_shortcut_find_the_best_path():
    pick = np.random.default_rng(3)

    def value(scores, path, penalty):
        return sum(scores[i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

    for _ in range(60):
        sizes = pick.integers(1, 6, 3)
        scores = pick.normal(0, 2, (sizes.sum(), 3))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        best, sure = one_language(scores, starts, 3.0)
        for a, n, single, alone in zip(starts, sizes, best, sure):
            part = scores[a:a + n]
            top = max(value(part, p, 3.0) for p in itertools.product(range(3), repeat=int(n)))
            assert np.isclose(value(part, viterbi(part, 3.0), 3.0), top)
            assert not alone or np.isclose(value(part, [single] * n, 3.0), top)


def test_mixed_text_splits_into_spans(spark):
    texts = [SENTENCES["de"] + ". " + SENTENCES["ru"], SENTENCES["en"], *ODD_TEXTS]
    found = {r.doc_id: r for r in identify(documents(spark, texts), fit(labelled(spark))).collect()}
    assert [(s.lang, s.words) for s in found[0].spans] == [("de", 14), ("ru", 11)]
    assert (found[1].lang, found[1].score) == ("en", 1.0)
    assert [found[i].lang for i in range(2, 6)] == ["und"] * 4
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())


def test_empty_tables(spark):
    empty = empty_documents(spark)
    assert identify(empty, fit(empty)).collect() == []
    assert identify(documents(spark, ["a b"]), fit(empty)).first().lang == "und"


def test_held_out_documents_are_recognised(spark, data_root):
    tables = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, tables).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_only_letters_and_their_marks_make_words(spark):
    assert words_of("5² + ½ = ①②") == [] and words_of("हिन्दी x2y Été") == ["हिन्दी", "x", "y", "été"]
    found = identify(documents(spark, ["5² + ½ = 25.5"]), fit(labelled(spark))).first()
    assert found.lang == "und"
