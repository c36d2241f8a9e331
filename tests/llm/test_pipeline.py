from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, made_up_texts


def test_stages_keep_clean_documents_and_columns(spark, scratch):
    texts = made_up_texts(80)
    item = "one two three four five six seven eight nine ten eleven"
    texts += [f"the first text leaks this: {item}", "a clean text of its own about dunes and birches"]
    docs = documents(spark, texts).withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    docs = docs.select(corpus_pipeline.COLUMNS).union(docs.select(corpus_pipeline.COLUMNS).limit(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(scratch)).write.parquet(f"{scratch}/{i}")
        left = spark.read.parquet(f"{scratch}/{i}")
        assert left.columns == corpus_pipeline.COLUMNS
    ids = [r.doc_id for r in left.collect()]
    assert len(texts) - 1 in ids and len(texts) - 2 not in ids and 0 not in ids
    assert len(ids) == len(set(ids))
    packed = corpus_pipeline.run(spark, str(scratch))
    assert {r.doc_id for r in packed.collect()} == set(ids)


def test_unrelated_documents_that_share_an_id_both_stay(spark):
    first, second = "amber dunes lie below the old birch grove", "cedar boats cross seven cold rivers every spring"
    rows = [(1, first, "en", "s", 1), (1, second, "en", "s", 1), (1, first, "en", "s", 1), (2, second, "en", "s", 1), (None, first, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, first), (1, first), (1, second)]


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0
