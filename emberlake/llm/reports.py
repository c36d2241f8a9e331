"""Jobs over the corpus tables: each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import (approximate_neighbours, decontamination, hard_negatives, language_id, language_model,
                           lexical_search, line_dedup, near_duplicates, nearest_vectors, packing, repeated_passages,
                           token_counts, url_filter)
from emberlake.llm.vector_regions import usable

TOKENIZER_DIR = "TOKENIZER_DIR"
# Sites whose pages are wanted or not, by language folder.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document falls in one fold of a fixed split; rows without an id fall in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def whole_numbers(vector: str) -> Column:
    """Components in units of 1/256, rounded down, so that inner products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def closest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, compared as whole numbers of 1/256."""
    rows = table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = rows.select("vec_id", whole_numbers("embedding").alias("embedding"))
    best = nearest_vectors.top_k(scaled, scaled.where(F.col("vec_id") % 50 == 0))
    return best.withColumn("score", F.col("score").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once in the corpus."""
    found = repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, by its url."""
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~fold("doc_id", 5, 0) & F.col("doc_id").isNotNull()))
    return language_id.identify(docs, model).select(
        "doc_id", fold("doc_id", 5, 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a word model learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents").withColumn("trained", ~fold("doc_id", 7, 2))
    scored = language_model.score_texts(docs, "trained")
    return scored.withColumn("held_out", fold("doc_id", 7, 2))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    found = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(table(spark, tables_dir, "documents"),
                                          table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    placed = packing.pack(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                          summary=zlib.crc32)
    return placed.withColumnRenamed("summary", "ids_crc32")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    found = lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh row has its label moved on by one."""
    rows = table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", whole_numbers("embedding").alias("embedding"), label.alias("label"))
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})


def approximate_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest embeddings of every twentieth one."""
    return approximate_neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
