"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written and read again as the
next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from emberlake.llm.reports import table, tokenizer
from emberlake.session import fresh_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document's columns as one value beside its text, for operators that keep an id."""
    return docs.select(F.struct(*COLUMNS).alias("doc"), "text")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mostly in one language; those without letters or without a main language go."""
    found = language_id.identify(_whole_rows(docs), language_id.fit(docs), doc_id="doc")
    return found.where((F.col("lang") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select("doc_id.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those of which nothing is left go."""
    found = line_dedup.drop_repeated_lines(docs, carry=["lang", "source"])
    left = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return found.where(left).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies; documents without an id stay.

    Documents are told apart by id and text, so that unrelated ones that share an id both stay.
    """
    named = docs.where("doc_id is not null").withColumn("copy", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    groups = near_duplicates.near_duplicates(named.select("copy", "text"), shingle_words=3, max_bits=2, doc_id="copy")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("copy")).distinct()
    same = Window.partitionBy("copy").orderBy("text")
    kept = named.join(first, "copy", "left_semi").withColumn("nth", F.row_number().over(same)).where("nth = 1")
    return kept.select(COLUMNS).union(docs.where(F.col("doc_id").isNull()).select(COLUMNS))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(_whole_rows(docs), table(spark, tables_dir, "benchmark"), doc_id="doc")
    return found.where(F.size("items") == 0).select("doc_id.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each remaining document's place in sequences of 1,024 tokens, with a checksum of its ids."""
    placed = packing.pack(docs, tokenizer("byte_bpe_50k.json"), summary=zlib.crc32)
    return placed.withColumnRenamed("summary", "ids_crc32")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
