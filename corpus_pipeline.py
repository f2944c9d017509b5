"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) that works on everything
the stage before it kept.  Its result is written as Parquet and read again, so a
stage that fails can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import line_dedup, ngram_join, packing, quality_rules, sanitising
from eventlens.llm.wordpieces import Vocabulary
from eventlens.session import read_table, stored


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars`` of texts that were changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality limits and the rules learned from labels."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines and passages that earlier ones hold.

    A document that lost some must still have the words that the quality limits
    ask for, so copies do not live on as remnants.  Repeated rows, null texts and
    rows without ``doc_id`` are kept here.
    """
    cut = line_dedup.remove_repeated_lines(docs)
    enough = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= quality_rules.MIN_WORDS
    return _with_lengths(cut.filter((F.col("n_removed") == 0) | enough).select(docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of repeated rows."""
    return ngram_join.keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data, and words that reveal it, replaced."""
    return _with_lengths(sanitising.redact(docs))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    return packing.pack(docs, Vocabulary.read())


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_passages),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
