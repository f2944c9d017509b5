"""Tokens and word statistics over text columns.

Tokenizing splits at every single space after trailing spaces are removed,
so '' gives one empty token, leading or doubled spaces give empty tokens
and tabs stay inside tokens.  Case and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import col_of
from eventlens.operators.ordered import running_agg


def split_tokens(text) -> Column:
    """Array of tokens; null for null text."""
    return F.split(F.rtrim(col_of(text)), " ", -1)


def tokenize(df: DataFrame, text: str = "text", keep=("seq",)) -> DataFrame:
    """One row per token: the kept columns, 0-based ``position`` and ``token``."""
    return (df.filter(F.col(text).isNotNull())
            .select(*keep, F.posexplode(split_tokens(text)).alias("position", "token"))
            .withColumn("position", F.col("position").cast("int")))


def word_totals(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every token (partially aggregated before the shuffle)."""
    return (df.filter(F.col(text).isNotNull())
            .select(F.explode(split_tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("total")))


def running_word_count(df: DataFrame, slice_col: Column, text: str = "text",
                       order_cols=("arrival_ts", "seq")) -> DataFrame:
    """For every token occurrence in arrival order, the word's running count."""
    toks = tokenize(df, text, keep=("seq", *[c for c in order_cols if c != "seq"])) \
        .withColumn("__slice", slice_col)
    counted = running_agg(toks, ["token"], F.col("__slice"),
                          [*order_cols, "position"], F.lit(1).cast("long"), "running_count")
    return counted.select("seq", "position", F.col("token").alias("word"), "running_count")


def top_words(tokens: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per ``group``, the ``k`` most frequent tokens (ties by token ascending).

    Counting is a grouped aggregate; the ranking window then sees one row
    per (group, distinct token), not one per occurrence.
    """
    counts = tokens.groupBy(group, "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy(group).orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), F.col("token").alias("word"), "occurrences"))
