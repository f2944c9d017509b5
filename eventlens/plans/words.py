"""Jobs over the words of reading texts: tokens, totals, running counts,
top words and distinct-word estimates per hour, and wildcard matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to, ms_to_ts, wildcard_match
from eventlens.operators import text
from eventlens.operators.keyed import arrival_slice
from eventlens.session import read_table

HOUR_MS = 3_600_000


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading text as positioned space-separated tokens."""
    return text.tokenize(_readings(spark, tables_dir), keep=("seq",))


TOKENIZE_SQL = """
SELECT seq, (u.pos - 1)::INT AS position, u.token
FROM readings,
     LATERAL (SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS token,
                     generate_subscripts(string_split(rtrim(text, ' '), ' '), 1) AS pos) u
WHERE text IS NOT NULL
"""


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of every word in all reading texts."""
    return text.word_totals(_readings(spark, tables_dir))


WORD_TOTALS_SQL = """
SELECT word, count(*) AS total
FROM (SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM readings WHERE text IS NOT NULL)
GROUP BY word
"""


def running_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token occurrence in arrival order, the word's running count."""
    return text.running_word_count(_readings(spark, tables_dir), arrival_slice())


def _hour_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _readings(spark, tables_dir).filter(F.col("text").isNotNull())
    return (rows.select(floor_to(F.col("event_ms"), HOUR_MS).alias("__hour"),
                        F.explode(text.split_tokens("text")).alias("token"))
            .filter(F.col("token") != ""))


def hourly_word_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, the ten most frequent non-empty words."""
    top = text.top_words(_hour_tokens(spark, tables_dir), "__hour", k=10)
    return top.select(ms_to_ts("__hour").alias("hour_start"), "rank", "word", "occurrences")


HOURLY_WORD_TOP10_SQL = """
WITH t AS (
  SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS h,
         unnest(string_split(rtrim(text, ' '), ' ')) AS word
  FROM readings WHERE text IS NOT NULL),
c AS (SELECT h, word, count(*) AS occurrences FROM t WHERE word <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY occurrences DESC, word) AS rank FROM c)
SELECT to_timestamp(0) + to_microseconds(h * 1000) AS hour_start, rank::INT AS rank, word, occurrences
FROM r WHERE rank <= 10
"""


def approx_distinct_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, an estimate of the distinct non-empty words from a
    sketch that is exact for small groups and within 5% for large ones."""
    return (_hour_tokens(spark, tables_dir).groupBy("__hour")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("token", 14)).cast("double").alias("distinct_words"))
            .select(ms_to_ts("__hour").alias("hour_start"), "distinct_words"))


PATTERN_MATCH_FILTER_SQL = """
SELECT seq, key, text FROM readings WHERE regexp_full_match(text, '(?s)ka.*o')
"""


def pattern_match_filter(spark: SparkSession, tables_dir: str, pattern: str = "ka.*o") -> DataFrame:
    """Readings whose whole text matches the '.'/'*' wildcard ``pattern``."""
    rows = _readings(spark, tables_dir)
    return rows.filter(wildcard_match("text", pattern)).select("seq", "key", "text")


RUNNING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT seq, arrival_ts, u.pos - 1 AS position, u.word
  FROM readings,
       LATERAL (SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word,
                       generate_subscripts(string_split(rtrim(text, ' '), ' '), 1) AS pos) u
  WHERE text IS NOT NULL)
SELECT seq, position::INT AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, seq, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""
