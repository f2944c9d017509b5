"""Streaming jobs over replayed tables.

Each job lands its input table as a file stream in arrival order (see
:func:`eventlens.streaming.feed.replay`), restarting the query from its
checkpoint after every landing, and returns the output it wrote.  Stateful
steps are the ``foreachBatch`` steps of :mod:`eventlens.streaming.steps`,
which run unchanged on a live stream; plain appends use the exactly-once
file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import ms_to_ts, trunc_mean, utc_date_of_ts
from eventlens.operators import text
from eventlens.session import read_table, run_folder
from eventlens.sources.schemas import (CHECK_REQUESTS_SCHEMA, CLAIMS_SCHEMA, FARES_SCHEMA, READINGS_COLUMNS,
                                       READINGS_SCHEMA)
from eventlens.streaming import steps
from eventlens.streaming.feed import Source, replay, replay_tables

PARTS = 3
DELAY_MS = 20_000


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "readings")


def _replay_readings(spark, tables_dir, folder, build, parts):
    replay(spark, _readings(spark, tables_dir), READINGS_SCHEMA, "arrival_ts", folder, build, parts)


def readings_replay_exactly_once(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Stream readings files into a table through the file sink; the job is
    stopped after every landing and resumed from its checkpoint."""
    folder = run_folder(spark, "readings_replay")
    out = f"{folder}/out"
    _replay_readings(spark, tables_dir, folder,
                     lambda s: s.writeStream.format("parquet").option("path", out), parts)
    return spark.read.schema(READINGS_SCHEMA).parquet(out)


def buffered_sink_delivery(spark: SparkSession, tables_dir: str, threshold: int = 1_000,
                           parts: int = PARTS) -> DataFrame:
    """Deliver the readings stream in chunks of at most ``threshold`` rows;
    every file written is one chunk and the tail of each batch is flushed."""
    folder = run_folder(spark, "buffered_sink")
    out = f"{folder}/out"
    step = steps.chunked_delivery(out, ["seq", "key", "value", "event_ms"], threshold)
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    back = spark.read.parquet(out)
    chunk = F.concat_ws("/", F.col("batch").cast("string"), F.col("_metadata.file_name"))
    return back.select("seq", "key", "value", "event_ms", chunk.alias("chunk_id"))


def late_row_quarantine(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Split the readings stream into an on-time table and a quarantine table
    of rows late by the 20 s event rule; returns the quarantine table."""
    folder = run_folder(spark, "late_row_quarantine")
    step = steps.quarantine_split(spark, folder, READINGS_COLUMNS, DELAY_MS, "seq")
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/quarantine").select(*READINGS_COLUMNS, "watermark_ms")


WINDOW_STATE = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("ws", T.LongType()),
    T.StructField("max_value", T.IntegerType()), T.StructField("min_value", T.IntegerType()),
    T.StructField("sum_value", T.LongType()), T.StructField("n_values", T.LongType()),
    T.StructField("row_count", T.LongType()),
])


def minute_window_stats(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed one-minute window statistics per key, dropping rows whose
    window had closed when they arrived (20 s bounded watermark)."""
    folder = run_folder(spark, "minute_window_stats")
    agg = steps.WindowedAggregate(
        spark, folder, key="key", size_ms=60_000, rule="window", tiebreak="seq", state_schema=WINDOW_STATE,
        partial_aggs=[F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                      F.sum(F.col("value").cast("long")).alias("sum_value"),
                      F.count("value").alias("n_values"), F.count(F.lit(1)).alias("row_count")],
        merge_aggs=[F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"),
                    F.sum("sum_value").alias("sum_value"), F.sum("n_values").alias("n_values"),
                    F.sum("row_count").alias("row_count")],
        delay_ms=DELAY_MS, pre_filter=F.col("key").isNotNull())
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(agg), parts)
    agg.close()
    out = spark.read.schema(WINDOW_STATE).parquet(f"{folder}/out")
    return out.select("key", ms_to_ts("ws").alias("window_start"), ms_to_ts(F.col("ws") + 60_000).alias("window_end"),
                      "max_value", "min_value", trunc_mean("sum_value", "n_values").alias("mean_value"), "row_count")


TIP_STATE = T.StructType([
    T.StructField("driver_id", T.LongType()), T.StructField("ws", T.LongType()),
    T.StructField("tip_sum", T.DoubleType()),
])


def hourly_tip_sums(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed hourly tip sums per driver of fares on time by the 20 s event
    rule, each window emitted once the watermark passes its end."""
    folder = run_folder(spark, "hourly_tip_sums")
    agg = steps.WindowedAggregate(
        spark, folder, key="driver_id", size_ms=3_600_000, rule="event", tiebreak="ride_id",
        state_schema=TIP_STATE,
        partial_aggs=[F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tip_sum")],
        merge_aggs=[F.sum("tip_sum").alias("tip_sum")], delay_ms=DELAY_MS)
    replay(spark, read_table(spark, tables_dir, "fares"), FARES_SCHEMA, "arrival_ts", folder,
           lambda s: s.writeStream.foreachBatch(agg), parts)
    agg.close()
    out = spark.read.schema(TIP_STATE).parquet(f"{folder}/out")
    return out.select("driver_id", (F.col("ws") + 3_600_000 - 1).alias("window_label_ms"), "tip_sum")


def running_key_totals(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed per-key running value sums in arrival order."""
    folder = run_folder(spark, "running_key_totals")
    step = steps.running_totals(
        spark, folder, lambda b: b.filter(F.col("key").isNotNull()), "key", ["arrival_ts", "seq"],
        F.col("value").cast("long"), lambda df: df.select("seq", "key", F.col("__run").alias("running_total")))
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/out").drop("batch")


def running_word_count(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed running occurrence count of every word in arrival order."""
    folder = run_folder(spark, "running_word_count")
    step = steps.running_totals(
        spark, folder, lambda b: text.tokenize(b, keep=("seq", "arrival_ts")).withColumnRenamed("token", "word"),
        "word", ["arrival_ts", "seq", "position"], F.lit(1).cast("long"),
        lambda df: df.select("seq", "position", "word", F.col("__run").alias("running_count")))
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/out").drop("batch")


def count_window_average(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed mean of every two consecutive values per key."""
    folder = run_folder(spark, "count_window_average")
    step = steps.pair_average(spark, folder)
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/out").drop("batch")


def keyed_window_join(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Stream-stream join of readings with themselves on key and 5 s
    processing-time window; window state is dropped once the window passes."""
    folder = run_folder(spark, "keyed_window_join")
    out = f"{folder}/out"
    _replay_readings(spark, tables_dir, folder,
                     lambda s: steps.window_join(s, s).writeStream.format("parquet")
                     .option("path", out).outputMode("append"), parts)
    return spark.read.parquet(out)


def claim_check_window_join(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Pairs of a prize claim and a business check of the same user on the same
    UTC day, joined from two streams.  Copies of a claim pair once."""
    folder = run_folder(spark, "claim_check_window_join")
    out = f"{folder}/out"

    def build(streams: dict[str, DataFrame]):
        # A copy has its claim's time, so it is known for as long as it can arrive.
        claims = (streams["claims"].withColumn("at", F.col("claimed_at")).withWatermark("at", "0 seconds")
                  .dropDuplicates(["claim_id", "at"]))
        requests = streams["check_requests"].withColumn("at", F.col("created_at")).withWatermark("at", "0 seconds")
        pairs = steps.window_join(claims, requests, "user_id", "at", "1 day", lateness=None,
                                  left_cols=["claim_id", "budget_id", "claimed_at"],
                                  right_cols=["request_id", "scene", "created_at"])
        return pairs.writeStream.format("parquet").option("path", out).outputMode("append")

    sources = {"claims": Source(read_table(spark, tables_dir, "claims"), CLAIMS_SCHEMA, "claimed_at"),
               "check_requests": Source(read_table(spark, tables_dir, "check_requests"), CHECK_REQUESTS_SCHEMA, "created_at")}
    replay_tables(spark, sources, folder, build, parts)
    return spark.read.parquet(out).select(
        F.col("left_claim_id").alias("claim_id"), F.col("right_request_id").alias("request_id"), "user_id",
        utc_date_of_ts("window_start").alias("day"), F.col("left_budget_id").alias("budget_id"),
        F.col("left_claimed_at").alias("claimed_at"), F.col("right_scene").alias("scene"),
        F.col("right_created_at").alias("created_at"))


CLAIM_CHECK_WINDOW_JOIN_SQL = """
SELECT DISTINCT c.claim_id, r.request_id, c.user_id, c.claimed_at::DATE AS day, c.budget_id, c.claimed_at, r.scene,
       r.created_at
FROM claims c JOIN check_requests r ON r.user_id = c.user_id AND r.created_at::DATE = c.claimed_at::DATE
"""


def claim_payouts_stream(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Claim payouts with claims arriving as a stream in claimed_at order,
    each budget's ranked count and balance carried across micro-batches."""
    folder = run_folder(spark, "claim_payouts")
    step = steps.claim_payout(spark, folder, read_table(spark, tables_dir, "budgets"))
    replay(spark, read_table(spark, tables_dir, "claims"), CLAIMS_SCHEMA, "claimed_at", folder,
           lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/out").drop("batch")


def arrival_sequence(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Number every reading 0, 1, 2, ... in arrival order, continuing from
    the saved offset after every restart."""
    folder = run_folder(spark, "arrival_sequence")
    step = steps.sequence_numbers(spark, folder)
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return spark.read.parquet(f"{folder}/out").drop("batch").select("position", "seq", "arrival_ts")


ARRIVAL_SEQUENCE_SQL = """
SELECT (row_number() OVER (ORDER BY arrival_ts, seq) - 1) AS position, seq, arrival_ts FROM readings
"""


def inactivity_counts(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Streamed inactivity counts: per key, the cumulative row count emitted
    after every silence of more than 60 s of event time.  A table of each key's
    sessions makes the result independent of arrival order: late rows correct the
    table of emissions, which is returned once the input has ended."""
    folder = run_folder(spark, "inactivity_counts")
    step = steps.SessionCounts(spark, folder, gap_ms=60_000, delay_ms=DELAY_MS)
    _replay_readings(spark, tables_dir, folder, lambda s: s.writeStream.foreachBatch(step), parts)
    return step.close()
