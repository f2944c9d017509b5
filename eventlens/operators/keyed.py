"""Ordered per-key computations: running sums, count windows, inactivity
timers and activity sessions.

All of them are written as two-level computations (see
:mod:`eventlens.operators.ordered`) so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, int_div, ts_to_ms
from eventlens.operators.ordered import running_agg, running_aggs

ARRIVAL_SLICE_MS = 60_000
EVENT_SLICE_MS = 3_600_000


def arrival_slice(ts: str = "arrival_ts", slice_ms: int = ARRIVAL_SLICE_MS):
    return floor_div(ts_to_ms(ts), slice_ms)


def running_sum(df: DataFrame, key: str, value: str, order_cols: list, out: str,
                slice_col=None) -> DataFrame:
    """Per key, the running sum of ``value`` in ``order_cols`` order (long;
    nulls add nothing, so a key with only nulls so far has 0)."""
    slice_col = arrival_slice() if slice_col is None else slice_col
    return running_agg(df, [key], slice_col, order_cols,
                       F.col(value).cast("long"), out, agg="sum")


def count_window_average(df: DataFrame, key: str = "key", value: str = "value",
                         order_cols=("arrival_ts", "seq"), seq: str = "seq",
                         size: int = 2, slice_col=None) -> DataFrame:
    """Per key, the truncated mean of every ``size`` consecutive non-null values
    in arrival order; an incomplete last group emits nothing.

    Each row's 1-based rank within its key comes from a two-level running
    count; groups are then formed by ``(rank - 1) div size`` and aggregated
    with a plain grouped aggregate, which has no hot groups.
    """
    slice_col = arrival_slice() if slice_col is None else slice_col
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    ranked = running_agg(rows, [key], slice_col, list(order_cols), F.lit(1).cast("long"), "__rank")
    ranked = ranked.withColumn("__win", int_div(F.col("__rank") - 1, size) + 1)
    grouped = ranked.groupBy(key, "__win").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col(value).cast("long")).alias("__sum"),
        F.max_by(seq, "__rank").alias("last_seq"))
    return (grouped.filter(F.col("__n") == size)
            .select(F.col(key).alias("key"), F.col("__win").cast("long").alias("window_no"),
                    F.col("last_seq").cast("long"),
                    int_div(F.col("__sum"), size).alias("avg_value")))


def inactivity_counts(df: DataFrame, key: str = "key", event_ms: str = "event_ms",
                      timeout_ms: int = 60_000, slice_ms: int = EVENT_SLICE_MS) -> DataFrame:
    """Per key, the cumulative row count emitted whenever the key stays silent
    for more than ``timeout_ms`` of event time, and after its last event.

    Rows are first collapsed to (key, instant, rows) with a partial
    aggregate.  One two-level pass gives every instant its previous instant
    and the rows before it: a gap over the timeout emits for the previous
    instant.  The emission after each key's last event comes from a plain
    per-key aggregate.
    """
    instants = (df.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("key"), F.col(event_ms).alias("t"))
                .agg(F.count(F.lit(1)).alias("n")))
    sl = floor_div(F.col("t"), slice_ms)
    before = running_aggs(instants, ["key"], sl, [F.col("t")],
                          [("__prev", F.col("t"), "max"), ("__rows_before", F.col("n"), "sum")],
                          include_current=False)
    gaps = (before.filter(F.col("__prev").isNotNull() & (F.col("t") - F.col("__prev") > timeout_ms))
            .select("key", (F.col("__prev") + timeout_ms).alias("emit_ms"), F.col("__rows_before").alias("count")))
    last = instants.groupBy("key").agg((F.max("t") + timeout_ms).alias("emit_ms"), F.sum("n").alias("count"))
    return gaps.unionByName(last)


def activity_sessions(df: DataFrame, key: str = "key", event_ms: str = "event_ms",
                      gap_ms: int = 60_000, slice_ms: int = EVENT_SLICE_MS) -> DataFrame:
    """Per key, maximal runs of events each at most ``gap_ms`` after the
    previous one; the session end is the last event plus ``gap_ms``."""
    instants = (df.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("key"), F.col(event_ms).alias("t"))
                .agg(F.count(F.lit(1)).alias("n")))
    sl = floor_div(F.col("t"), slice_ms)
    # The previous instant is the running max strictly before this one.
    with_prev = running_agg(instants, ["key"], sl, [F.col("t")], F.col("t"), "__prev",
                            agg="max", include_current=False)
    starts = with_prev.withColumn(
        "__start", (F.col("__prev").isNull() | (F.col("t") - F.col("__prev") > gap_ms)).cast("long"))
    numbered = running_agg(starts, ["key"], sl, [F.col("t")], F.col("__start"), "__session")
    return (numbered.groupBy("key", "__session")
            .agg(F.min("t").alias("session_start_ms"),
                 (F.max("t") + gap_ms).alias("session_end_ms"),
                 F.sum("n").alias("row_count"))
            .select("key", "session_start_ms", "session_end_ms", F.col("row_count").cast("long")))
