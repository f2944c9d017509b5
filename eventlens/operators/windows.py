"""Event-time and processing-time windows: statistics, row lists, joins.

Windows are epoch-aligned and half-open.  Window starts are computed with
floor arithmetic on epoch milliseconds, so they agree with
``pyspark.sql.functions.window`` and also hold before 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, floor_to, ms_to_ts, trunc_mean, ts_to_ms
from eventlens.operators.ordered import running_aggs


def window_stats(df: DataFrame, key: str = "key", event_ms: str = "event_ms",
                 value: str = "value", size_ms: int = 60_000) -> DataFrame:
    """Largest, smallest and truncated integer mean of ``value`` per key and
    tumbling window, plus the group's row count (null values included).

    One shuffle on (key, window start) with partial aggregation before it;
    the sum is a long so it cannot overflow an int column.
    """
    start = floor_to(F.col(event_ms), size_ms)
    agg = (df.groupBy(F.col(key).alias("key"), start.alias("__ws"))
           .agg(F.max(value).alias("max_value"), F.min(value).alias("min_value"),
                F.sum(F.col(value).cast("long")).alias("__sum"), F.count(value).alias("__n"),
                F.count(F.lit(1)).alias("row_count")))
    return agg.select(
        "key",
        ms_to_ts("__ws").alias("window_start"),
        ms_to_ts(F.col("__ws") + size_ms).alias("window_end"),
        "max_value", "min_value",
        trunc_mean("__sum", "__n").alias("mean_value"),
        "row_count")


def window_row_lists(df: DataFrame, key: str = "key", event_ms: str = "event_ms",
                     value: str = "value", order_cols=("arrival_ts", "seq"),
                     size_ms: int = 60_000) -> DataFrame:
    """All non-null values of each key and tumbling window, in arrival order,
    with their max, min and truncated mean.

    A group's list is held by one task, so its size is bounded by the rows of
    one key in one window (rate x window size), not by the table.
    """
    start = floor_to(F.col(event_ms), size_ms)
    ordered = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)],
                       F.col(value).alias("v"))
    grouped = (df.groupBy(F.col(key).alias("key"), start.alias("__ws"))
               .agg(F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), ordered))).alias("__rows"),
                    F.max(value).alias("max_value"), F.min(value).alias("min_value"),
                    F.sum(F.col(value).cast("long")).alias("__sum"), F.count(value).alias("__n")))
    return grouped.select(
        "key",
        ms_to_ts("__ws").alias("window_start"),
        ms_to_ts(F.col("__ws") + size_ms).alias("window_end"),
        F.transform("__rows", lambda r: r["v"]).alias("value_list"),
        "max_value", "min_value",
        trunc_mean("__sum", "__n").alias("mean_value"))


def sliding_window_stats(df: DataFrame, key: str = "key", time_col: str = "arrival_ts",
                         value: str = "value", size: str = "1 hour",
                         slide: str = "15 minutes") -> DataFrame:
    """Row count and value sum per key and sliding processing-time window."""
    w = F.window(time_col, size, slide)
    return (df.groupBy(F.col(key).alias("key"), w.alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(F.col(value).cast("long")).alias("value_sum"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "row_count", "value_sum"))


def window_join(left: DataFrame, right: DataFrame, key: str, time_col: str,
                size_ms: int, select_left: list, select_right: list) -> DataFrame:
    """Inner equi-join of two inputs on key and tumbling window of ``time_col``.

    Every pair sharing a key and a window is returned.  The window is part of
    the join key, so a hot key is spread over its windows; adaptive execution
    splits any partition that is still skewed.
    """
    def prep(df, cols, prefix):
        ws = floor_to(ts_to_ms(time_col), size_ms)
        return df.filter(F.col(key).isNotNull()).select(
            F.col(key).alias("key"), ws.alias("__ws"),
            *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    lhs = prep(left, select_left, "left_")
    rhs = prep(right, select_right, "right_")
    joined = lhs.join(rhs, ["key", "__ws"])
    return joined.select("key", ms_to_ts("__ws").alias("window_start"),
                         *[f"left_{c}" for c in select_left], *[f"right_{c}" for c in select_right])


def preceding_stats(df: DataFrame, span_ms: int, key: str = "key", event_ms: str = "event_ms",
                    value: str = "value", slice_ms: int = 3_600_000) -> DataFrame:
    """Add ``n``, ``total`` and ``squares``: number, sum and sum of squares of the key's
    values from ``span_ms`` before the row's instant up to, but without, the instant itself.

    Every value is added at its instant and taken off again ``span_ms`` later, so
    one running sum over both gives the sums over the range.  Running sums are taken in slices of
    time, so a key with very many rows is spread over many tasks.  Sums of squares are
    exact decimals.  ``key``, ``event_ms`` and ``value`` must not be null.
    """
    at = F.col(event_ms)
    both = F.explode(F.array(F.struct(at.alias("at"), F.lit(1).alias("sign")),
                             F.struct((at + span_ms).alias("at"), F.lit(-1).alias("sign"))))
    changes = (df.withColumn("__change", both).withColumn(event_ms, F.col("__change.at"))
               .withColumn("__sign", F.col("__change.sign")).drop("__change"))
    sign, exact = F.col("__sign"), F.col(value).cast("decimal(19,0)")
    sums = [("n", sign, "long"), ("total", F.col(value).cast("long") * sign, "long"),
            ("squares", (exact * exact).cast("decimal(38,0)") * sign, "decimal(38,0)")]
    running = running_aggs(changes, [key], floor_div(event_ms, slice_ms), [event_ms],
                           [(out, change.cast(kind), "sum") for out, change, kind in sums], include_ties=False)
    return running.filter(sign > 0).select(*df.columns, *[F.col(out).cast(kind).alias(out) for out, _, kind in sums])
