"""Jobs over the ``readings`` sensor stream: windows, watermarks and late
data, per-key ordered aggregates, layouts and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import (MS_PER_DAY, date_key, floor_div, floor_to, month_key, ms_to_ts,
                                         utc_date_of_ms, utc_date_of_ts)
from eventlens.operators import event_time as et
from eventlens.operators import keyed, windows
from eventlens.operators.ordered import running_agg
from eventlens.session import read_table, run_folder

WINDOW_MS = 60_000
HOUR_MS = 3_600_000
DELAY_MS = 20_000
ARRIVAL_ORDER = ["arrival_ts", "seq"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and one-minute event-time window: max, min, truncated mean and
    row count, nothing dropped."""
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull())
    return windows.window_stats(rows, size_ms=WINDOW_MS)


WINDOW_STATS_SQL = """
SELECT key,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000 + 60000) * 1000) AS window_end,
       max(value) AS max_value, min(value) AS min_value,
       CAST(trunc(sum(value::BIGINT) / count(value)) AS BIGINT) AS mean_value,
       count(*) AS row_count
FROM readings WHERE key IS NOT NULL
GROUP BY ALL
"""


def labelled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their bounded watermark and both lateness labels."""
    rows = _readings(spark, tables_dir)
    wm = et.with_bounded_watermark(rows, delay_ms=DELAY_MS)
    return (wm.withColumn("late_event", et.late_by_event("event_ms", "watermark_ms"))
              .withColumn("late_window", et.late_by_window("event_ms", "watermark_ms", WINDOW_MS)))


def bounded_watermark_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its 20 s bounded watermark and event/window late flags."""
    return labelled_readings(spark, tables_dir).select(
        "seq", "event_ms", "watermark_ms", "late_event", "late_window")


BOUNDED_WATERMARK_LABELS_SQL = """
WITH w AS (
  SELECT seq, event_ms,
         max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS watermark_ms
  FROM readings)
SELECT seq, event_ms, watermark_ms,
       coalesce(event_ms <= watermark_ms, false) AS late_event,
       coalesce(event_ms - (event_ms % 60000 + 60000) % 60000 + 59999 <= watermark_ms, false) AS late_window
FROM w
"""


def late_share_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway and arrival day: rows, and rows late by each rule."""
    lab = labelled_readings(spark, tables_dir)
    return (lab.groupBy("gateway", utc_date_of_ts("arrival_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("late_event").alias("late_event"),
                 F.count_if("late_window").alias("late_window")))


LATE_SHARE_BY_GATEWAY_SQL = """
WITH w AS (
  SELECT gateway, arrival_ts, event_ms,
         max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS wm
  FROM readings)
SELECT gateway, arrival_ts::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE event_ms <= wm) AS late_event,
       count(*) FILTER (WHERE event_ms - (event_ms % 60000 + 60000) % 60000 + 59999 <= wm) AS late_window
FROM w GROUP BY ALL
"""


def time_lag_late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flags against a watermark trailing each row's arrival by 5 s."""
    rows = et.with_time_lag_watermark(_readings(spark, tables_dir), lag_ms=5_000)
    return rows.select("seq", "event_ms", "watermark_ms",
                       et.late_by_event("event_ms", "watermark_ms").alias("is_late"))


TIME_LAG_LATE_FLAGS_SQL = """
SELECT seq, event_ms, (epoch_us(arrival_ts) // 1000) - 5000 AS watermark_ms,
       event_ms <= (epoch_us(arrival_ts) // 1000) - 5000 AS is_late
FROM readings
"""


def marker_late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flags against the largest marker carried by strictly earlier rows."""
    rows = et.with_marker_watermark(_readings(spark, tables_dir))
    return rows.select("seq", "event_ms", "watermark_ms",
                       et.late_by_event("event_ms", "watermark_ms").alias("is_late"))


MARKER_LATE_FLAGS_SQL = """
WITH w AS (
  SELECT seq, event_ms,
         max(marker_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM readings)
SELECT seq, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS is_late FROM w
"""


def minute_window_stats_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics after dropping rows whose window had closed on arrival."""
    lab = labelled_readings(spark, tables_dir)
    kept = lab.filter(~F.col("late_window") & F.col("key").isNotNull())
    return windows.window_stats(kept, size_ms=WINDOW_MS)


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, counts and sums in 1 h processing-time windows sliding by 15 min."""
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull())
    return windows.sliding_window_stats(rows, size="1 hour", slide="15 minutes")


SLIDING_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT key, value, epoch_us(arrival_ts) AS us FROM readings WHERE key IS NOT NULL),
x AS (SELECT key, value, (us - (us % 900000000 + 900000000) % 900000000) - k * 900000000 AS ws
      FROM r, range(0, 4) t(k))
SELECT key, to_timestamp(0) + to_microseconds(ws) AS window_start, to_timestamp(0) + to_microseconds(ws + 3600000000) AS window_end,
       count(*) AS row_count, sum(value::BIGINT)::BIGINT AS value_sum
FROM x GROUP BY ALL
"""


def window_row_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and minute window: values in arrival order with max, min, mean."""
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull())
    return windows.window_row_lists(rows, size_ms=WINDOW_MS)


WINDOW_ROW_LISTS_SQL = """
SELECT key,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000 + 60000) * 1000) AS window_end,
       coalesce(list(value ORDER BY arrival_ts, seq) FILTER (WHERE value IS NOT NULL), []) AS value_list,
       max(value) AS max_value, min(value) AS min_value,
       CAST(trunc(sum(value::BIGINT) / count(value)) AS BIGINT) AS mean_value
FROM readings WHERE key IS NOT NULL GROUP BY ALL
"""


def running_key_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, its key's running value sum in arrival order."""
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull())
    out = keyed.running_sum(rows, "key", "value", ARRIVAL_ORDER, "running_total")
    return out.select("seq", "key", "running_total")


RUNNING_KEY_TOTALS_SQL = """
SELECT seq, key,
       coalesce(sum(value::BIGINT) OVER (PARTITION BY key ORDER BY arrival_ts, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_total
FROM readings WHERE key IS NOT NULL
"""


def count_window_average_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the truncated mean of each consecutive pair of values."""
    return keyed.count_window_average(_readings(spark, tables_dir))


COUNT_WINDOW_AVERAGE_SQL = """
WITH r AS (
  SELECT key, seq, value,
         row_number() OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS rn
  FROM readings WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT key, ((rn - 1) // 2 + 1)::BIGINT AS window_no, arg_max(seq, rn)::BIGINT AS last_seq,
       CAST(trunc(sum(value::BIGINT) / 2) AS BIGINT) AS avg_value
FROM r GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""


def inactivity_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the cumulative count emitted after each silence over 60 s."""
    return keyed.inactivity_counts(_readings(spark, tables_dir), timeout_ms=60_000)


INACTIVITY_COUNTS_SQL = """
WITH i AS (SELECT key, event_ms AS t, count(*) AS n FROM readings WHERE key IS NOT NULL GROUP BY ALL),
w AS (SELECT key, t, lead(t) OVER (PARTITION BY key ORDER BY t) AS nxt,
             sum(n) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
      FROM i)
SELECT key, t + 60000 AS emit_ms, c::BIGINT AS count FROM w WHERE nxt IS NULL OR nxt - t > 60000
"""


def key_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, activity sessions separated by more than 60 s of silence."""
    return keyed.activity_sessions(_readings(spark, tables_dir), gap_ms=60_000)


KEY_ACTIVITY_SESSIONS_SQL = """
WITH i AS (SELECT key, event_ms AS t, count(*) AS n FROM readings WHERE key IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 60000 THEN 0 ELSE 1 END AS st FROM i),
g AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY t) AS sid FROM s)
SELECT key, min(t) AS session_start_ms, max(t) + 60000 AS session_end_ms, sum(n)::BIGINT AS row_count
FROM g GROUP BY key, sid
"""


def daily_stats(rows: DataFrame) -> DataFrame:
    d = utc_date_of_ms("event_ms")
    agg = (rows.filter(F.col("key").isNotNull())
           .groupBy("key", date_key(d).alias("day"), month_key(d).alias("month"))
           .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                F.sum(F.col("value").cast("long")).alias("__sum"), F.count("value").alias("__n"),
                F.count(F.lit(1)).alias("row_count")))
    return agg.select("key", "day", "month", "max_value", "min_value",
                      F.when(F.col("__n") > 0, F.call_function("div", "__sum", F.col("__n"))).alias("mean_value"),
                      "row_count")


def daily_value_stats_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and event day: max, min, mean, count; written one folder per month."""
    out = run_folder(spark, "daily_value_stats")
    # ``rebalance`` lets adaptive execution split a hot month and merge
    # small ones, keeping each month's rows in few files.
    daily_stats(_readings(spark, tables_dir)).hint("rebalance", "month") \
        .write.partitionBy("month").parquet(out)
    back = spark.read.parquet(out)
    return back.select("key", F.col("day").cast("int"), F.col("month").cast("int"), "max_value",
                       "min_value", "mean_value", "row_count")


DAILY_VALUE_STATS_PARTITIONED_SQL = """
SELECT key, strftime(make_timestamp(event_ms * 1000), '%Y%m%d')::INT AS day,
       strftime(make_timestamp(event_ms * 1000), '%Y%m')::INT AS month,
       max(value) AS max_value, min(value) AS min_value,
       CAST(trunc(sum(value::BIGINT) / count(value)) AS BIGINT) AS mean_value, count(*) AS row_count
FROM readings WHERE key IS NOT NULL GROUP BY ALL
"""


def with_date_parts(rows: DataFrame) -> DataFrame:
    d = utc_date_of_ms("event_ms")
    return rows.withColumn("month", month_key(d)).withColumn("day", date_key(d))


def export_by_day(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows laid out as month=yyyyMM/day=yyyyMMdd; rewriting replaces
    only the days present in ``rows`` (dynamic partition overwrite)."""
    (with_date_parts(rows).hint("rebalance", "month", "day").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "day").parquet(path))


def date_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings laid out by event month and day; one day is then rewritten
    from the source, which replaces that day and leaves the others."""
    rows = _readings(spark, tables_dir)
    out = run_folder(spark, "date_partitioned_export")
    export_by_day(rows, out)
    first_day = with_date_parts(rows).agg(F.min("day")).first()[0]
    if first_day is not None:
        export_by_day(with_date_parts(rows).filter(F.col("day") == first_day)
                      .drop("month", "day"), out)
    back = spark.read.parquet(out)
    return back.select(*[c for c in rows.columns],
                       F.col("month").cast("int"), F.col("day").cast("int"))


DATE_PARTITIONED_EXPORT_SQL = """
SELECT *, strftime(make_timestamp(event_ms * 1000), '%Y%m')::INT AS month,
       strftime(make_timestamp(event_ms * 1000), '%Y%m%d')::INT AS day
FROM readings
"""


def readings_by_key(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Write readings clustered by key (every key's rows inside one hash-bucket
    folder, written by many tasks so a hot key is not one task) and report
    each key's row count from the written layout."""
    rows = _readings(spark, tables_dir)
    out = run_folder(spark, "readings_by_key")
    (rows.withColumn("key_bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
     .hint("rebalance", "key_bucket")
     .write.partitionBy("key_bucket").parquet(out))
    back = spark.read.parquet(out)
    return back.groupBy("key").agg(F.count(F.lit(1)).alias("row_count"))


READINGS_BY_KEY_SQL = "SELECT key, count(*) AS row_count FROM readings GROUP BY key"


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove re-delivered copies (rows sharing ``seq`` are identical) and
    write the deduplicated table.  Copies collapse in the partial aggregate
    before the shuffle, so a heavily repeated row costs no hot task."""
    rows = _readings(spark, tables_dir)
    out = run_folder(spark, "reading_dedup")
    rows.dropDuplicates(["seq"]).write.parquet(out)
    return spark.read.parquet(out).select(*rows.columns)


READING_DEDUP_SQL = "SELECT DISTINCT * FROM readings"


def approx_value_quantiles(spark: SparkSession, tables_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Per key and event day: value count, p50 and p95 with a bounded rank error.

    The answer for quantile q is the largest group value v whose count of
    values at or below it lies within ``rank_error * n + 1`` of ``q * n``
    (ties included); when a run of equal values spans that band, the
    smallest value reaching ``q * n`` is taken.  It is computed from a value
    histogram per group: counting (key, day, value) is partially aggregated
    before the shuffle, and the running count only sees distinct values.
    """
    from pyspark.sql import Window
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    hist = rows.groupBy("key", utc_date_of_ms("event_ms").alias("day"), "value").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy("key", "day")
    cum = hist.withColumn("cum", F.sum("c").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))) \
              .withColumn("n", F.sum("c").over(group))

    def pick(q: float):
        err = F.col("n") * rank_error + 1
        target = F.col("n") * q
        in_band = (F.col("cum") >= target - err) & (F.col("cum") <= target + err)
        return F.coalesce(F.max(F.when(in_band, F.col("value"))), F.min(F.when(F.col("cum") >= target, F.col("value"))))

    return (cum.groupBy("key", "day")
            .agg(F.first("n").alias("values_count"), pick(0.5).alias("p50"), pick(0.95).alias("p95"))
            .select("key", "day", F.col("values_count").cast("long"), "p50", "p95"))


MINUTE_WINDOW_STATS_SQL = """
WITH w AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS wm
  FROM readings),
k AS (SELECT * FROM w WHERE key IS NOT NULL
      AND NOT coalesce(event_ms - (event_ms % 60000 + 60000) % 60000 + 59999 <= wm, false))
SELECT key,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((event_ms - (event_ms % 60000 + 60000) % 60000 + 60000) * 1000) AS window_end,
       max(value) AS max_value, min(value) AS min_value,
       CAST(trunc(sum(value::BIGINT) / count(value)) AS BIGINT) AS mean_value, count(*) AS row_count
FROM k GROUP BY ALL
"""

LATE_ROW_QUARANTINE_SQL = """
WITH w AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS watermark_ms
  FROM readings)
SELECT * FROM w WHERE event_ms <= watermark_ms
"""

KEYED_WINDOW_JOIN_SQL = """
WITH r AS (SELECT key, epoch_us(arrival_ts) // 5000000 AS w, seq, value FROM readings WHERE key IS NOT NULL)
SELECT a.key, to_timestamp(0) + to_microseconds(a.w * 5000000) AS window_start, a.seq AS left_seq, a.value AS left_value,
       b.seq AS right_seq, b.value AS right_value
FROM r a JOIN r b ON a.key = b.key AND a.w = b.w
"""

READINGS_REPLAY_SQL = "SELECT * FROM readings"


CANDIDATE_DELAYS_MS = (0, 1_000, 5_000, 20_000, 60_000, 300_000, 3_600_000)


def watermark_delay_coverage(spark: SparkSession, tables_dir: str,
                             delays_ms=CANDIDATE_DELAYS_MS) -> DataFrame:
    """For candidate bounded-watermark delays, how many readings would be late
    by the event rule, to choose a delay from the data.

    A row is late under delay D when its event time is at or before the
    largest earlier event time minus D minus 1 ms, i.e. when it trails that
    maximum by more than D.  The prefix maximum is computed once (two-level,
    see :mod:`eventlens.operators.event_time`), and each delay is a filtered
    count in the same aggregate.
    """
    # A delay of -1 ms makes the "watermark" the plain prefix maximum.
    rows = et.with_bounded_watermark(_readings(spark, tables_dir), delay_ms=-1, out="prefix_max_ms")
    trail = F.col("prefix_max_ms") - F.col("event_ms")
    counts = rows.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(trail > d).alias(f"d{i}") for i, d in enumerate(delays_ms)])
    per_delay = F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("delay_ms"), F.col(f"d{i}").alias("late_rows"))
                                    for i, d in enumerate(delays_ms)]))
    return (counts.select("rows", per_delay.alias("x"))
            .select("x.delay_ms", "rows", "x.late_rows",
                    (F.col("x.late_rows") / F.col("rows")).alias("late_share")))


WATERMARK_DELAY_COVERAGE_SQL = """
WITH w AS (
  SELECT event_ms, max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax
  FROM readings),
d AS (SELECT unnest([0, 1000, 5000, 20000, 60000, 300000, 3600000])::BIGINT AS delay_ms)
SELECT delay_ms, (SELECT count(*) FROM w) AS rows,
       count(*) FILTER (WHERE pmax - event_ms > delay_ms) AS late_rows,
       count(*) FILTER (WHERE pmax - event_ms > delay_ms) / (SELECT count(*) FROM w) AS late_share
FROM d, w GROUP BY delay_ms
"""


def session_value_stats(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Per key activity session (events at most ``gap_ms`` apart): its bounds,
    rows, and max, min and truncated mean of the non-null readings.

    Sessions are numbered by the two-level running count of session starts,
    then a plain grouped aggregate over (key, session) does the statistics.
    """
    rows = _readings(spark, tables_dir).filter(F.col("key").isNotNull())
    instants = rows.groupBy("key", F.col("event_ms").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    sl = floor_div(F.col("t"), keyed.EVENT_SLICE_MS)
    prev = running_agg(instants, ["key"], sl, [F.col("t")], F.col("t"), "__prev", agg="max", include_current=False)
    starts = prev.withColumn("__start", (F.col("__prev").isNull() | (F.col("t") - F.col("__prev") > gap_ms)).cast("long"))
    numbered = running_agg(starts, ["key"], sl, [F.col("t")], F.col("__start"), "__session")
    session_of = numbered.select("key", "t", "__session")
    tagged = rows.join(session_of, (rows["key"] == session_of["key"]) & (rows["event_ms"] == session_of["t"])) \
        .drop(session_of["key"])
    agg = tagged.groupBy("key", "__session").agg(
        F.min("event_ms").alias("session_start_ms"), (F.max("event_ms") + gap_ms).alias("session_end_ms"),
        F.count(F.lit(1)).alias("row_count"), F.max("value").alias("max_value"), F.min("value").alias("min_value"),
        F.sum(F.col("value").cast("long")).alias("__sum"), F.count("value").alias("__n"))
    return agg.select("key", "session_start_ms", "session_end_ms", "row_count", "max_value", "min_value",
                      F.when(F.col("__n") > 0, F.call_function("div", "__sum", F.col("__n"))).alias("mean_value"))


SESSION_VALUE_STATS_SQL = """
WITH i AS (SELECT key, event_ms AS t FROM readings WHERE key IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t) <= 60000 THEN 0 ELSE 1 END AS st FROM i),
g AS (SELECT key, t, sum(st) OVER (PARTITION BY key ORDER BY t) AS sid FROM s)
SELECT r.key, min(r.event_ms) AS session_start_ms, max(r.event_ms) + 60000 AS session_end_ms,
       count(*) AS row_count, max(r.value) AS max_value, min(r.value) AS min_value,
       CAST(trunc(sum(r.value::BIGINT) / count(r.value)) AS BIGINT) AS mean_value
FROM readings r JOIN g ON r.key = g.key AND r.event_ms = g.t GROUP BY r.key, g.sid
"""


def gateway_watermark_lag(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per gateway and arrival hour, how far readings trail the largest event
    time seen before them (0 when they are ahead of it): rows, approximate
    median and 95th percentile (rank error about 1/accuracy) and maximum.
    A row trailing by more than the watermark delay is late by the event
    rule, so this sizes the delay per source.  Percentiles come from
    mergeable sketches, so a busy gateway is not one task."""
    rows = et.with_bounded_watermark(_readings(spark, tables_dir), delay_ms=-1, out="prefix_max_ms")
    trail = F.greatest(F.col("prefix_max_ms") - F.col("event_ms"), F.lit(0))
    hour = floor_to(F.unix_millis("arrival_ts"), 3_600_000)
    q = F.percentile_approx("__trail", [0.5, 0.95], accuracy)
    return (rows.filter(F.col("prefix_max_ms").isNotNull())
            .select("gateway", hour.alias("__h"), trail.alias("__trail"))
            .groupBy("gateway", "__h")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"), F.max("__trail").alias("max_trail_ms"))
            .select("gateway", F.timestamp_millis("__h").alias("hour_start"), "rows",
                    F.col("__q")[0].alias("p50_trail_ms"), F.col("__q")[1].alias("p95_trail_ms"), "max_trail_ms"))


def value_spike_alerts(spark: SparkSession, tables_dir: str, least: int = 10, deviations: int = 3) -> DataFrame:
    """Readings that differ from the mean of their key's preceding 24 hours by
    more than three standard deviations, where these hold ten values or more."""
    rows = (_readings(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("seq", "key", "event_ms", "value").dropDuplicates(["seq"]))
    known = windows.preceding_stats(rows, 86_400_000).filter(F.col("n") >= least)
    # |value - mean| > d * deviation, multiplied by n and squared: whole numbers decide exactly.
    n, total = (F.col(c).cast("decimal(19,0)") for c in ("n", "total"))
    away = (n * F.col("value") - total).cast("decimal(38,0)")
    spread = (n * F.col("squares")).cast("decimal(38,0)") - (total * total).cast("decimal(38,0)")
    spike = (away * away).cast("decimal(38,0)") > (spread * deviations ** 2).cast("decimal(38,0)")
    return (known.filter(spike)
            .select("seq", "key", "event_ms", "value", F.col("n").alias("baseline_count"),
                    (F.col("total") / F.col("n")).alias("baseline_mean")))


VALUE_SPIKE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, key, event_ms, value::HUGEINT AS v FROM readings
           WHERE key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT *, count(*) OVER w AS n, sum(v) OVER w AS s, sum(v * v) OVER w AS q FROM r
      WINDOW w AS (PARTITION BY key ORDER BY event_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING))
SELECT seq, key, event_ms, v::INT AS value, n AS baseline_count, s::DOUBLE / n AS baseline_mean
FROM b WHERE n >= 10 AND (n * v - s) * (n * v - s) > 9 * (n * q - s * s)
"""


def late_rows_by_key_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after their window had closed, per key and event hour:
    shows which sources lag."""
    late = labelled_readings(spark, tables_dir).filter("late_window")
    return (late.groupBy("key", ms_to_ts(floor_to("event_ms", HOUR_MS)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("late_rows")))


LATE_ROWS_BY_KEY_HOUR_SQL = """
WITH w AS (
  SELECT key, event_ms,
         max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS wm
  FROM readings)
SELECT key, to_timestamp(0) + to_microseconds((event_ms - (event_ms % 3600000 + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS late_rows
FROM w WHERE event_ms - (event_ms % 60000 + 60000) % 60000 + 59999 <= wm
GROUP BY ALL
"""


def time_weighted_daily_means(spark: SparkSession, tables_dir: str, longest_ms: int = MS_PER_DAY) -> DataFrame:
    """Per key and UTC day, the mean value weighted by how long each reading held.

    A reading holds until the key's next one, for ``longest_ms`` at most, so a
    burst of readings counts no more than the time it took.  Where a key has several
    readings of one instant, the one with the largest ``seq`` counts.
    """
    held = (_readings(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy("key", "event_ms").agg(F.max_by("value", "seq").cast("long").alias("value")))
    # From the latest back: the smallest instant seen so far is the next one.
    held = running_agg(held, ["key"], -floor_div("event_ms", HOUR_MS), [F.col("event_ms").desc()],
                       F.col("event_ms"), "next_ms", agg="min", include_current=False)
    end = F.least("next_ms", F.col("event_ms") + longest_ms)
    days = (held.withColumn("end_ms", end)
            .withColumn("day_no", F.explode(F.sequence(floor_div("event_ms", MS_PER_DAY),
                                                       floor_div(F.col("end_ms") - 1, MS_PER_DAY)))))
    begins = F.col("day_no") * MS_PER_DAY
    ms = F.least("end_ms", begins + MS_PER_DAY) - F.greatest("event_ms", begins)
    return (days.groupBy("key", "day_no").agg(F.sum(ms).alias("covered_ms"), F.sum(F.col("value") * ms).alias("weighted"))
            .select("key", F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "covered_ms",
                    (F.col("weighted") / F.col("covered_ms")).alias("mean_value")))


TIME_WEIGHTED_DAILY_MEANS_SQL = """
WITH r AS (SELECT key, event_ms AS a, arg_max(value, seq) AS v FROM readings
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
s AS (SELECT *, least(coalesce(lead(a) OVER (PARTITION BY key ORDER BY a), a + 86400000), a + 86400000) AS b,
             (a - (a % 86400000 + 86400000) % 86400000) AS d FROM r),
p AS (SELECT key, v, d, least(b, d + 86400000) - a AS ms FROM s
      UNION ALL SELECT key, v, d + 86400000, b - d - 86400000 FROM s WHERE b > d + 86400000)
SELECT key, DATE '1970-01-01' + (d // 86400000)::INT AS day, sum(ms)::BIGINT AS covered_ms,
       sum(v::HUGEINT * ms)::DOUBLE / sum(ms) AS mean_value
FROM p GROUP BY ALL
"""
