"""Jobs over the taxi ``fares`` stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to, utc_date_of_ms
from eventlens.operators import event_time as et
from eventlens.session import read_table

HOUR_MS = 3_600_000
DELAY_MS = 20_000


def hourly_tip_sums_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and event hour, the tip sum of on-time fares (20 s event
    rule in arrival order), labelled with the hour's last millisecond."""
    fares = read_table(spark, tables_dir, "fares")
    wm = et.with_bounded_watermark(fares, tiebreak="ride_id", delay_ms=DELAY_MS)
    on_time = wm.filter(~et.late_by_event("event_ms", "watermark_ms"))
    return hourly_tip_sums_of(on_time)


def hourly_tip_sums_of(on_time: DataFrame) -> DataFrame:
    start = floor_to(F.col("event_ms"), HOUR_MS)
    return (on_time.groupBy("driver_id", (start + HOUR_MS - 1).alias("window_label_ms"))
            .agg(F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tip_sum")))


def driver_tip_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` drivers with the largest tip totals (copies removed)."""
    fares = read_table(spark, tables_dir, "fares").dropDuplicates(["ride_id"])
    totals = (fares.filter(F.col("tip").isNotNull())
              .groupBy(utc_date_of_ms("event_ms").alias("day"), "driver_id")
              .agg(F.sum(F.col("tip").cast("double")).alias("tip_total")))
    w = Window.partitionBy("day").orderBy(F.col("tip_total").desc(), F.col("driver_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "driver_id", "tip_total"))


DRIVER_TIP_LEADERS_SQL = """
WITH f AS (SELECT DISTINCT ON (ride_id) * FROM fares),
t AS (SELECT (make_timestamp(event_ms * 1000))::DATE AS day, driver_id, sum(tip::DOUBLE) AS tip_total
      FROM f WHERE tip IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY tip_total DESC, driver_id) AS rank FROM t)
SELECT day, rank::INT AS rank, driver_id, tip_total FROM r WHERE rank <= 10
"""

HOURLY_TIP_SUMS_SQL = """
WITH w AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS wm
  FROM fares)
SELECT driver_id, event_ms - (event_ms % 3600000 + 3600000) % 3600000 + 3599999 AS window_label_ms,
       coalesce(sum(tip::DOUBLE), 0.0) AS tip_sum
FROM w WHERE wm IS NULL OR event_ms > wm GROUP BY ALL
"""


def payment_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fare day and payment type, the fares, tipped fares and tip total.

    Copies are removed (one per ride_id), and payment types are brought to
    one spelling: surrounding white space removed and lower-cased, so
    'CARD', 'card' and 'Card ' are one type.  A null type stays null.
    """
    fares = read_table(spark, tables_dir, "fares").dropDuplicates(["ride_id"])
    ptype = F.lower(F.regexp_replace("payment_type", r"^\s+|\s+$", ""))
    return (fares.groupBy(utc_date_of_ms("event_ms").alias("day"), ptype.alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("fares"),
                 F.count_if(F.col("tip") > 0).alias("tipped_fares"),
                 F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tip_total")))


PAYMENT_TYPE_DAILY_SQL = """
WITH f AS (SELECT DISTINCT ON (ride_id) * FROM fares)
SELECT (make_timestamp(event_ms * 1000))::DATE AS day,
       lower(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type,
       count(*) AS fares, count(*) FILTER (WHERE tip > 0) AS tipped_fares,
       coalesce(sum(tip::DOUBLE), 0.0) AS tip_total
FROM f GROUP BY ALL
"""
