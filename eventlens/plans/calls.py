"""Service and controller call log jobs: JSON export, rendered log lines,
slow-call report and constant names for classes and methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import upper_snake
from eventlens.session import read_table, run_folder


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_logs")


def json_record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call as one standard JSON object (nulls written as null), written
    as JSON-lines files and read back."""
    calls = _calls(spark, tables_dir)
    out = run_folder(spark, "json_record_export")
    records = calls.select(F.to_json(F.struct(*calls.columns), {"ignoreNullFields": "false"}).alias("value"))
    records.write.option("lineSep", "\n").text(out)
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select(F.get_json_object("value", "$.call_id").cast("long").alias("call_id"),
                       F.col("value").alias("json"))


def _dash(c: str):
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("-")).otherwise(F.col(c))


def render_call_lines(calls: DataFrame) -> DataFrame:
    """'[C.M][elapsed: Ems,args:(a,b,),result:R]' for every finished call."""
    args = F.coalesce(F.array_join(F.transform(F.filter("args", lambda a: a.isNotNull()),
                                               lambda a: F.concat(a, F.lit(","))), ""), F.lit(""))
    line = F.concat(F.lit("["), _dash("class_name"), F.lit("."), _dash("method_name"),
                    F.lit("][elapsed: "), (F.col("end_ms") - F.col("start_ms")).cast("string"),
                    F.lit("ms,args:("), args, F.lit("),result:"),
                    F.coalesce(F.col("result"), F.lit("null")), F.lit("]"))
    return calls.filter(F.col("end_ms").isNotNull()).select("call_id", "log_type", line.alias("line"))


def call_log_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered log line per finished call, written one text output per log type."""
    rendered = render_call_lines(_calls(spark, tables_dir))
    out = run_folder(spark, "call_log_render")
    rendered.select("log_type", "line").hint("rebalance", "log_type").write.partitionBy("log_type").option("lineSep", "\n").text(out)
    return rendered


CALL_LOG_RENDER_SQL = """
SELECT call_id, log_type,
       '[' || CASE WHEN class_name IS NULL OR class_name = '' THEN '-' ELSE class_name END || '.' ||
       CASE WHEN method_name IS NULL OR method_name = '' THEN '-' ELSE method_name END ||
       '][elapsed: ' || (end_ms - start_ms)::VARCHAR || 'ms,args:(' ||
       coalesce(array_to_string(list_transform(list_filter(args, lambda a: a IS NOT NULL), lambda a: a || ','), ''), '') ||
       '),result:' || coalesce(result, 'null') || ']' AS line
FROM call_logs WHERE end_ms IS NOT NULL
"""


def slow_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and method: calls, exceptions, lower-median and max elapsed.

    ``percentile_disc`` aggregates a value histogram that merges across
    partitions, so a very busy method is not collected into one task."""
    calls = _calls(spark, tables_dir).filter(F.col("end_ms").isNotNull())
    elapsed = (F.col("end_ms") - F.col("start_ms")).alias("elapsed")
    rows = calls.select(_dash("class_name").alias("class_name"), _dash("method_name").alias("method_name"),
                        "exceptional", elapsed)
    return (rows.groupBy("class_name", "method_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if("exceptional").alias("exceptional_calls"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed)").cast("long")
                 .alias("median_elapsed_ms"),
                 F.max("elapsed").alias("max_elapsed_ms")))


SLOW_CALL_REPORT_SQL = """
WITH c AS (
  SELECT CASE WHEN class_name IS NULL OR class_name = '' THEN '-' ELSE class_name END AS class_name,
         CASE WHEN method_name IS NULL OR method_name = '' THEN '-' ELSE method_name END AS method_name,
         exceptional, end_ms - start_ms AS elapsed
  FROM call_logs WHERE end_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY class_name, method_name ORDER BY elapsed) AS rn,
             count(*) OVER (PARTITION BY class_name, method_name) AS n FROM c)
SELECT class_name, method_name, count(*) AS calls, count(*) FILTER (WHERE exceptional) AS exceptional_calls,
       min(elapsed) FILTER (WHERE rn * 2 >= n) AS median_elapsed_ms, max(elapsed) AS max_elapsed_ms
FROM r GROUP BY ALL
"""


def identifier_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct simple class names and method names as UPPER_SNAKE constants."""
    calls = _calls(spark, tables_dir)
    names = (calls.select(F.substring_index("class_name", ".", -1).alias("name"))
             .union(calls.select(F.col("method_name").alias("name")))
             .filter(F.col("name").isNotNull() & (F.col("name") != ""))
             .distinct())
    return names.select("name", upper_snake("name").alias("constant_name"))


IDENTIFIER_NORMALIZE_SQL = """
WITH n AS (
  SELECT regexp_extract(class_name, '[^.]*$') AS name FROM call_logs
  UNION SELECT method_name FROM call_logs)
SELECT name, upper(left(name, 1) || regexp_replace(substr(name, 2), '([A-Z])', '_\\1', 'g')) AS constant_name
FROM n WHERE name IS NOT NULL AND name <> ''
"""
