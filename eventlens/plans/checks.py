"""Business check jobs: routing requests to check systems, summarising task
outcomes and per-scene health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_date_of_ts
from eventlens.operators.tables import check_summary, route_fanout
from eventlens.session import read_table

DEADLINE_MS = 3_000


def _fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fanout(read_table(spark, tables_dir, "check_requests"),
                        read_table(spark, tables_dir, "check_routes"))


def check_route_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request and check system it is routed to."""
    return _fanout(spark, tables_dir).select("request_id", "scene", "check_system", "delay_ms", "due_at")


CHECK_ROUTE_FANOUT_SQL = """
WITH r AS (SELECT DISTINCT * FROM check_routes)
SELECT q.request_id, q.scene, r.check_system, r.delay_ms,
       q.created_at + to_microseconds(r.delay_ms::BIGINT * 1000) AS due_at
FROM check_requests q JOIN r ON q.scene = r.scene
WHERE ('0x' || substr(md5(q.request_id || ':' || r.check_system), 1, 8))::BIGINT % 100 < r.sample_rate
"""


def check_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request id in check_tasks: counts, status and finished results."""
    return check_summary(read_table(spark, tables_dir, "check_tasks"), DEADLINE_MS)


CHECK_OUTCOME_SUMMARY_SQL = """
SELECT request_id, count(*) AS tasks,
       count(*) FILTER (WHERE failed IS NULL OR failed) AS failed_tasks,
       count(*) FILTER (WHERE elapsed_ms IS NULL OR elapsed_ms > 3000) AS overdue_tasks,
       CASE WHEN count(*) FILTER (WHERE elapsed_ms IS NULL OR elapsed_ms > 3000) > 0 THEN 'timeout'
            WHEN count(*) FILTER (WHERE failed IS NULL OR failed) > 0 THEN 'error' ELSE 'success' END AS status,
       coalesce(list_sort(list(result) FILTER (WHERE NOT (elapsed_ms IS NULL OR elapsed_ms > 3000)
                                           AND NOT coalesce(failed, true) AND result IS NOT NULL)), []) AS results
FROM check_tasks GROUP BY request_id
"""


def scene_check_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scene, check system and day: routed pairs, with a task, failed, overdue."""
    pairs = _fanout(spark, tables_dir)
    tasks = read_table(spark, tables_dir, "check_tasks")
    overdue = F.col("elapsed_ms").isNull() | (F.col("elapsed_ms") > DEADLINE_MS)
    failed = F.coalesce(F.col("failed"), F.lit(True))
    per_pair = tasks.groupBy("request_id", "check_system").agg(
        F.lit(True).alias("has_task"), F.bool_or(failed).alias("any_failed"),
        F.bool_or(overdue).alias("any_overdue"))
    j = pairs.join(per_pair, ["request_id", "check_system"], "left")
    return (j.groupBy("scene", "check_system", utc_date_of_ts("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("routed"),
                 F.count_if(F.coalesce("has_task", F.lit(False))).alias("with_task"),
                 F.count_if(F.coalesce("any_failed", F.lit(False))).alias("failed"),
                 F.count_if(F.coalesce("any_overdue", F.lit(False))).alias("overdue")))


SCENE_CHECK_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM check_routes),
p AS (SELECT q.request_id, q.scene, r.check_system, q.created_at::DATE AS day
      FROM check_requests q JOIN r ON q.scene = r.scene
      WHERE ('0x' || substr(md5(q.request_id || ':' || r.check_system), 1, 8))::BIGINT % 100 < r.sample_rate),
t AS (SELECT request_id, check_system, bool_or(failed IS NULL OR failed) AS f,
             bool_or(elapsed_ms IS NULL OR elapsed_ms > 3000) AS o FROM check_tasks GROUP BY ALL)
SELECT scene, p.check_system, day, count(*) AS routed, count(t.request_id) AS with_task,
       count(*) FILTER (WHERE t.f) AS failed, count(*) FILTER (WHERE t.o) AS overdue
FROM p LEFT JOIN t ON p.request_id = t.request_id AND p.check_system = t.check_system
GROUP BY ALL
"""


def approx_distinct_users_per_scene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scene and day, an estimate of the distinct users from a sketch that
    is exact for small groups and within 5% for large ones."""
    req = read_table(spark, tables_dir, "check_requests")
    return (req.groupBy("scene", utc_date_of_ts("created_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("distinct_users")))


def check_system_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check system and day of the request: tasks, the share that failed, and the
    exact median and 95th percentile of the time that finished tasks took.  Tasks
    of unknown requests have no day.

    The percentiles come from a count per distinct time, so a busy system is
    never gathered as single tasks.
    """
    day = read_table(spark, tables_dir, "check_requests").select("request_id", utc_date_of_ts("created_at").alias("day"))
    tasks = (read_table(spark, tables_dir, "check_tasks").join(day, "request_id", "left")
             .groupBy("check_system", "day", "elapsed_ms")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("failed", F.lit(True))).alias("failed")))
    group = Window.partitionBy("check_system", "day")
    finished = F.when(F.col("elapsed_ms").isNotNull(), F.col("n"))
    ranked = (tasks.withColumn("all", F.sum(finished).over(group))
              .withColumn("upto", F.sum(finished).over(group.orderBy("elapsed_ms"))))

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("elapsed_ms")))

    return ranked.groupBy("check_system", "day").agg(
        F.sum("n").alias("tasks"), (F.sum("failed") / F.sum("n")).alias("failure_share"),
        percentile(50).alias("p50_elapsed_ms"), percentile(95).alias("p95_elapsed_ms"))


CHECK_SYSTEM_LATENCY_SQL = """
WITH t AS (SELECT t.check_system, q.created_at::DATE AS day, t.elapsed_ms, coalesce(t.failed, true) AS failed
           FROM check_tasks t LEFT JOIN check_requests q USING (request_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY check_system, day ORDER BY elapsed_ms NULLS LAST) AS k,
             count(elapsed_ms) OVER (PARTITION BY check_system, day) AS n FROM t)
SELECT check_system, day, count(*) AS tasks, count(*) FILTER (WHERE failed) / count(*) AS failure_share,
       min(elapsed_ms) FILTER (WHERE k * 100 >= n * 50) AS p50_elapsed_ms,
       min(elapsed_ms) FILTER (WHERE k * 100 >= n * 95) AS p95_elapsed_ms
FROM r GROUP BY ALL
"""
