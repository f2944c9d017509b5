"""Table jobs: conforming schemas, versioned merges, lookups and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import utc_date_of_ts


class SchemaMismatch(ValueError):
    """Raised by strict conforming when shared columns differ in type."""

    def __init__(self, columns):
        self.columns = list(columns)
        super().__init__("type mismatch in columns: " + ", ".join(self.columns))


def conform(df: DataFrame, target: T.StructType, strict: bool = False) -> DataFrame:
    """Fit ``df`` to ``target`` by exact column name.

    Shared columns are converted to the target type (timestamps to their UTC
    date, everything else with ``try_cast``); target-only columns are null and
    source-only columns are dropped.  In strict mode a type difference in a
    shared column raises :class:`SchemaMismatch` naming the columns.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    mismatched = [f.name for f in target.fields if f.name in source and source[f.name] != f.dataType]
    if strict and mismatched:
        raise SchemaMismatch(mismatched)
    cols = []
    for f in target.fields:
        if f.name not in source:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif source[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(source[f.name], (T.TimestampType, T.TimestampNTZType)) and isinstance(f.dataType, T.DateType):
            cols.append(utc_date_of_ts(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def versioned_merge(snapshot: DataFrame, changes: DataFrame):
    """Apply changes under an optimistic version check.

    A change is a candidate when its ``expected_modified_at`` equals its
    team's ``modified_at``; the smallest ``change_seq`` wins.  The winner
    replaces non-null ``name``/``ext_info``, appends ``add_members`` (a null
    list counts as empty) and moves ``modified_at`` to its ``submitted_at``.
    Returns ``(new_snapshot, conflicts)``; conflicts carry a reason:
    ``unknown_team``, ``stale_version`` or ``lost``.  A snapshot that already
    has ``applied_change_seq`` keeps it for teams without a winner.

    The winner per team is a grouped ``min_by`` (partially aggregated), so a
    team with very many competing changes is not one task.
    """
    changes = changes.dropDuplicates(["change_seq"])
    versions = snapshot.select("team_id", F.col("modified_at").alias("__current"))
    tagged = changes.join(versions, "team_id", "left")
    candidates = tagged.filter(F.col("expected_modified_at") == F.col("__current"))
    winners = candidates.groupBy("team_id").agg(
        F.min_by(F.struct("change_seq", "name", "add_members", "ext_info", "submitted_at"),
                 "change_seq").alias("w"))
    merged = snapshot.join(winners, "team_id", "left")
    has = F.col("w").isNotNull()
    members = F.when(has, F.concat(F.coalesce("members", F.array().cast("array<string>")),
                                   F.coalesce("w.add_members", F.array().cast("array<string>")))) \
        .otherwise(F.col("members"))
    earlier = F.col("applied_change_seq") if "applied_change_seq" in snapshot.columns else F.lit(None)
    new_snapshot = merged.select(
        "team_id",
        F.coalesce("w.name", "name").alias("name"),
        members.alias("members"),
        F.when(has, F.col("w.submitted_at")).otherwise(F.col("modified_at")).alias("modified_at"),
        F.coalesce("w.ext_info", "ext_info").alias("ext_info"),
        F.coalesce("w.change_seq", earlier).alias("applied_change_seq"))
    applied = winners.select(F.col("w.change_seq").alias("change_seq"), F.lit(True).alias("__won"))
    reason = (F.when(F.col("__current").isNull(), "unknown_team")
              .when(F.col("expected_modified_at") != F.col("__current"), "stale_version")
              .otherwise("lost"))
    conflicts = (tagged.join(applied, "change_seq", "left").filter(F.col("__won").isNull())
                 .select("change_seq", "team_id", reason.alias("reason")))
    return new_snapshot, conflicts


def route_fanout(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Expand each request into one row per routed check system of its scene.

    Identical route rows count once.  A request goes to a route when
    ``D(request_id ':' check_system) mod 100 < sample_rate``.
    """
    from eventlens.functions.columns import md5_draw
    j = requests.filter(F.col("scene").isNotNull()).join(routes.dropDuplicates(), "scene")
    bucket = F.pmod(md5_draw(F.concat_ws(":", "request_id", "check_system")), F.lit(100))
    return (j.filter(bucket < F.col("sample_rate"))
            .select("request_id", "scene", "check_system", "delay_ms",
                    F.timestamp_micros(F.unix_micros("created_at") + F.col("delay_ms").cast("long") * 1000)
                    .alias("due_at"), "created_at"))


def check_summary(tasks: DataFrame, deadline_ms: int = 3_000) -> DataFrame:
    """One status per request: timeout > error > success, with finished results."""
    overdue = F.col("elapsed_ms").isNull() | (F.col("elapsed_ms") > deadline_ms)
    failed = F.coalesce(F.col("failed"), F.lit(True))
    finished = F.when(~overdue & ~failed, F.col("result"))
    g = tasks.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(failed).alias("failed_tasks"),
        F.count_if(overdue).alias("overdue_tasks"),
        F.sort_array(F.collect_list(finished)).alias("results"))
    status = (F.when(F.col("overdue_tasks") > 0, "timeout")
              .when(F.col("failed_tasks") > 0, "error").otherwise("success"))
    return g.select("request_id", "tasks", "failed_tasks", "overdue_tasks", status.alias("status"), "results")
