"""Team snapshot jobs: versioned merge, conflicts, sizes, schema conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import floor_div
from eventlens.operators.components import connected_components
from eventlens.operators.ordered import running_aggs
from eventlens.operators.tables import conform, versioned_merge
from eventlens.session import read_table, run_folder, stored

CHANGE_TARGET_SCHEMA = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("change_seq", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("members", T.ArrayType(T.StringType())),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("submitted_at", T.DateType()),
    T.StructField("ext_info", T.StringType()),
    T.StructField("owner", T.StringType()),
])


SNAPSHOT_BUCKETS = 64


def _bucket(col: str = "team_id"):
    return F.pmod(F.xxhash64(col), F.lit(SNAPSHOT_BUCKETS)).cast("int")


def create_snapshot_table(teams: DataFrame, path: str) -> None:
    """Lay the snapshot out in hash buckets of team_id, so a merge can
    rewrite just the buckets it changes."""
    (teams.withColumn("applied_change_seq", F.lit(None).cast("long"))
     .withColumn("bucket", _bucket()).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(path))


def upsert_changes(spark: SparkSession, snapshot_path: str, changes: DataFrame, staging: str,
                   conflicts_path: str) -> DataFrame:
    """Merge ``changes`` into the bucketed snapshot table at ``snapshot_path``
    in place; write the conflicts to ``conflicts_path`` and return them.

    The new versions of the buckets holding a winning change are written to
    ``staging`` first (a table cannot be overwritten while it is read), then
    copied over the snapshot with dynamic partition overwrite, which replaces
    only those buckets.

    A set of changes is judged once per team.  When a team's present version
    comes from this very set, the rest of the team's changes were turned down
    then and are left out now, even one that expects the present version.  So
    re-running with the same changes rewrites nothing.  Send later changes in
    a set of their own.
    """
    snapshot = spark.read.parquet(snapshot_path).drop("bucket")
    judged = (changes.select("team_id", F.col("change_seq").alias("applied_change_seq"))
              .join(snapshot, ["team_id", "applied_change_seq"], "left_semi"))
    fresh = changes.join(judged, "team_id", "left_anti")
    merged, conflicts = versioned_merge(snapshot, fresh)
    # Everything read from the snapshot is written out before any bucket is
    # replaced.
    conflicts.write.mode("overwrite").parquet(conflicts_path)
    winners = fresh.join(spark.read.schema(conflicts.schema).parquet(conflicts_path), "change_seq", "left_anti")
    touched = winners.select(_bucket().alias("bucket")).distinct()
    rewritten = merged.withColumn("bucket", _bucket()).join(touched, "bucket", "left_semi")
    rewritten.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    # Read with the known schema: when nothing changed, staging is empty and
    # the dynamic overwrite replaces no bucket.
    (spark.read.schema(rewritten.schema).parquet(staging)
     .select(*rewritten.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(snapshot_path))
    return spark.read.parquet(conflicts_path)


def merge_team_changes(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Create the snapshot table from ``teams``, upsert the change table into
    it and write the conflicts.  Returns the snapshot and the conflicts as
    read back."""
    out = out or run_folder(spark, "team_merge")
    teams = read_table(spark, tables_dir, "teams")
    changes = read_table(spark, tables_dir, "team_changes")
    create_snapshot_table(teams, f"{out}/snapshot")
    conflicts = upsert_changes(spark, f"{out}/snapshot", changes, f"{out}/staging", f"{out}/conflicts")
    return spark.read.parquet(f"{out}/snapshot").select(*SNAPSHOT_COLUMNS), conflicts


SNAPSHOT_COLUMNS = ["team_id", "name", "members", "modified_at", "ext_info", "applied_change_seq"]


def team_versioned_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team snapshot after applying the winning change of each team."""
    return merge_team_changes(spark, tables_dir)[0]


TEAM_VERSIONED_MERGE_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM team_changes),
w AS (SELECT DISTINCT ON (t.team_id) t.team_id, c.change_seq, c.name, c.add_members, c.ext_info, c.submitted_at
      FROM teams t JOIN c ON c.team_id = t.team_id AND c.expected_modified_at = t.modified_at
      ORDER BY t.team_id, c.change_seq)
SELECT t.team_id, coalesce(w.name, t.name) AS name,
       CASE WHEN w.team_id IS NULL THEN t.members
            ELSE list_concat(coalesce(t.members, []::VARCHAR[]), coalesce(w.add_members, []::VARCHAR[])) END AS members,
       CASE WHEN w.team_id IS NULL THEN t.modified_at ELSE w.submitted_at END AS modified_at,
       coalesce(w.ext_info, t.ext_info) AS ext_info, w.change_seq AS applied_change_seq
FROM teams t LEFT JOIN w USING (team_id)
"""


def team_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests that were not applied, with the reason."""
    teams = read_table(spark, tables_dir, "teams")
    changes = read_table(spark, tables_dir, "team_changes")
    return versioned_merge(teams, changes)[1]


TEAM_MERGE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM team_changes),
t AS (SELECT c.*, teams.modified_at AS cur FROM c LEFT JOIN teams USING (team_id)),
w AS (SELECT team_id, min(change_seq) AS ws FROM t WHERE expected_modified_at = cur GROUP BY 1)
SELECT change_seq, team_id,
       CASE WHEN cur IS NULL THEN 'unknown_team' WHEN expected_modified_at <> cur THEN 'stale_version' ELSE 'lost' END AS reason
FROM t WHERE change_seq NOT IN (SELECT ws FROM w)
"""


def merged_team_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged team: member entries, distinct members, whether it changed."""
    teams = read_table(spark, tables_dir, "teams")
    changes = read_table(spark, tables_dir, "team_changes")
    snap = versioned_merge(teams, changes)[0]
    return snap.select(
        "team_id",
        F.when(F.col("members").isNull(), 0).otherwise(F.size("members")).cast("int").alias("member_count"),
        F.when(F.col("members").isNull(), 0)
        .otherwise(F.size(F.array_distinct(F.filter("members", lambda m: m.isNotNull())))).cast("int")
        .alias("distinct_members"),
        F.col("applied_change_seq").isNotNull().alias("changed"))


MERGED_TEAM_SIZES_SQL = """
SELECT team_id, coalesce(len(members), 0)::INT AS member_count,
       coalesce(len(list_distinct(list_filter(members, lambda m: m IS NOT NULL))), 0)::INT AS distinct_members,
       applied_change_seq IS NOT NULL AS changed
FROM (""" + TEAM_VERSIONED_MERGE_SQL + ")"


def conform_schema(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The change table fitted to the target change schema by column name."""
    return conform(read_table(spark, tables_dir, "team_changes"), CHANGE_TARGET_SCHEMA, strict=strict)


CONFORM_SCHEMA_SQL = """
SELECT team_id, change_seq::VARCHAR AS change_seq, name, NULL::VARCHAR[] AS members,
       NULL::TIMESTAMPTZ AS modified_at, submitted_at::DATE AS submitted_at, ext_info, NULL::VARCHAR AS owner
FROM team_changes
"""


def linked_groups(teams: DataFrame) -> DataFrame:
    """(team_id, group_id, team_count, member_count): teams connected through
    shared members, directly or over other teams.

    Each member links their teams to the first of them only, so a member of very
    many teams adds one link per team, not one per pair.  All joins shuffle, as every side grows with the teams.
    """
    seats = stored(teams.select("team_id", F.explode("members").alias("member")).dropna().distinct(), "team-members")
    first = seats.groupBy("member").agg(F.min("team_id").alias("first"))
    links = seats.join(first.hint("merge"), "member").filter("team_id != first").select("team_id", "first").distinct()
    found = connected_components(links, "team_id", "first")
    grouped = (teams.select("team_id").join(found.hint("merge"), F.col("team_id") == F.col("node"), "left")
               .select("team_id", F.coalesce("component", "team_id").alias("group_id")))
    grouped = stored(grouped, "team-groups")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("team_count"))
    # All seats of a member lie in one group.
    members = (first.join(grouped.hint("merge"), F.col("first") == F.col("team_id")).groupBy("group_id")
               .agg(F.count(F.lit(1)).alias("member_count")))
    return (grouped.join(sizes.hint("merge"), "group_id").join(members.hint("merge"), "group_id", "left")
            .select("team_id", "group_id", "team_count", F.coalesce("member_count", F.lit(0)).alias("member_count")))


def linked_team_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of teams that play together."""
    return linked_groups(read_table(spark, tables_dir, "teams"))


SEQ_SLICE = 100_000
_FIRST = -(1 << 63)


def version_history(teams: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each team when all of its changes are applied in order.

    Version 0 is the present row of ``teams``.  A change keeps the name and
    ``ext_info`` that it leaves null, and adds members.  Changes of unknown teams give
    nothing.  A team with very many changes is taken slice by slice.
    """
    known = changes.dropDuplicates(["change_seq"]).join(teams, "team_id", "left_semi")
    versions = teams.select(
        "team_id", F.lit(None).cast("long").alias("change_seq"), "name", "ext_info", "members",
        F.col("modified_at").alias("valid_from")).unionByName(known.select(
            "team_id", "change_seq", "name", "ext_info", F.col("add_members").alias("members"),
            F.col("submitted_at").alias("valid_from"))).withColumn("__at", F.coalesce("change_seq", F.lit(_FIRST)))
    # A member counts from the first version that names it.
    joined = (versions.select("team_id", "__at", F.explode("members").alias("member")).filter("member is not null")
              .groupBy("team_id", "member").agg(F.min("__at").alias("__at"))
              .groupBy("team_id", "__at").agg(F.count(F.lit(1)).alias("__new")))

    def latest(column: str):
        return F.when(F.col(column).isNotNull(), F.struct("__at", column))

    slices = F.coalesce(floor_div("change_seq", SEQ_SLICE), F.lit(_FIRST))
    numbered = running_aggs(
        versions.drop("members").join(joined, ["team_id", "__at"], "left"), ["team_id"], slices, ["__at"],
        [("__count", F.lit(1).cast("long"), "sum"), ("member_count", F.col("__new"), "sum"),
         ("__name", latest("name"), "max"), ("__info", latest("ext_info"), "max")])
    numbered = stored(numbered.select(
        "team_id", (F.col("__count") - 1).alias("version"), "change_seq", F.col("__name")["name"].alias("name"),
        F.col("__info")["ext_info"].alias("ext_info"), "member_count", "valid_from"), "team-versions")
    following = numbered.select("team_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["team_id", "version"], "left")


def team_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all teams, with outdated changes retried and not rejected, written as a table."""
    return stored(version_history(read_table(spark, tables_dir, "teams"), read_table(spark, tables_dir, "team_changes")),
                  "team_version_history")


TEAM_VERSION_HISTORY_SQL = """
WITH v AS (SELECT team_id, NULL::BIGINT AS change_seq, name, ext_info, members, modified_at AS since FROM teams
           UNION ALL
           SELECT team_id, change_seq, name, ext_info, add_members, submitted_at
           FROM (SELECT DISTINCT ON (change_seq) * FROM team_changes) c SEMI JOIN teams USING (team_id)),
m AS (SELECT team_id, coalesce(change_seq, -1000000000000) AS s, unnest(members) AS member FROM v),
f AS (SELECT team_id, s, count(*) AS n
      FROM (SELECT team_id, member, min(s) AS s FROM m WHERE member IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT v.team_id, row_number() OVER w - 1 AS version, change_seq, last_value(name IGNORE NULLS) OVER w AS name,
       last_value(ext_info IGNORE NULLS) OVER w AS ext_info, coalesce(sum(n) OVER w, 0)::BIGINT AS member_count,
       since AS valid_from, lead(since) OVER w AS valid_to
FROM v LEFT JOIN f ON f.team_id = v.team_id AND f.s = coalesce(change_seq, -1000000000000)
WINDOW w AS (PARTITION BY v.team_id ORDER BY change_seq NULLS FIRST)
"""
