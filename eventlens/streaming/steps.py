"""Micro-batch steps for ``writeStream.foreachBatch``.

Each factory returns a function ``step(batch_df, batch_id)`` that works on
any stream with the right columns, live or replayed.  Cross-batch state
lives in per-batch tables under ``folder`` (see
:class:`eventlens.streaming.state.BatchState`), and output is written per
batch id, so a micro-batch replayed after a failure rewrites exactly the
same rows.  Rows must reach the stream in arrival order across micro-batches
(within a batch, order is restored from the order columns).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import event_time as et
from eventlens.operators import keyed
from eventlens.operators.ordered import running_agg, running_aggs
from eventlens.streaming import incremental as inc
from eventlens.streaming.state import BatchState, ChangeLog, standing, write_output

MAX_SCHEMA = T.StructType([T.StructField("max_event_ms", T.LongType())])


def _scalar(state: BatchState, batch_id: int):
    row = state.previous(batch_id).first()
    return None if row is None else row[0]


def chunked_delivery(out: str, columns: list, threshold: int = 1_000):
    """Write every micro-batch as files of at most ``threshold`` rows under
    ``out/batch=<id>``; each file is one chunk and nothing is held back."""
    def step(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*columns).write.mode("overwrite")
         .option("maxRecordsPerFile", threshold).parquet(f"{out}/batch={batch_id}"))
    return step


def quarantine_split(spark: SparkSession, folder: str, columns: list, delay_ms: int = 20_000,
                     tiebreak: str = "seq"):
    """Route rows late by the event rule (bounded watermark carried across
    batches) to ``folder/quarantine`` with their watermark, the rest to
    ``folder/on_time``."""
    state = BatchState(spark, f"{folder}/state", MAX_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        carried = _scalar(state, batch_id)
        # Reads the batch once and so fills the cache, before the watermarks read it in several steps at a time.
        newest = inc.merge_max(carried, batch)
        # Both tables take their rows from one labelling, kept on disk as the batch is in memory.
        labelled = inc.carried_watermark(batch, carried, delay_ms, tiebreak).persist(StorageLevel.DISK_ONLY)
        late = et.late_by_event("event_ms", "watermark_ms")
        write_output(labelled.filter(late), f"{folder}/quarantine", batch_id)
        write_output(labelled.filter(~late).select(*columns), f"{folder}/on_time", batch_id)
        state.write(batch_id, spark.createDataFrame([(newest,)], MAX_SCHEMA))
        labelled.unpersist()
        batch.unpersist()
    return step


class WindowedAggregate:
    """Tumbling-window aggregate with a bounded watermark carried across
    micro-batches.

    Per batch: label rows with their watermark, drop late rows (``rule``
    'event' or 'window'), pre-aggregate per key and window, merge with the
    open windows of earlier batches, write the windows the watermark has
    closed to ``folder/out`` and keep the rest as state.  :meth:`close`
    emits the windows still open when the input has ended.
    """

    def __init__(self, spark: SparkSession, folder: str, *, key: str, size_ms: int, rule: str,
                 tiebreak: str, partial_aggs: list, merge_aggs: list, state_schema: T.StructType,
                 delay_ms: int = 20_000, pre_filter: Column | None = None):
        self.spark, self.folder = spark, folder
        self.key, self.size_ms, self.rule, self.tiebreak = key, size_ms, rule, tiebreak
        self.partial_aggs, self.merge_aggs, self.delay_ms = partial_aggs, merge_aggs, delay_ms
        self.pre_filter = pre_filter
        self.windows = BatchState(spark, f"{folder}/windows", state_schema)
        self.maxes = BatchState(spark, f"{folder}/max", MAX_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        carried = _scalar(self.maxes, batch_id)
        labelled = inc.carried_watermark(batch, carried, self.delay_ms, self.tiebreak)
        if self.rule == "event":
            late = et.late_by_event("event_ms", "watermark_ms")
        else:
            late = et.late_by_window("event_ms", "watermark_ms", self.size_ms)
        kept = labelled.filter(~late)
        if self.pre_filter is not None:
            kept = kept.filter(self.pre_filter)
        partial = (kept.groupBy(self.key, inc.window_start("event_ms", self.size_ms).alias("ws"))
                   .agg(*self.partial_aggs))
        merged = (self.windows.previous(batch_id).unionByName(partial)
                  .groupBy(self.key, "ws").agg(*self.merge_aggs)).persist()
        new_max = inc.merge_max(carried, batch)
        final_wm = None if new_max is None else new_max - self.delay_ms - 1
        closed = inc.windows_closed_by("ws", self.size_ms, final_wm)
        write_output(merged.filter(closed), f"{self.folder}/out", batch_id)
        self.windows.write(batch_id, merged.filter(~closed))
        self.maxes.write(batch_id, self.spark.createDataFrame([(new_max,)], MAX_SCHEMA))
        merged.unpersist()
        batch.unpersist()

    def close(self) -> None:
        """End of input: every window still open is final."""
        last = self.maxes.latest_batch_id()
        if last is not None:
            write_output(self.windows.latest(last), f"{self.folder}/out", "end")


TOTAL_STATE = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType())])


def running_totals(spark: SparkSession, folder: str, prepare, key: str, order_cols: list,
                   value: Column, project):
    """Running sums per key that continue across micro-batches: the two-level
    running sum inside the batch plus the key's total from earlier batches
    (state: one row per key, of which a batch writes those it changes)."""
    state = BatchState(spark, f"{folder}/totals", TOTAL_STATE, key="k")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        prev = state.previous(batch_id)
        # The totals read the rows once and so fill the cache.  The running sum reads them in two
        # steps at the same time, which would each prepare all rows if none were cached yet.
        totals = rows.groupBy(key).agg(F.sum(value).alias("total")).withColumnRenamed(key, "k")
        before = prev.select("k", F.col("total").alias("before"))
        state.write(batch_id, totals.join(before, "k", "left")
                    .select("k", (F.coalesce("total", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("total")))
        within = running_agg(rows, [key], keyed.arrival_slice(), order_cols, value, "__run")
        joined = within.join(prev.withColumnRenamed("k", key), key, "left")
        out = joined.withColumn("__run", F.col("__run") + F.coalesce("total", F.lit(0)))
        write_output(project(out), f"{folder}/out", batch_id)
        rows.unpersist()
    return step


PAIR_STATE = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("pending_seq", T.LongType()), T.StructField("pending_value", T.IntegerType()),
])


def pair_average(spark: SparkSession, folder: str):
    """Mean of every two consecutive non-null values per key across batches.

    State per key is its row count and, while a pair is half full, the
    pending row; a completed pair frees the pending row."""
    state = BatchState(spark, f"{folder}/pairs", PAIR_STATE, key="key")
    def div(a, b):
        return F.call_function("div", a, F.lit(b))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        prev = state.previous(batch_id).persist()
        ranked = running_agg(rows, ["key"], keyed.arrival_slice(), ["arrival_ts", "seq"],
                             F.lit(1).cast("long"), "__r")
        ranked = (ranked.join(prev.select("key", "n"), "key", "left")
                  .select("key", "seq", "value", (F.coalesce("n", F.lit(0)) + F.col("__r")).alias("g")))
        pending = prev.filter(F.col("pending_seq").isNotNull()).join(rows.select("key").distinct(), "key", "left_semi").select(
            "key", F.col("pending_seq").alias("seq"), F.col("pending_value").alias("value"), F.col("n").alias("g"))
        allrows = ranked.unionByName(pending).withColumn("pair", div(F.col("g") + 1, 2)).persist()
        pairs = allrows.groupBy("key", "pair").agg(
            F.count(F.lit(1)).alias("c"), F.max_by("seq", "g").alias("last_seq"),
            F.sum(F.col("value").cast("long")).alias("s"))
        write_output(pairs.filter(F.col("c") == 2).select(
            "key", F.col("pair").alias("window_no"), "last_seq", div(F.col("s"), 2).alias("avg_value")),
            f"{folder}/out", batch_id)
        per_key = allrows.groupBy("key").agg(F.max("g").alias("n"),
                                             F.max_by(F.struct("seq", "value"), "g").alias("lastrow"))
        updated = per_key.select(
            "key", "n",
            F.when(F.col("n") % 2 == 1, F.col("lastrow.seq")).alias("pending_seq"),
            F.when(F.col("n") % 2 == 1, F.col("lastrow.value")).alias("pending_value"))
        state.write(batch_id, updated)
        allrows.unpersist()
        prev.unpersist()
    return step


PAYOUT_STATE = T.StructType([
    T.StructField("budget_id", T.LongType()), T.StructField("ranked", T.LongType()),
    T.StructField("rest", T.LongType()),
    T.StructField("last_at", T.TimestampType()), T.StructField("last_id", T.LongType()),
])


def claim_payout(spark: SparkSession, folder: str, budgets: DataFrame):
    """Pay claims arriving in claimed_at order from each budget's balance.

    State per budget is the number of claims ranked so far, the last of them
    and the balance left.  A claim at or before the last ranked one is a copy
    delivered again and is dropped; each micro-batch ranks its claims after those, pays the ones up to
    the recipient count and updates the state.  ``budgets`` is a static
    table (stream-static join)."""
    from eventlens.operators import allocation
    state = BatchState(spark, f"{folder}/budgets", PAYOUT_STATE, key="budget_id")
    budgets = budgets.select("budget_id", "people", "total_cents")

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = state.previous(batch_id).persist()
        last = prev.select("budget_id", F.struct("last_at", "last_id").alias("__last"))
        claims = (batch.dropDuplicates(["claim_id"]).join(budgets, "budget_id", "left").join(last, "budget_id", "left")
                  .filter(F.col("__last").isNull() | (F.struct("claimed_at", "claim_id") > F.col("__last")))
                  .drop("__last").persist())
        known = claims.filter(F.col("people").isNotNull())
        ranked = running_agg(known, ["budget_id"], keyed.arrival_slice("claimed_at", 86_400_000),
                             ["claimed_at", "claim_id"], F.lit(1).cast("long"), "__r")
        ranked = (ranked.join(prev, "budget_id", "left")
                  .withColumn("claim_rank", (F.coalesce("ranked", F.lit(0)) + F.col("__r")).cast("int")))
        done = F.coalesce("ranked", F.lit(0))
        progress = (ranked.groupBy("budget_id", "people", "ranked", "rest")
                    .agg(F.max("claim_rank").alias("__top"))
                    .select("budget_id", done.alias("paid_before"), F.col("rest").alias("rest_before"),
                            F.greatest(F.least("__top", "people") - done, F.lit(0)).alias("paid")))
        amounts = allocation.payout_amounts_from(budgets, progress).persist()
        valid = (F.col("people") >= 1) & (F.col("total_cents") >= F.col("people"))
        status = (F.when(~valid, "invalid_budget").when(F.col("claim_rank") > F.col("people"), "rejected")
                  .otherwise("paid"))
        paid = (ranked.withColumn("status", status).join(amounts, ["budget_id", "claim_rank"], "left")
                .select("claim_id", "budget_id", "claim_rank", "status",
                        F.when(F.col("status") == "paid", F.col("amount_cents")).alias("amount_cents")))
        unknown = claims.filter(F.col("people").isNull()).select(
            "claim_id", "budget_id", F.lit(None).cast("int").alias("claim_rank"),
            F.lit("no_budget").alias("status"), F.lit(None).cast("long").alias("amount_cents"))
        write_output(paid.unionByName(unknown), f"{folder}/out", batch_id)
        spent = amounts.groupBy("budget_id").agg(F.sum("amount_cents").alias("__spent"))
        counts = ranked.groupBy("budget_id").agg(F.max("claim_rank").cast("long").alias("__ranked"),
                                                   F.max(F.struct("claimed_at", "claim_id")).alias("__last"))
        touched = (counts.join(spent, "budget_id", "left").join(prev, "budget_id", "left")
                   .join(budgets, "budget_id")
                   .select("budget_id", F.col("__ranked").alias("ranked"),
                           (F.coalesce("rest", "total_cents") - F.coalesce("__spent", F.lit(0))).alias("rest"),
                           F.col("__last.claimed_at").alias("last_at"), F.col("__last.claim_id").alias("last_id")))
        # Claims on unknown budgets are remembered too, so that their copies are known.
        answered = (claims.filter(F.col("people").isNull()).groupBy("budget_id")
                    .agg(F.max(F.struct("claimed_at", "claim_id")).alias("__last"))
                    .select("budget_id", F.lit(0).cast("long").alias("ranked"), F.lit(None).cast("long").alias("rest"),
                            F.col("__last.claimed_at").alias("last_at"), F.col("__last.claim_id").alias("last_id")))
        state.write(batch_id, touched.unionByName(answered))
        amounts.unpersist()
        prev.unpersist()
        claims.unpersist()
    return step


OFFSET_SCHEMA = T.StructType([T.StructField("next_offset", T.LongType())])


def sequence_numbers(spark: SparkSession, folder: str, order_cols=("arrival_ts", "seq")):
    """Number rows 0, 1, 2, ... in arrival order, continuing from the saved
    offset; inside a batch the numbers come from a two-level running count."""
    state = BatchState(spark, f"{folder}/offset", OFFSET_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        start = _scalar(state, batch_id) or 0
        numbered = running_agg(batch, [], keyed.arrival_slice(order_cols[0], 1_000), list(order_cols),
                               F.lit(1).cast("long"), "__n")
        write_output(numbered.select((F.col("__n") - 1 + F.lit(start)).alias("position"), *order_cols),
                     f"{folder}/out", batch_id)
        state.write(batch_id, spark.createDataFrame([(start + batch.count(),)], OFFSET_SCHEMA))
        batch.unpersist()
    return step


def window_join(left: DataFrame, right: DataFrame, key: str = "key", time_col: str = "arrival_ts",
                size: str = "5 seconds", lateness: str | None = "10 seconds", left_cols=("seq", "value"),
                right_cols=("seq", "value")) -> DataFrame:
    """Stream-stream join of two streams, or of one with itself, on key and
    tumbling window.

    Both sides carry a watermark on ``time_col``, so Spark drops a window's
    join state once the watermark has passed it.  With ``lateness`` None the
    streams bring their own."""
    def side(stream: DataFrame, prefix: str, cols) -> DataFrame:
        known = stream.filter(F.col(key).isNotNull())
        return ((known.withWatermark(time_col, lateness) if lateness else known)
                .select(F.col(key).alias(f"{prefix}key"),
                        F.window(time_col, size).alias(f"{prefix}window"),
                        F.col(time_col).alias(f"{prefix}{time_col}"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in cols]))
    joined = side(left, "left_", left_cols).join(
        side(right, "right_", right_cols),
        (F.col("left_key") == F.col("right_key")) & (F.col("left_window") == F.col("right_window")))
    return joined.select(F.col("left_key").alias(key), F.col("left_window.start").alias("window_start"),
                         *[f"left_{c}" for c in left_cols], *[f"right_{c}" for c in right_cols])


LAST_STATE = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()), T.StructField("count", T.LongType()),
])
SESSION_CHANGES = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("end", T.LongType()), T.StructField("next", T.LongType()),
    T.StructField("count", T.LongType()), T.StructField("change", T.IntegerType()),
])
EMISSIONS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("emit_ms", T.LongType()), T.StructField("count", T.LongType()),
])
NEVER = 2**63 - 1


def merge_sessions(rows: DataFrame, known: DataFrame, ends: DataFrame, gap_ms: int,
                   slice_ms: int = keyed.EVENT_SLICE_MS) -> DataFrame:
    """Merge rows ``(key, event_ms)`` into their keys' sessions.

    ``known`` has ``(key, first, last, count)`` of the keys seen before, and ``ends``
    the session ends ``(key, end, next, count)`` before whose ``next`` session a row
    of the key falls.  Returns those ends anew, with the ones that the rows add.

    One two-level running aggregate, so a hot key is spread over its time
    slices.  It tells for every row the time before it, the rows up to there, and
    until when the key was silent as far as known (``quiet``).
    """
    from eventlens.functions.columns import floor_div
    none, no_rows = F.lit(None).cast("long"), F.lit(0).cast("long")

    def instants(df: DataFrame, at: str, quiet: Column, count: Column, n: Column = no_rows) -> DataFrame:
        return df.select("key", F.col(at).alias("t"), quiet.alias("quiet"), count.alias("count"), n.alias("n"))

    line = (instants(rows, "event_ms", none, none, F.lit(1).cast("long"))
            .unionByName(instants(known, "first", F.col("first"), none))
            .unionByName(instants(known, "last", F.lit(NEVER), F.col("count")))
            .unionByName(instants(ends, "end", F.col("next"), F.col("count")))
            .unionByName(instants(ends, "next", F.col("next"), none)))
    before = running_aggs(line, ["key"], floor_div(F.col("t"), slice_ms), [F.col("t")],
                          [("__end", F.col("t"), "max"), ("__quiet", F.col("quiet"), "max"),
                           ("__counted", F.col("count"), "max"), ("__added", F.col("n"), "sum")], include_current=False)
    silent = F.col("__quiet").isNull() | (F.col("t") <= F.col("__quiet"))
    return (before.filter((F.col("t") - F.col("__end") > gap_ms) & silent)
            .select("key", F.col("__end").alias("end"), F.col("t").alias("next"),
                    (F.coalesce("__counted", F.lit(0)) + F.col("__added")).alias("count")))


def session_emissions(sessions: DataFrame, gap_ms: int, after: int | None, until: int | None) -> DataFrame:
    """``(key, emit_ms, count, change)``: each session's end plus the gap, with the
    key's row count up to that end, for times over ``after`` and up to ``until``."""
    due = F.col("end") <= F.lit(None if until is None else until - gap_ms)
    if after is not None:
        due &= F.col("end") > F.lit(after - gap_ms)
    return sessions.filter(due).select("key", (F.col("end") + gap_ms).alias("emit_ms"), "count", "change")


class SessionCounts:
    """Inactivity counts over a stream in any arrival order.

    State per key is its first and last event and its row count.  Its sessions
    are a table of changes: a new micro-batch adds the session ends that it
    finds (``end``, the ``next`` session's start, null while there is none, and the rows
    up to the end).  Only where rows arrive before a key's last event are earlier
    ends read, taken back and added again, so late rows extend, join or add
    sessions exactly, and the work of a batch follows its rows, not the history.

    The emissions are a table of changes too.  Each batch writes those whose time the
    watermark (largest event time minus ``delay_ms``) has passed since, also of keys without
    new rows, and corrects or takes back those that late rows change.
    :meth:`emissions` reads the table, and :meth:`close` adds what the end of
    the input lets time out.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = 60_000, delay_ms: int = 20_000):
        self.spark, self.folder, self.gap_ms, self.delay_ms = spark, folder, gap_ms, delay_ms
        self.keys = BatchState(spark, f"{folder}/keys", LAST_STATE, key="key")
        self.sessions = ChangeLog(spark, f"{folder}/sessions", SESSION_CHANGES)
        self.timed_out = ChangeLog(spark, f"{folder}/timed_out", T.StructType([*EMISSIONS, SESSION_CHANGES["change"]]))
        self.maxes = BatchState(spark, f"{folder}/max", MAX_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("key", "event_ms").persist()
        carried = _scalar(self.maxes, batch_id)
        new_max = inc.merge_max(carried, batch)
        rows = batch.filter(F.col("key").isNotNull())
        seen = (rows.groupBy("key").agg(F.min("event_ms").alias("low"), F.max("event_ms").alias("high"),
                                        F.count(F.lit(1)).alias("n"))
                .join(self.keys.previous(batch_id), "key", "left").persist())
        known = seen.filter(F.col("last").isNotNull())
        ends = self._ends_after(known.filter(F.col("low") < F.col("last")), batch_id).persist()
        merged = merge_sessions(rows, known, ends, self.gap_ms)
        total = F.col("n") + F.coalesce("count", F.lit(0))
        self.keys.write(batch_id, seen.select("key", F.least("first", "low").alias("first"),
                                              F.greatest("last", "high").alias("last"), total.alias("count")))
        # The last session of a key has no next one yet.
        none = F.lit(None).cast("long").alias("next")
        latest = seen.select("key", F.greatest("last", "high").alias("end"), none, total.alias("count"))
        replaced = ends.unionByName(known.select("key", F.col("last").alias("end"), none, "count"))
        self.sessions.write(batch_id, merged.unionByName(latest).withColumn("change", F.lit(1))
                            .unionByName(replaced.withColumn("change", F.lit(-1))))
        self.maxes.write(batch_id, self.spark.createDataFrame([(new_max,)], MAX_SCHEMA))
        self._emit(batch_id, None if carried is None else carried - self.delay_ms,
                   None if new_max is None else new_max - self.delay_ms)
        for frame in (batch, seen, ends):
            frame.unpersist()

    def _ends_after(self, late: DataFrame, batch_id: int) -> DataFrame:
        """The session ends of keys with late rows whose next session starts after the first of these."""
        first = late.agg(F.min("low")).first()[0]
        changes = self.sessions.changes(0, batch_id).filter(F.col("next") > F.lit(first))
        return standing(changes.join(late.select("key", "low"), "key").filter(F.col("next") > F.col("low")).drop("low"))

    def _emit(self, batch_id: int, before: int | None, now: int | None) -> None:
        """Write what became due since ``before``, and what the batch changes of all that is due by ``now``."""
        earlier = session_emissions(self.sessions.changes(0, batch_id), self.gap_ms, before, now)
        own = session_emissions(self.sessions.changes(batch_id, batch_id + 1), self.gap_ms, None, now)
        self.timed_out.write(batch_id, earlier.unionByName(own))

    def emissions(self, last_batch_id: int) -> DataFrame:
        """(key, emit_ms, count): the written emissions as of a batch."""
        return standing(self.timed_out.changes(0, last_batch_id + 1))

    def close(self) -> DataFrame:
        """End of input: every key falls silent.  Returns the finished table."""
        last = self.maxes.latest_batch_id()
        if last is None:
            return self.spark.createDataFrame([], EMISSIONS)
        newest = _scalar(self.maxes, last + 1)
        if newest is not None:
            last += 1
            self.timed_out.write(last, session_emissions(self.sessions.changes(0, last), self.gap_ms,
                                                         newest - self.delay_ms, NEVER))
        return self.emissions(last)
