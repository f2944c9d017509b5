"""Stream forms replayed with restarts give the batch results."""

import datetime as dt
import random
import gc

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.operators import text
from eventlens.operators.udx import UserAggregate, custom_aggregate, keyed_process
from eventlens.plans import fares, readings, streams, words
from eventlens.streaming import steps
from eventlens.streaming.state import FULL, BatchState
from tests.compare import diff, duck


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_replay_exactly_once(spark, sf001):
    out = streams.readings_replay_exactly_once(spark, sf001, parts=3)
    assert diff(out, duck(sf001), "SELECT * FROM readings") is None


def test_buffered_sink_chunks(spark, sf001):
    out = streams.buffered_sink_delivery(spark, sf001, threshold=50, parts=3)
    assert diff(out.drop("chunk_id"), duck(sf001), "SELECT seq, key, value, event_ms FROM readings") is None
    biggest = out.groupBy("chunk_id").count().agg({"count": "max"}).first()[0]
    assert biggest <= 50


def test_quarantine_holds_exactly_the_late_rows(spark, sf001):
    out = streams.late_row_quarantine(spark, sf001, parts=3)
    sql = ("WITH w AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED "
           "PRECEDING AND 1 PRECEDING) - 20001 AS watermark_ms FROM readings) "
           "SELECT * FROM w WHERE event_ms <= watermark_ms")
    assert diff(out, duck(sf001), sql) is None


def test_minute_window_stats_stream_equals_batch(spark, sf001):
    assert _same(streams.minute_window_stats(spark, sf001, parts=3),
                 readings.minute_window_stats_batch(spark, sf001))


def test_hourly_tip_sums_stream_equals_sql(spark, sf001):
    assert diff(streams.hourly_tip_sums(spark, sf001, parts=3), duck(sf001), fares.HOURLY_TIP_SUMS_SQL) is None


def test_running_totals_stream(spark, sf001):
    assert diff(streams.running_key_totals(spark, sf001, parts=3), duck(sf001),
                readings.RUNNING_KEY_TOTALS_SQL) is None


def test_running_word_count_stream_equals_batch(spark, sf001):
    assert _same(streams.running_word_count(spark, sf001, parts=3),
                 words.running_word_count_batch(spark, sf001))


def test_count_window_average_stream(spark, sf001):
    assert diff(streams.count_window_average(spark, sf001, parts=3), duck(sf001),
                readings.COUNT_WINDOW_AVERAGE_SQL) is None


def test_window_join_stream(spark, sf001):
    sql = ("WITH r AS (SELECT key, epoch_us(arrival_ts) // 5000000 AS w, seq, value FROM readings "
           "WHERE key IS NOT NULL) SELECT a.key, make_timestamp(a.w * 5000000), a.seq, a.value, b.seq, b.value "
           "FROM r a JOIN r b ON a.key = b.key AND a.w = b.w")
    assert diff(streams.keyed_window_join(spark, sf001, parts=3), duck(sf001), sql) is None


def test_custom_aggregate_holds_few_groups(spark):
    def result(acc):
        # Accumulators in this Python process while one group is finished.
        return (sum(type(o) is list and o[:1] == ["acc"] for o in gc.get_objects()) if acc[2] == 7 else 0, acc[1])

    agg = UserAggregate(create=lambda: ["acc", 0, 0], add=lambda a, row: ["acc", a[1] + 1, row["k"]],
                        merge=lambda a, b: ["acc", a[1] + b[1], b[2]], result=result)
    rows = spark.range(60_000, numPartitions=3).select((F.col("id") % 20_000).alias("k"))
    got = custom_aggregate(rows, ["k"], agg, StructType().add("k", "long"), StructType().add("held", "long").add("n", "long"))
    assert got.agg(F.count("*"), F.min("n"), F.max("n")).first() == (20_000, 3, 3)
    assert 0 < got.agg(F.max("held")).first()[0] < 10


def test_claim_payouts_stream_equals_batch(spark, sf001, odd):
    from eventlens.plans import budgets
    for d in (sf001, odd):
        assert _same(streams.claim_payouts_stream(spark, d, parts=3), budgets.claim_payouts(spark, d))


def test_arrival_sequence_resumes_without_gaps(spark, sf001):
    out = streams.arrival_sequence(spark, sf001, parts=3)
    assert diff(out, duck(sf001), streams.ARRIVAL_SEQUENCE_SQL) is None


def _inactivity_expected(rows, timeout=60_000, delay=20_000):
    """Emissions of the keyed process for input arriving in event-time order:
    every gap over the timeout emits, and a key's last event emits once the
    final watermark (max event time minus the delay) passes its timer."""
    by_key = {}
    for key, t in rows:
        by_key.setdefault(key, []).append(t)
    final_wm = max(t for _, t in rows) - delay
    out = []
    for key, ts in by_key.items():
        ts.sort()
        for i, t in enumerate(ts):
            nxt = ts[i + 1] if i + 1 < len(ts) else None
            if nxt is not None and nxt - t > timeout and nxt != t:
                out.append((key, t + timeout, i + 1))
            elif nxt is None and final_wm > t + timeout + 1:
                out.append((key, t + timeout, i + 1))
    return sorted(out)


def test_keyed_process_calls_each_key_with_its_own_state(spark, tmp_path):
    schema = "key string, at timestamp"
    for number, rows in enumerate([[(f"k{k}", at_minute(k % 2)) for k in range(3_000)], [("k1", at_minute(9))], [("z", at_minute(20))]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{number}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
                  .withWatermark("at", "0 seconds"))

        def count(key, new, state, watermark_ms, timed_out):
            n = (state or (0,))[0] + len(new)
            return ([(key, n)], None, None) if timed_out else ([], (n,), int(new["at"].max().timestamp() * 1000) + 60_000)

        out = keyed_process(stream, "key", count, StructType().add("key", "string").add("n", "long"))
        (out.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    got = sorted((r.key, r.n) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == sorted((f"k{k}", 1 + (k == 1)) for k in range(3_000))


def test_streams_on_odd_rows(spark, odd):
    con = duck(odd)
    assert diff(streams.late_row_quarantine(spark, odd), con, readings.LATE_ROW_QUARANTINE_SQL) is None
    assert diff(streams.minute_window_stats(spark, odd), con, readings.MINUTE_WINDOW_STATS_SQL) is None
    assert diff(streams.running_key_totals(spark, odd), con, readings.RUNNING_KEY_TOTALS_SQL) is None
    assert diff(streams.count_window_average(spark, odd), con, readings.COUNT_WINDOW_AVERAGE_SQL) is None
    assert diff(streams.running_word_count(spark, odd), con, words.RUNNING_WORD_COUNT_SQL) is None
    assert diff(streams.hourly_tip_sums(spark, odd), con, fares.HOURLY_TIP_SUMS_SQL) is None
    assert diff(streams.arrival_sequence(spark, odd), con, streams.ARRIVAL_SEQUENCE_SQL) is None


def test_inactivity_counts_stream(spark, sf001, odd):
    for d in (sf001, odd):
        assert diff(streams.inactivity_counts(spark, d, parts=3), duck(d), readings.INACTIVITY_COUNTS_SQL) is None


def test_claim_delivered_again_in_a_later_batch_is_not_paid_again(spark, tmp_path):
    budgets = spark.createDataFrame([(1, 300, 2)], "budget_id long, total_cents long, people int")
    step = steps.claim_payout(spark, str(tmp_path), budgets)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    claims = [(k, 1 if k < 3 else 9, k, at + dt.timedelta(minutes=k)) for k in range(4)]  # budget 9 is unknown
    for number, rows in enumerate([claims[:1], [*claims[:2], claims[3]], claims]):
        step(spark.createDataFrame(rows, "claim_id long, budget_id long, user_id long, claimed_at timestamp"), number)
    got = sorted((r.claim_id, r.claim_rank, r.status) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [(0, 1, "paid"), (1, 2, "paid"), (2, 3, "rejected"), (3, None, "no_budget")]


def test_written_timeouts_follow_late_rows(spark, tmp_path):
    step = steps.SessionCounts(spark, str(tmp_path), gap_ms=60_000, delay_ms=20_000)
    # Key a falls silent after the first batch.  Late rows of b add an emission and
    # correct the later count, and one of a takes its only emission back.
    batches = [[("a", 0), ("a", 10), ("b", 5)], [("b", 200)], [("b", 201), ("b", 70)], [("a", 65), ("a", 120), ("a", 170)],
               [("c", 400)]]
    written = []
    for number, rows in enumerate(batches):
        step(spark.createDataFrame([(k, 1000 * s) for k, s in rows], "key string, event_ms long"), number)
        written.append({(r.key, r.emit_ms // 1000, r["count"]) for r in step.emissions(number).collect()})
    assert written == [set(), {("a", 70, 2), ("b", 65, 1)}, {("a", 70, 2), ("b", 65, 1), ("b", 130, 2)},
                       {("b", 65, 1), ("b", 130, 2)},
                       {("a", 230, 5), ("b", 65, 1), ("b", 130, 2), ("b", 261, 4)}]
    assert {(r.key, r.emit_ms // 1000, r["count"]) for r in step.close().collect()} == written[-1] | {("c", 460, 1)}


def test_sessions_of_many_batches_match_their_rows(spark, tmp_path):
    # Made-up times: most rows follow the ones before, some are late by up to the whole stream.
    rng = random.Random(5)
    step = steps.SessionCounts(spark, str(tmp_path), gap_ms=10, delay_ms=5)
    arrived = []
    for number in range(4):
        rows = [(rng.choice("aabcdefg"[:3 + number]), 100 * number + rng.randrange(100)) for _ in range(12)]
        rows += [(rng.choice("abc"), rng.randrange(100 * number + 1)) for _ in range(3)] + [(None, 100 * number)]
        step(spark.createDataFrame(rows, "key string, event_ms long"), number)
        arrived += rows
        want = _silences(arrived, 10)
        now = max(t for _, t in arrived) - 5
        assert sorted(tuple(r) for r in step.emissions(number).collect()) == [e for e in want if e[1] <= now]
    assert sorted(tuple(r) for r in step.close().collect()) == want


def _silences(rows, gap):
    """(key, emit_ms, count) of every silence over the gap and of each key's end."""
    out = []
    for key in sorted({k for k, _ in rows if k is not None}):
        times = sorted(t for k, t in rows if k == key)
        out += [(key, t + gap, i) for i, t in enumerate(times, 1) if i == len(times) or times[i] - t > gap]
    return out


def test_a_batch_in_order_does_not_rewrite_earlier_sessions(spark, tmp_path):
    step = steps.SessionCounts(spark, str(tmp_path), gap_ms=10, delay_ms=5)
    for number, times in enumerate([range(0, 10_000, 100), [20_000]]):
        step(spark.createDataFrame([("a", t) for t in times], "key string, event_ms long"), number)
    for table in ("sessions", "timed_out"):
        assert spark.read.parquet(f"{tmp_path}/{table}/batch=1").count() <= 4
    assert step.close().count() == 101


def test_keyed_state_writes_only_changed_keys(spark, tmp_path):
    state = BatchState(spark, str(tmp_path), StructType().add("k", "string").add("n", "long"), key="k")
    want = {}
    for number in range(2 * FULL + 3):
        changed = {f"k{number % 7}": [number, -number], f"only{number}": [number]}
        want |= changed
        assert {r.k for r in state.previous(number).collect()} <= set(want)
        state.write(number, spark.createDataFrame([(k, n) for k, ns in changed.items() for n in ns], state.schema))
        if number % FULL:
            assert spark.read.parquet(f"{tmp_path}/batch={number}").count() == 3
    got = {}
    for r in state.latest(number).collect():
        got.setdefault(r.k, []).append(r.n)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    # Versions that no batch can need again are gone.
    assert min(int(f.name.split("=")[1]) for f in tmp_path.iterdir() if f.name.startswith("batch=")) >= FULL


def test_running_totals_prepare_a_batch_once(spark, tmp_path, monkeypatch):
    # Repeated rows, and texts that are null, empty or hold empty words.
    texts = ["a b", None, "", "a  b ", "a b"]
    table = spark.createDataFrame([(k // 2, texts[k % 5], at_minute(k)) for k in range(40)],
                                  "seq long, text string, arrival_ts timestamp").repartition(3)
    def caches():
        return {r.id(): r.numPartitions() - r.numCachedPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    others, cached, write = caches(), [], steps.write_output

    def observed(df, folder, batch_id):
        cached.append([missing for rdd, missing in caches().items() if rdd not in others])
        write(df, folder, batch_id)

    monkeypatch.setattr(steps, "write_output", observed)
    step = steps.running_totals(
        spark, str(tmp_path), lambda b: text.tokenize(b, keep=("seq", "arrival_ts")), "token",
        ["arrival_ts", "seq", "position"], F.lit(1).cast("long"), lambda df: df.select("arrival_ts", "position", "token", "__run"))
    for number in range(2):
        step(table.filter(F.col("seq") % 2 == number), number)
    # All rows of a batch are at hand when its output is made.
    assert len(cached) == 2 and all(missing and not any(missing) for missing in cached)
    seen, want = {}, set()
    for k in sorted(range(40), key=lambda k: (k // 2 % 2, k)):
        for position, word in enumerate((texts[k % 5] or "").rstrip(" ").split(" ") if texts[k % 5] is not None else []):
            seen[word] = seen.get(word, 0) + 1
            want.add((k, position, word, seen[word]))
    got = spark.read.parquet(f"{tmp_path}/out").withColumn("k", F.expr("minute(arrival_ts)"))
    assert {(r.k, r.position, r.token, r["__run"]) for r in got.collect()} == want and got.count() == len(want)


def test_quarantine_labels_a_batch_once(spark, tmp_path, monkeypatch):
    # Rows without a key, text or value, and rows delivered twice.
    rows = [(k // 2, None if k % 6 < 2 else "k", None if k % 4 < 2 else "t", None if k % 10 < 2 else k // 2,
             (k // 2 * 7919) % 90_000, at_minute(k // 2)) for k in range(100)]
    table = spark.createDataFrame(rows, "seq long, key string, text string, value int, event_ms long, arrival_ts timestamp")
    steps_run, write = [], steps.write_output

    def names(plan):
        return [plan.nodeName(), *[n for i in range(plan.children().size()) for n in names(plan.children().apply(i))]]

    def observed(df, folder, batch_id):
        steps_run.append(names(df._jdf.queryExecution().optimizedPlan()))
        write(df, folder, batch_id)

    monkeypatch.setattr(steps, "write_output", observed)
    step = steps.quarantine_split(spark, str(tmp_path), table.columns)
    for number, part in enumerate((F.col("seq") < 20, F.lit(False), F.col("seq") >= 20)):
        step(table.filter(part), number)
    # Both tables of a batch are filtered from rows whose watermarks are known.
    assert len(steps_run) == 6 and not any("Window" in found for found in steps_run)
    late, on_time, newest = [], [], None
    for row in rows:
        watermark = None if newest is None else newest - 20_001
        if watermark is not None and row[4] <= watermark:
            late.append((row[0], row[4], watermark))
        else:
            on_time.append(row[:5])
        newest = row[4] if newest is None else max(newest, row[4])
    got = spark.read.parquet(f"{tmp_path}/quarantine").select("seq", "event_ms", "watermark_ms")
    assert late and sorted(map(tuple, got.collect())) == sorted(late)
    kept = spark.read.parquet(f"{tmp_path}/on_time").select(*table.columns[:5])
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(on_time, key=repr)


def at_minute(k):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=k)


class _Map(dict):
    """A state map in memory that counts its calls."""

    calls = 0

    def _call(name):
        def call(self, *args):
            _Map.calls += 1
            return getattr(dict, name)(self, *args)
        return call

    getValue, updateValue, removeKey = _call("get"), _call("__setitem__"), _call("__delitem__")
    values, iterator = _call("values"), _call("items")


def test_two_different_streams_join_by_window(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    tables = {"orders": ("key string, arrival_ts timestamp, item string",
                         [("a", 1, "pen"), ("a", 7, "ink"), ("b", 2, "cap"), (None, 1, "lost")]),
              "visits": ("key string, arrival_ts timestamp, page int",
                         [("a", 4, 1), ("a", 4, 2), ("a", 5, 3), ("b", 5, 4), (None, 1, 5)])}
    streams_of = []
    for name, (schema, rows) in tables.items():
        rows = [(k, at + dt.timedelta(seconds=s), v) for k, s, v in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        streams_of.append(spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}"))
    joined = steps.window_join(*streams_of, left_cols=["item"], right_cols=["page"])
    (joined.writeStream.format("parquet").option("path", f"{tmp_path}/out")
     .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    got = sorted((r.key, r.left_item, r.right_page) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [("a", "ink", 3), ("a", "pen", 1), ("a", "pen", 2)]
