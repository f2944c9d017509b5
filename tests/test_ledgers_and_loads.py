"""Spike alerts, team groups, the ledger and loads of landed files on small
made-up tables, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from eventlens.operators import documents, windows
from eventlens.operators.laws import BrokenLaw, write_checked
from eventlens.plans import budgets, readings, teams
from eventlens.session import read_table
from tests.compare import diff, duck


def test_value_spikes(spark, sf001, odd):
    for d in (sf001, odd):
        assert diff(readings.value_spike_alerts(spark, d), duck(d), readings.VALUE_SPIKE_ALERTS_SQL) is None


def test_preceding_stats_are_exact_for_extreme_values(spark):
    rnd = random.Random(1)
    rows = [("hot" if k % 3 else f"k{k % 5}", rnd.randrange(-500, 500), rnd.choice([-2**31, 2**31 - 1, 0, 7])) for k in range(400)]
    got = windows.preceding_stats(spark.createDataFrame(rows, "key string, event_ms long, value int"), 100, slice_ms=30)
    want = set()
    for key, at in {(k, t) for k, t, _ in rows}:
        before = [v for k, t, v in rows if k == key and at - 100 <= t < at]
        want.add((key, at, len(before), sum(before), sum(v * v for v in before)))
    assert {(r.key, r.event_ms, r.n, r.total, int(r.squares)) for r in got.collect()} == want


def test_value_spikes_move_the_readings_once(spark, tmp_path):
    # Many readings of one instant, a day apart, delivered twice, and without a key or value.
    rnd, day = random.Random(3), 86_400_000
    rows = [(k, ["a", "b", "A", None][k % 4], rnd.choice([0, 1, day, day + 1]) + rnd.randrange(3) * 7,
             rnd.choice([5, 6] * 20 + [None, 900])) for k in range(400)]
    schema = "seq long, key string, event_ms long, value int"
    for name, some in (("full", rows + rows[:150]), ("empty", [])):
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{name}/readings.parquet")
    found = readings.value_spike_alerts(spark, f"{tmp_path}/full")
    # Copies are dropped, sums made per slice, run on per key and joined to the readings.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 6
    want = {}
    for seq, key, at, value in rows:
        before = [v for _, k, t, v in rows if k == key and v is not None and at - day <= t < at]
        n, total = len(before), sum(before)
        if None not in (key, value) and n >= 10 and (n * value - total) ** 2 > 9 * (n * sum(v * v for v in before) - total ** 2):
            want[seq] = (key, at, value, n, round(total / n, 9))
    got = [(r.seq, (r.key, r.event_ms, r.value, r.baseline_count, round(r.baseline_mean, 9))) for r in found.collect()]
    assert want and dict(got) == want and len(got) == len(want)
    assert readings.value_spike_alerts(spark, f"{tmp_path}/empty").count() == 0


def test_groups_of_a_long_chain_and_a_popular_member(spark):
    chain = [(f"c{k:03}", [f"m{k}", f"m{k + 1}", f"m{k + 1}"]) for k in range(120)]
    popular = [(f"p{k:03}", ["star", f"own{k}"]) for k in range(300)]
    rows = chain + popular + [("lonely", ["x", None]), ("empty", []), ("none", None)]
    random.Random(2).shuffle(rows)
    groups = teams.linked_groups(spark.createDataFrame(rows, "team_id string, members array<string>"))
    got = {tuple(r) for r in groups.collect()}
    # Nothing that grows with the teams passes through Spark's driver.
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
    assert got == ({(i, "c000", 120, 121) for i, _ in chain} | {(i, "p000", 300, 301) for i, _ in popular}
                   | {("lonely", "lonely", 1, 1), ("empty", "empty", 1, 0), ("none", "none", 1, 0)})


def test_ledger_balances_run_in_order(spark, sf001, odd):
    for d in (sf001, odd):
        table, paid = read_table(spark, d, "budgets"), budgets.claim_payouts(spark, d)
        rows = [(r.user_id, r.moved_at, r.kind, r.ref_id, r.amount_cents, r.balance_cents)
                for r in budgets.user_prize_ledger(spark, d).collect()]
        balance = {}
        for user, _, _, _, amount, after in sorted(rows):
            balance[user] = balance.get(user, 0) + amount
            assert balance[user] == after
        won = {r.claim_id: r.amount_cents for r in paid.filter("status = 'paid'").collect()}
        funded = {r.budget_id: -r.total_cents for r in table.filter("people >= 1 and total_cents >= people").collect()}
        assert {r[3]: r[4] for r in rows if r[2] == "won"} == won and {r[3]: r[4] for r in rows if r[2] == "funded"} == funded
        assert len(rows) == len(won) + len(funded)


def test_a_ledger_that_does_not_balance_is_refused(spark, sf001, tmp_path):
    table, paid = read_table(spark, sf001, "budgets"), budgets.claim_payouts(spark, sf001)
    book = budgets.ledger(table, read_table(spark, sf001, "claims"), paid)
    first = book.agg(F.min("ref_id")).first()[0]
    with pytest.raises(BrokenLaw, match="movements add up"):
        write_checked(book.filter(F.col("ref_id") != first), str(tmp_path), [budgets.ledger_balances(table, paid)])
    assert not (tmp_path / "_checked").exists()


# Made-up files: one message and one list are deliberately broken.
FILES = [("a/x.log", "one\ntwo\n"), ("a/.y.jsonl", '{"key": "k"}\n{key: 1}\n'), ("b/c.properties", "a=1\na.b=2\n"),
         ("b/d.LOG", "upper"), ("b/e.txt", ""), ("b/f.dat", "m$_" + "n" * 2000 + "$_")]


def files(spark, chosen):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, *FILES[k][:1], at, len(FILES[k][1]), FILES[k][1].encode()) for k in chosen],
                                 "file_id long, path string, modified_at timestamp, length long, content binary")


def test_unusual_json_is_not_malformed(spark):
    deep, digits = "[" * 1200 + "]" * 1200, "9" * 5000
    lines = [f'{{"key": "k", "map": {deep}}}', f'{{"key": "k", "value": {digits}, "array": [1, 2]}}', '{"key": "k"} x']
    got = documents.parse_json_lines(spark.createDataFrame([(1, k, t) for k, t in enumerate(lines)],
                                                           "file_id long, line_no int, line string")).orderBy("line_no").collect()
    assert [(r.key, r.is_malformed, r.array) for r in got] == [("k", False, None), ("k", False, [1, 2]), (None, True, None)]


def test_a_list_is_as_long_as_its_largest_index():
    text = documents.render_yaml([("a[120000]", "x"), ("a[1][2].b", "- 7")])
    lines = text.splitlines()
    assert lines[:5] == ['"a":', "- {}", "- - {}", "  - {}", '  - "b": "- 7"'] and lines[-2:] == ["- {}", '- "x"']
    assert len(lines) == 120_004
