"""Jobs without a SQL statement, compared with plain-Python versions."""

import pytest

from eventlens.plans import budgets, requests
from tests import bruteforce as bf


def _norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_payout_laws(spark, sf001):
    rec = {r.budget_id: r for r in budgets.budget_payout_reconciliation(spark, sf001).collect()}
    for r in rec.values():
        if r.complete:
            assert r.paid_cents + r.remaining_cents == r.paid_cents and r.remaining_cents == 0
        assert r.paid_claims <= r.claims


def test_request_status_daily_matches_python(spark, sf001):
    got = sorted(tuple(r) for r in requests.request_status_daily(spark, sf001).collect())
    assert got == sorted(bf.request_status_daily(sf001))


def test_team_upsert_in_place_is_idempotent(spark, sf001, tmp_path):
    from eventlens.plans import teams
    from eventlens.session import read_table
    from tests.compare import diff, duck
    snap = str(tmp_path / "snapshot")
    teams.create_snapshot_table(read_table(spark, sf001, "teams"), snap)
    changes = read_table(spark, sf001, "team_changes")
    teams.upsert_changes(spark, snap, changes, str(tmp_path / "staging1"), str(tmp_path / "conflicts1"))
    first = sorted(spark.read.parquet(snap).select(*teams.SNAPSHOT_COLUMNS).collect(), key=repr)
    assert diff(spark.read.parquet(snap).select(*teams.SNAPSHOT_COLUMNS), duck(sf001),
                teams.TEAM_VERSIONED_MERGE_SQL) is None
    again = teams.upsert_changes(spark, snap, changes, str(tmp_path / "staging2"), str(tmp_path / "conflicts2"))
    assert again.filter("reason = 'lost'").count() == 0
    assert sorted(spark.read.parquet(snap).select(*teams.SNAPSHOT_COLUMNS).collect(), key=repr) == first


def test_chained_team_changes_apply_once(spark, tmp_path):
    import datetime as dt
    from eventlens.plans import teams
    day = [dt.datetime(2026, 3, k, tzinfo=dt.timezone.utc) for k in range(1, 6)]
    snap = str(tmp_path / "snapshot")
    teams.create_snapshot_table(spark.createDataFrame(
        [(t, t, ["m"], day[0], None) for t in ("x", "y")],
        "team_id string, name string, members array<string>, modified_at timestamp, ext_info string"), snap)

    def merge(run, *rows):
        changes = spark.createDataFrame(
            [(seq, team, name, None, None, expected, at) for seq, team, name, expected, at in rows],
            "change_seq long, team_id string, name string, add_members array<string>, ext_info string, "
            "expected_modified_at timestamp, submitted_at timestamp")
        teams.upsert_changes(spark, snap, changes, str(tmp_path / f"staging{run}"), str(tmp_path / f"conflicts{run}"))
        return sorted((r.team_id, r.name, r.applied_change_seq) for r in spark.read.parquet(snap).collect())

    # The second change expects the version that the first one creates.
    chained = [(1, "x", "first", day[0], day[1]), (2, "x", "second", day[1], day[2])]
    assert merge(1, *chained) == [("x", "first", 1), ("y", "y", None)]
    assert merge(2, *chained) == [("x", "first", 1), ("y", "y", None)]
    assert merge(3, (3, "y", "third", day[0], day[3])) == [("x", "first", 1), ("y", "third", 3)]
    assert merge(4, (2, "x", "second", day[1], day[2])) == [("x", "second", 2), ("y", "third", 3)]
