"""Directory traffic, prize exposure and release, and ordered work on very uneven
tables that the tests make up."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from eventlens.operators import allocation
from eventlens.plans import budgets, requests
from eventlens.session import read_table
from tests.compare import diff, duck


@pytest.mark.parametrize("job,sql", [(budgets.daily_prize_exposure, budgets.DAILY_PRIZE_EXPOSURE_SQL),
                                     (budgets.prize_release_screen, budgets.PRIZE_RELEASE_SCREEN_SQL)])
def test_prize_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        con = duck(d)
        con.register("payouts", budgets.claim_payouts(spark, d).toArrow())
        assert diff(job(spark, d), con, sql) is None


def test_last_exposure_is_what_budgets_still_hold(spark, sf001):
    last = budgets.daily_prize_exposure(spark, sf001).orderBy(F.desc("day")).first()
    held = budgets.budget_payout_reconciliation(spark, sf001).join(
        read_table(spark, sf001, "budgets").filter(allocation.valid_budget()), "budget_id", "left_semi")
    assert last.closing_cents == held.agg(F.sum("remaining_cents")).first()[0]


def test_later_checks_do_not_change_a_release(spark):
    t = [dt.datetime(2026, 3, 1, hour) for hour in range(6)]
    paid = spark.createDataFrame([(1, 7, t[1], 5), (2, 7, t[3], 5), (3, 7, t[4], 5), (4, 8, t[4], 5)],
                                 "claim_id long, user_id long, claimed_at timestamp, amount_cents long")
    checks = spark.createDataFrame([("a", 7, t[1]), ("b", 7, t[2]), ("c", 7, t[4]), ("d", 7, t[4]), ("e", 7, t[5])],
                                   "request_id string, user_id long, created_at timestamp")
    tasks = spark.createDataFrame([("a", 5, False, " Pass "), ("b", 5, False, "fail"), ("c", 5, False, "pass")],
                                  "request_id string, elapsed_ms long, failed boolean, result string")
    got = {r.claim_id: (r.request_id, r.check_status, r.release) for r in budgets.released_prizes(paid, checks, tasks).collect()}
    assert got == {1: ("a", "success", True), 2: ("b", "success", False), 3: ("d", None, False), 4: (None, None, False)}


def test_directory_traffic(spark, sf001, odd):
    for d in (sf001, odd):
        served = read_table(spark, d, "requests").dropDuplicates(["request_id"])
        want = {}
        for r in requests.screen(served).filter("status = 200").collect():
            places = [k + 1 for k, c in enumerate(r.decoded) if c == "/"]
            for k in places:
                n, own, clients = want.setdefault(r.decoded[:k], [0, 0, set()])
                want[r.decoded[:k]] = [n + 1, own + (k == places[-1]), clients | {r.client}]
        got = {r.directory: (r.requests, r.own_requests, r.clients) for r in requests.directory_traffic(spark, d).collect()}
        assert got == {k: (n, own, len(clients)) for k, (n, own, clients) in want.items()}


def test_a_budget_with_very_many_recipients_is_split(spark):
    people, total = 300_000, 10**9
    table = spark.createDataFrame([(1, total, people)], "budget_id long, total_cents long, people int")
    began = time.monotonic()
    got = allocation.split_double_mean(table).agg(F.count("*"), F.sum("amount_cents"), F.min("amount_cents")).first()
    assert got[0] == people and got[1] == total and got[2] >= 1
    assert time.monotonic() - began < 120
