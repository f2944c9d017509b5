"""Approximate statistics stay within their stated error bounds."""

from pyspark.sql import functions as F

from eventlens.functions.columns import utc_date_of_ts
from eventlens.plans import checks, readings, words
from eventlens.session import read_table


def test_distinct_words_within_five_percent(spark, sf001):
    est = {r.hour_start: r.distinct_words for r in words.approx_distinct_words_per_hour(spark, sf001).collect()}
    toks = words._hour_tokens(spark, sf001)
    exact = {r[0]: r[1] for r in toks.groupBy("__hour").agg(F.count_distinct("token")).collect()}
    assert len(est) == len(exact)
    for r in words.approx_distinct_words_per_hour(spark, sf001).select(
            (F.unix_millis("hour_start")).alias("h"), "distinct_words").collect():
        assert abs(r.distinct_words - exact[r.h]) <= 0.05 * exact[r.h]


def test_distinct_users_within_five_percent(spark, sf001):
    req = read_table(spark, sf001, "check_requests")
    exact = {(r[0], r[1]): r[2] for r in req.groupBy("scene", utc_date_of_ts("created_at"))
             .agg(F.count_distinct("user_id")).collect()}
    got = checks.approx_distinct_users_per_scene(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.distinct_users - exact[(r.scene, r.day)]) <= 0.05 * exact[(r.scene, r.day)]


def test_quantile_rank_error(spark, sf001):
    rows = read_table(spark, sf001, "readings").filter("key IS NOT NULL AND value IS NOT NULL")
    groups = {}
    for r in rows.select("key", utc_date_of_ts(F.timestamp_millis("event_ms")).alias("d"), "value").collect():
        groups.setdefault((r.key, r.d), []).append(r.value)
    got = readings.approx_value_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.key, r.day)]
        n = len(vals)
        assert r.values_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            at_or_below = sum(x <= v for x in vals)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1


def test_gateway_lag_within_rank_error(spark, sf001):
    import pyarrow.parquet as pq
    rows = sorted(pq.read_table(f"{sf001}/readings.parquet").to_pylist(), key=lambda r: (r["arrival_ts"], r["seq"]))
    groups, best = {}, None
    for r in rows:
        if best is not None:
            hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0)
            groups.setdefault((r["gateway"], hour), []).append(max(best - r["event_ms"], 0))
        best = r["event_ms"] if best is None else max(best, r["event_ms"])
    got = readings.gateway_watermark_lag(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.gateway, r.hour_start.astimezone(rows[0]["arrival_ts"].tzinfo))]
        n = len(vals)
        assert r.rows == n and r.max_trail_ms == max(vals)
        for q, v in ((0.5, r.p50_trail_ms), (0.95, r.p95_trail_ms)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n + 1 and sum(x <= v for x in vals) >= q * n - 0.01 * n - 1
