"""Property tests: laws that must hold for any input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.columns import wildcard_match
from eventlens.operators import allocation, documents
from eventlens.operators.ordered import running_agg

FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def walked_match(text: str, pattern: str) -> bool:
    """The wildcard rules as a walk: the places in the pattern that can be
    reached after each character of the text."""
    items = [(p[0], len(p) == 2) for p in re.findall(r"(?s).\*|.", pattern)]

    def skipping(places):
        """Repeated items may stand for nothing."""
        for at in sorted(places):
            while at < len(items) and items[at][1]:
                at += 1
                places.add(at)
        return places

    places = skipping({0})
    for c in text:
        places = skipping({at + (not items[at][1]) for at in places if at < len(items) and items[at][0] in (".", c)})
    return len(items) in places


@FAST
@given(st.lists(st.tuples(st.text("ab.\n", max_size=6), st.text("ab.*", max_size=5)), min_size=1, max_size=20))
def test_wildcard_matches_walk(spark, cases):
    df = spark.createDataFrame(cases, "t string, p string")
    for t, p in cases:
        got = df.filter((F.col("t") == t) & (F.col("p") == p)).select(wildcard_match("t", p)).first()[0]
        assert got == walked_match(t, p), (t, p)


@FAST
@given(st.lists(st.tuples(st.integers(1, 10_000), st.integers(1, 40)), min_size=1, max_size=15))
def test_double_mean_split_sums_to_total(spark, budgets):
    rows = [(i, max(t, p), p) for i, (t, p) in enumerate(budgets)]
    df = spark.createDataFrame(rows, "budget_id long, total_cents long, people int")
    got = {}
    for r in allocation.split_double_mean(df).collect():
        assert r.amount_cents >= 1
        got.setdefault(r.budget_id, []).append(r.amount_cents)
    for bid, total, people in rows:
        assert len(got[bid]) == people and sum(got[bid]) == total


@FAST
@given(st.lists(st.tuples(st.integers(1, 10_000), st.integers(1, 40)), min_size=1, max_size=15))
def test_proportional_split_sums_to_total(spark, budgets):
    rows = [(i, max(t, p), p) for i, (t, p) in enumerate(budgets)]
    df = spark.createDataFrame(rows, "budget_id long, total_cents long, people int")
    sums = {r[0]: r[1] for r in allocation.split_proportional(df).groupBy("budget_id").agg(F.sum("share_cents")).collect()}
    for bid, total, _ in rows:
        assert abs(sums[bid] - total) < 1e-6 * total + 1e-6


KEY = st.text("abc.", min_size=1, max_size=4).filter(lambda k: not k.startswith(".") and not k.endswith(".") and ".." not in k)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(KEY, st.text(max_size=8).map(str.strip), max_size=8))
def test_properties_yaml_round_trip(pairs):
    text = documents.render_yaml(list(pairs.items()))
    keys = list(pairs)
    conflict = any(b.startswith(a + ".") for a in keys for b in keys if a != b)
    if conflict:
        assert text is None
    else:
        flat = {p: v for _, _, p, v, _ in documents.flatten_yaml_text(0, text)}
        assert flat == pairs


@FAST
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "hot"]), st.integers(0, 5000), st.integers(-9, 9)),
                min_size=1, max_size=60), st.sampled_from([1, 7, 60, 100_000]))
def test_running_sums_do_not_depend_on_slicing(spark, rows, slice_s):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(i, k, v, base + dt.timedelta(seconds=s)) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, value int, arrival_ts timestamp")
    sl = F.floor(F.unix_seconds("arrival_ts") / slice_s)
    got = {r.seq: r.total for r in running_agg(df, ["key"], sl, ["arrival_ts", "seq"], F.col("value").cast("long"), "total").collect()}
    for i, k, v, t in data:
        want = sum(v2 for j, k2, v2, t2 in data if k2 == k and (t2, j) <= (t, i))
        assert got[i] == want


URI_ALPHABET = st.sampled_from(["%", "2", "e", "E", "f", "F", "8", "9", "c", "3", "a", "z", "+", "/", ".", "é", "�",
                                "%C3%A9", "%EF%BF%BD", "%ff", "%e2%82", "%2e", "?", "&"])


@FAST
@given(st.lists(st.lists(URI_ALPHABET, max_size=8).map("".join), min_size=1, max_size=30))
def test_uri_decoding_matches_strict_python(spark, uris):
    from eventlens.plans.requests import decode_uri
    from tests.bruteforce import decode_uri as py_decode
    df = spark.createDataFrame([(u,) for u in uris], "uri string")
    got = [r[0] for r in df.select(decode_uri(F.col("uri"))).collect()]
    assert got == [py_decode(u) for u in uris]
