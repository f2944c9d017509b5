"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from eventlens.functions.columns import snake_to_camel, upper_snake, wildcard_match
from eventlens.operators import keyed, text, windows
from eventlens.operators.tables import SchemaMismatch, conform
from eventlens.plans.requests import screen

BASE = 1767225600000  # 2026-01-01 00:00:00 UTC
T0 = dt.datetime(2026, 1, 1, 1, 0, 0, tzinfo=dt.timezone.utc)

READINGS = [  # seq, key, text, value, second
    (1, "north", "wind rain", 10, 5), (2, "north", "wind", 20, 30), (3, "south", "sun", 7, 45),
    (4, "north", "rain rain", 30, 70), (5, "south", "sun wind", 9, 40), (6, "south", "snow", 12, 100),
    (7, "north", "wind", -5, 55), (8, "south", "sun", 14, 85), (9, "north", "hail", 3, 79),
]
SCHEMA = "seq long, key string, text string, value int, event_ms long, arrival_ts timestamp"


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(s, k, t, v, BASE + 1000 * sec, T0 + dt.timedelta(seconds=s)) for s, k, t, v, sec in READINGS]
    return spark.createDataFrame(rows, SCHEMA)


def stats(df):
    return {(r.key, (r.window_start.timestamp() * 1000 - BASE) // 1000): (r.max_value, r.min_value, r.mean_value)
            for r in df.collect()}


def test_window_stats_nothing_dropped(readings):
    assert stats(windows.window_stats(readings)) == {
        ("north", 0): (20, -5, 8), ("south", 0): (9, 7, 8), ("north", 60): (30, 3, 16), ("south", 60): (14, 12, 13)}


def test_word_counts(readings):
    totals = {r.word: r.total for r in text.word_totals(readings).collect()}
    assert totals == {"wind": 4, "rain": 3, "sun": 3, "snow": 1, "hail": 1}


@pytest.mark.parametrize("value,tokens", [
    ("a b", ["a", "b"]), ("a  b ", ["a", "", "b"]), ("", [""]), ("   ", [""]),
    (" a", ["", "a"]), ("a\tb", ["a\tb"]), ("Ünï 🙂", ["Ünï", "🙂"])])
def test_tokenize_edges(spark, value, tokens):
    df = spark.createDataFrame([(1, value)], "seq long, text string")
    got = [r.token for r in text.tokenize(df).orderBy("position").collect()]
    assert got == tokens


def test_count_window_pairs(spark):
    rows = [(i + 1, "k", None, v, 0, T0 + dt.timedelta(seconds=i)) for i, v in enumerate([8, 1, 6, 7, 2])]
    rows += [(10, "n", None, -5, 0, T0), (11, "n", None, -2, 0, T0 + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.key, r.window_no, r.avg_value) for r in keyed.count_window_average(df).collect())
    assert got == [("k", 1, 4), ("k", 2, 6), ("n", 1, -3)]


def _inactivity_input(spark, extra=()):
    pts = [("north", 5), ("south", 10), ("north", 65), ("south", 71), ("east", 3), ("north", 65), *extra]
    rows = [(i, k, None, 1, BASE + 1000 * s, T0) for i, (k, s) in enumerate(pts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_inactivity_boundary(spark):
    got = sorted((r.key, (r.emit_ms - BASE) // 1000, r["count"])
                 for r in keyed.inactivity_counts(_inactivity_input(spark)).collect())
    assert got == [("east", 63, 1), ("north", 125, 3), ("south", 70, 1), ("south", 131, 2)]
    got = sorted((r.key, (r.emit_ms - BASE) // 1000, r["count"])
                 for r in keyed.inactivity_counts(_inactivity_input(spark, [("north", 200)])).collect())
    assert ("north", 260, 4) in got and ("north", 125, 3) in got


def test_sessions_continue_at_exact_gap(spark):
    got = sorted(tuple(r) for r in keyed.activity_sessions(_inactivity_input(spark, [("north", 200)])).collect())
    assert ("north", BASE + 5000, BASE + 125000, 3) in got and ("north", BASE + 200000, BASE + 260000, 1) in got


@pytest.mark.parametrize("value,pattern,expected", [
    ("bbcb", "b*cb", True), ("wxyz", "w.*z", True), ("wxy", "w.", False), ("mnn", "mn*o", False),
    ("", "a*", True), ("", ".", False), ("a\nb", "a.b", True), ("*x", "*x", True), ("a+b", "a+b", True),
    (None, ".*", False), ("kayo", "ka.*o", True), ("Kayo", "ka.*o", False)])
def test_wildcard(spark, value, pattern, expected):
    df = spark.createDataFrame([(value,)], "t string")
    assert df.select(wildcard_match("t", pattern)).first()[0] is expected


def test_identifier_conventions(spark):
    df = spark.createDataFrame([("helloWorldProperty",), ("userID",), ("InvoiceService",)], "n string")
    assert [r[0] for r in df.select(upper_snake("n")).collect()] == ["HELLO_WORLD_PROPERTY", "USER_I_D", "INVOICE_SERVICE"]
    df = spark.createDataFrame([("customer_id",), ("a__b",), ("plain",)], "n string")
    assert [r[0] for r in df.select(snake_to_camel("n")).collect()] == ["customerId", "aB", "plain"]


def test_request_screen_examples(spark):
    # Made-up requests, including undecodable and path-escaping ones.
    rows = [(1, "GET", "/src/a.txt"), (2, "GET", "/src/%2e%2e/x"), (3, "GET", "/src/%zz"), (4, "POST", "/src/a"),
            (5, "GET", "/src/%ff"), (6, "GET", "/src/a+b"), (7, "get", "/src/a"), (8, "GET", None),
            (9, "GET", "/src/a."), (10, "GET", "/other"), (11, "GET", "/src/%E2%82%AC")]
    df = spark.createDataFrame(rows, "request_id long, method string, uri string")
    got = {r.request_id: (r.status, r.decoded) for r in screen(df, "/src").collect()}
    assert got[1] == (200, "/src/a.txt") and got[2][0] == 403 and got[3] == (400, None)
    assert got[4] == (405, None) and got[5] == (400, None) and got[6] == (200, "/src/a b")
    assert got[7][0] == 405 and got[8][0] == 400 and got[9][0] == 403 and got[10][0] == 403
    assert got[11] == (200, "/src/€")


def test_conform_modes(spark):
    df = spark.createDataFrame([(1, "x", dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc))],
                               "change_seq long, name string, submitted_at timestamp")
    target = T.StructType([T.StructField("change_seq", T.StringType()), T.StructField("submitted_at", T.DateType()),
                           T.StructField("owner", T.StringType())])
    row = conform(df, target).first()
    assert row == ("1", dt.date(2026, 3, 1), None)
    with pytest.raises(SchemaMismatch) as e:
        conform(df, target, strict=True)
    assert e.value.columns == ["change_seq", "submitted_at"]


def test_scale_conf_sizes_partitions():
    from eventlens.session import scale_conf
    conf = scale_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert int(scale_conf(10, 8)["spark.sql.shuffle.partitions"]) == 16
