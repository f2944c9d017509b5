"""Written layouts: day folders that can be rewritten alone, key clustering
and per-type text outputs."""

import glob
import os

from pyspark.sql import functions as F

from eventlens.plans import calls, readings
from tests.fixtures_data import READINGS_DDL, reading_rows


def test_rewriting_a_day_leaves_other_days(spark, tmp_path):
    day1 = 1_772_323_200_000          # 2026-03-01 00:00 UTC
    day2 = day1 + 86_400_000
    rows = reading_rows([(1, "a", day1 + 5), (2, "b", day1 + 10), (3, "a", day2 + 5)])
    out = str(tmp_path / "export")
    readings.export_by_day(spark.createDataFrame(rows, READINGS_DDL), out)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/month=202603/*")) == ["day=20260301", "day=20260302"]
    replacement = reading_rows([(9, "z", day1 + 99)])
    readings.export_by_day(spark.createDataFrame(replacement, READINGS_DDL), out)
    back = {(r.day, r.seq) for r in spark.read.parquet(out).collect()}
    assert back == {(20260301, 9), (20260302, 3)}


def test_each_key_lands_in_one_bucket(spark, sf001):
    readings.readings_by_key(spark, sf001)
    from eventlens.session import shared_root
    latest = max(glob.glob(f"{shared_root(spark)}/eventlens/readings_by_key/*"), key=os.path.getmtime)
    layout = spark.read.parquet(latest)
    spread = layout.groupBy("key").agg(F.count_distinct("key_bucket").alias("b")).filter("b > 1")
    assert spread.count() == 0
    assert layout.count() == spark.read.parquet(f"{sf001}/readings.parquet").count()


def test_call_lines_written_per_log_type(spark, sf001):
    rendered = calls.call_log_render(spark, sf001)
    from eventlens.session import shared_root
    latest = max(glob.glob(f"{shared_root(spark)}/eventlens/call_log_render/*"), key=os.path.getmtime)
    folders = {os.path.basename(p) for p in glob.glob(f"{latest}/log_type=*")}
    types = {r.log_type for r in rendered.select("log_type").distinct().collect()}
    assert len(folders) == len(types)
    written = spark.read.option("lineSep", "\n").text(latest).count()
    assert written == rendered.count()
