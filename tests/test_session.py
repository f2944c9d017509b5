"""Tables written between the steps of a job."""

from pyspark.sql import functions as F

from eventlens.session import stored

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_ids(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return tracker.shuffleStatuses().size()


def test_stored_table_leaves_no_shuffle_and_restores_the_setting(spark):
    before = spark.conf.get(CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    known = _shuffle_ids(spark)
    table = stored(counts, "counts")
    assert _shuffle_ids(spark) <= known
    assert spark.conf.get(CLEANUP) == before
    # The plan behind the table can still be run again.
    assert sorted(table.collect()) == sorted(counts.collect())
