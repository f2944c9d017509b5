"""Session settings, table loading and the shared work folder.

Every job is written against instants and epoch arithmetic, so results do
not depend on the session time zone.  Jobs that write intermediate or output
tables put them under the shared folder named by ``spark.checkpoint.dir``:
on a cluster that is a shared file system every executor can reach.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a batch job benefits from at any scale: adaptive execution
# re-plans joins and coalesces or splits shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a single-machine session gets a temporary folder and
    a cluster session an error: executors cannot see each other's local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # One process on one machine: its temporary folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="eventlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Later steps read the table instead of repeating the work, and losing an
    executor costs nothing that was finished.  Nobody reads the shuffle files of
    the write again, so executors delete them when it ends and a job of many
    steps needs local disk for one step at a time.
    """
    path = run_folder(df.sparkSession, job)
    with scoped_conf(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventlens`` importable by Python workers on every executor.

    Jobs with pandas functions pickle them by reference to this package, so
    executors need it on their path.  The package is zipped once per
    application into the shared folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    if "://" not in root or root.startswith("file:"):
        # Stage next to the job outputs when the shared folder is a mounted path.
        staging = os.path.join(root.replace("file://", "").replace("file:", ""), "eventlens", "pyfiles", app)
        os.makedirs(staging, exist_ok=True)
    else:
        # Only Spark's driver reads this file; addPyFile serves it to executors.
        staging = tempfile.mkdtemp(prefix="eventlens-zip-")
    archive = shutil.make_archive(os.path.join(staging, "eventlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="eventlens")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


class scoped_conf:
    """Temporarily override SQL settings of a session, restoring them after."""

    def __init__(self, spark: SparkSession, settings: dict):
        self.spark = spark
        self.settings = settings
        self.saved: dict = {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, str(v))
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``total_cores``.

    Input splits and post-shuffle partitions aim at ``target_partition_bytes``
    (256 MB), which fits comfortably in an executor core's share of memory;
    the initial shuffle partition count is large enough for the biggest
    stage and adaptive execution coalesces it down for smaller ones.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }
