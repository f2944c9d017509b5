"""Tables that ``foreachBatch`` jobs keep from one micro-batch to the next.

Batch ``n`` reads what earlier batches wrote and writes its own version under
``<folder>/batch=<n>`` (overwriting), so replaying a batch after a failure
recomputes exactly the same output and state.

With a ``key``, a version holds only the keys that changed, each with all its
rows.  The table is then the newest version of every key, so rows can be corrected and
taken back by writing their key again.  Every ``FULL``-th version holds all keys, which
bounds what a batch reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FULL = 10


class BatchState:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str | None = None):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.written: list[int] = []

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _oldest(self, batch_id: int) -> int:
        """The first version that belongs to the table as of ``batch_id``."""
        return batch_id - batch_id % FULL if self.key else batch_id

    def previous(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.latest(batch_id - 1)

    def latest(self, last_batch_id: int) -> DataFrame:
        first = self._oldest(last_batch_id)
        if first == last_batch_id:
            return self.spark.read.schema(self.schema).parquet(self._path(last_batch_id))
        versions = (self.spark.read.option("basePath", self.folder)
                    .schema(StructType([*self.schema.fields]).add("batch", "long"))
                    .parquet(*[self._path(n) for n in range(first, last_batch_id + 1)]))
        newest = versions.groupBy(self.key).agg(F.max("batch").alias("batch"))
        return versions.join(newest, [self.key, "batch"]).select(*self.schema.names)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write version ``batch_id``: the whole table, or with a key all rows of the changed keys."""
        if self.key and batch_id and self._oldest(batch_id) == batch_id:
            df = df.persist()
            same = self.previous(batch_id).join(df.select(self.key).distinct(), self.key, "left_anti")
            df.unionByName(same).write.mode("overwrite").parquet(self._path(batch_id))
            df.unpersist()
        else:
            df.write.mode("overwrite").parquet(self._path(batch_id))
        self._forget(batch_id)

    def _forget(self, batch_id: int) -> None:
        """Delete versions written here that not even a replay of ``batch_id`` reads."""
        needed = self._oldest(max(batch_id - 1, 0))
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for old in [n for n in self.written if n < needed]:
            path = jvm.org.apache.hadoop.fs.Path(self._path(old))
            path.getFileSystem(conf).delete(path, True)
            self.written.remove(old)
        if batch_id not in self.written:
            self.written.append(batch_id)

    def latest_batch_id(self):
        """The newest batch id among versions holding rows, or None.  Read
        from the files, so it also works after a restart in a new process;
        use it on state that has one row in every batch."""
        try:
            return self.spark.read.parquet(self.folder).agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None


class ChangeLog:
    """A table written as changes: a batch adds rows (``change`` 1) and takes earlier
    ones back (the same row with -1).

    A batch writes only what it changes, however long the table is.  Filters on
    a column that grows with the batches skip most of the older files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def changes(self, first: int, end: int) -> DataFrame:
        """All changes of the batches from ``first`` up to, but without, ``end``."""
        if first >= end:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/batch={n}" for n in range(first, end)])

    def write(self, batch_id: int, df: DataFrame) -> None:
        write_output(df.select(*self.schema.names), self.folder, batch_id)


def standing(changes: DataFrame) -> DataFrame:
    """The rows that are left after all changes."""
    columns = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).filter(F.col("change") > 0).drop("change")


def write_output(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's output under ``batch=<n>``; rewriting replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
