"""Tables that are published only if they obey laws on their own data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class BrokenLaw(ValueError):
    """A written table breaks a law; nobody should read it."""


def write_checked(df: DataFrame, folder: str, laws: list[Callable[[DataFrame], str | None]]) -> DataFrame:
    """Write ``df`` to ``folder/table`` and return it as read back.

    Each law looks at the rows as written and returns what is wrong, or None.
    After all of them pass, the file ``folder/_checked`` marks the table as good; if one
    fails, ``BrokenLaw`` says why and the mark stays away.
    """
    df.write.parquet(f"{folder}/table")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    wrong = [what for law in laws if (what := law(written)) is not None]
    if wrong:
        raise BrokenLaw("; ".join(wrong))
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/_checked")
    mark.getFileSystem(conf).create(mark).close()
    return written
