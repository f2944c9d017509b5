"""Named jobs over the project's tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``tables_dir`` and returns its result.  Jobs
that must write (layouts, exports, streams) write under the shared folder
named by ``spark.checkpoint.dir`` and return what they read back.
"""
