"""File-server request log jobs: screening requests and daily status counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_date_of_ts
from eventlens.session import read_table

PREFIX = "/files"
REPLACEMENT = "�"


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI ('+' is a space); null when it cannot be decoded:
    a '%' without two hex digits, or bytes that are not valid UTF-8."""
    bad_escape = uri.rlike("%(?![0-9A-Fa-f]{2})")
    decoded = F.try_url_decode(uri)
    # The JVM decoder substitutes U+FFFD for invalid UTF-8; count them against
    # the U+FFFD characters the URI really asked for.
    asked = (F.size(F.split(uri, REPLACEMENT, -1)) - 1) + \
        (F.size(F.split(F.upper(uri), "%EF%BF%BD", -1)) - 1)
    got = F.size(F.split(decoded, REPLACEMENT, -1)) - 1
    return F.when(uri.isNull() | bad_escape, None).when(got > asked, None).otherwise(decoded)


def screen(requests: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Status the file server gives each request: 405, 400, 403 or 200."""
    d = F.col("__decoded")
    forbidden = (~d.startswith(prefix) | d.contains("/.") | d.contains("./") | d.endswith(".")
                 | d.rlike('[<>&"]'))
    status = (F.when(F.col("method") != "GET", 405)
              .when(d.isNull(), 400)
              .when(forbidden, 403).otherwise(200))
    return (requests.withColumn("__decoded", decode_uri(F.col("uri")))
            .withColumn("status", status.cast("int"))
            .withColumn("decoded", F.when(F.col("status").isin(200, 403), d))
            .drop("__decoded"))


def request_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with its screening status and decoded path."""
    reqs = read_table(spark, tables_dir, "requests").dropDuplicates(["request_id"])
    return screen(reqs).select("request_id", "method", "status", "decoded")


def request_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and status, the number of distinct requests."""
    reqs = read_table(spark, tables_dir, "requests").dropDuplicates(["request_id"])
    return (screen(reqs).groupBy(utc_date_of_ts("received_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def traffic(served: DataFrame) -> DataFrame:
    """Per directory, the requests and distinct clients in it and below it.

    ``served`` has ``decoded`` paths and ``client``.  Requests are first counted per
    directory and client, so the root directory costs a row for each client of a
    directory and not one for each request.
    """
    own = (served.groupBy(F.regexp_extract("decoded", "(?s)^(.*/)", 1).alias("own"), "client")
           .agg(F.count(F.lit(1)).alias("n")).filter("own != ''"))
    parts = F.split("own", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
    per_client = (own.select("client", "n", "own", F.explode(above).alias("directory"))
                  .groupBy("directory", "client")
                  .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("own") == F.col("directory"), F.col("n"))).alias("own")))
    return per_client.groupBy("directory").agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum("own"), F.lit(0)).cast("long").alias("own_requests"),
        F.count("client").alias("clients"))


def directory_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests served and distinct clients of every directory, subdirectories included."""
    reqs = read_table(spark, tables_dir, "requests").dropDuplicates(["request_id"])
    return traffic(screen(reqs).filter("status = 200"))
