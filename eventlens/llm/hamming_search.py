"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit per dimension: whether the value is positive.
Codes are cut into m segments of 16 bits.  A code that differs from the query
by more than r bits in every segment differs by at least m(r + 1) bits.  So the
search looks up all segment values within radius r = 0, 1, 2, ... of the
query's and stops when the kth verified distance is below m(r + 1): nothing
unseen can be as near.

Equal codes are one index entry with its smallest ids, so a vector that occurs
very often costs one row.  Queries and index are dealt out in blocks of bounded
size, and each pair of blocks is searched by itself.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventlens.llm.arrow import list_column, map_batches
from eventlens.llm.wordpieces import ragged
from eventlens.session import read_table, stored

NEIGHBOURS = 10
DIMENSIONS = 64
# Most codes and most queries of one search task.
INDEX_BLOCK, QUERY_BLOCK = 1 << 18, 1 << 13


def _codes(batch: pa.RecordBatch, dims: int) -> pa.RecordBatch:
    ids, codes = [], []
    for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
        if vec_id is None or not vector.is_valid or len(vector) != dims:
            continue
        values = vector.values.to_numpy(zero_copy_only=False)
        bits = np.zeros(-(-dims // 64) * 64, dtype=bool)
        bits[:dims] = values > 0
        ids.append(vec_id)
        codes.append(np.packbits(bits).view(np.int64))
    return pa.record_batch([pa.array(ids, pa.int64()), list_column(codes, pa.int64())], names=["vec_id", "code"])


def binary_codes(vectors: DataFrame, dims: int = DIMENSIONS) -> DataFrame:
    """(vec_id, code): the sign bits of each vector in 64-bit words.

    Rows without ``vec_id`` or with a vector that is null or not of ``dims``
    values have no code and are left out.  A null value counts as not positive.
    """
    return map_batches(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")),
                       _codes, "vec_id long, code array<long>", dims=dims)


@functools.lru_cache(maxsize=1)
def _masks() -> list[np.ndarray]:
    """All 16-bit values by their number of set bits."""
    every = np.arange(1 << 16, dtype=np.uint16)
    ones = np.bitwise_count(every)
    return [every[ones == r] for r in range(17)]


class SegmentIndex:
    """Codes by the value of each of their 16-bit segments."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = codes, weights
        self.tables = []
        for values in codes.view(np.uint16).reshape(len(codes), -1).T:
            order = np.argsort(values, kind="stable")
            count = np.bincount(values, minlength=1 << 16)
            self.tables.append((order, np.cumsum(count) - count, count))

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes that hold the ``k`` nearest ids, ties included, and their distances."""
        n, segments = len(self.codes), query.view(np.uint16)
        fresh = np.ones(n, dtype=bool)
        rows, distances = [], []
        within = np.zeros(64 * len(query) + 1, dtype=np.int64)  # ids by distance
        for r, masks in enumerate(_masks()):
            if len(masks) > n:
                new = np.flatnonzero(fresh)
                covered = len(within)
            else:
                hits = [ragged(order, start[segment ^ masks], count[segment ^ masks])
                        for segment, (order, start, count) in zip(segments, self.tables)]
                new = np.concatenate(hits)
                new = np.unique(new[fresh[new]])
                covered = len(segments) * (r + 1)
            fresh[new] = False
            apart = np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)
            np.add.at(within, apart, self.weights[new])
            rows.append(new)
            distances.append(apart)
            if covered >= len(within) or within[:covered].sum() >= k:
                break
        rows, distances = np.concatenate(rows), np.concatenate(distances)
        last = np.searchsorted(np.cumsum(within), min(k, within.sum()))
        near = distances <= last
        return rows[near], distances[near]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.view(np.uint64).reshape(len(column), -1)


def _searched(k: int, index: pa.Table, queries: pa.Table) -> pa.Table:
    out: list[tuple] = []
    if len(index) and len(queries):
        members = index["ids"].to_pylist()
        found = SegmentIndex(_matrix(index["code"]), np.array(list(map(len, members))))
        for query, code in zip(queries["query_id"].to_pylist(), _matrix(queries["code"])):
            # One more than asked for: the query may find itself.
            rows, distances = found.nearest(code, k + 1)
            near = sorted((d, i) for row, d in zip(rows.tolist(), distances.tolist())
                          for i in members[row] if i != query)
            out += [(query, i, d) for d, i in near[:k]]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "distance"])


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, distance): the ``k`` nearest codes of each query.

    Both inputs are (vec_id, code).  Ties go to the smaller ``vec_id``.  A query
    does not find its own ``vec_id``.  Repeated rows count once.  With fewer
    than ``k`` other codes, all are returned.
    """
    first = Window.partitionBy("code").orderBy("vec_id")
    index = stored(codes.distinct().withColumn("place", F.row_number().over(first))
                   .filter(F.col("place") <= k + 1)
                   .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "codes")
    asked = stored(queries.select(F.col("vec_id").alias("query_id"), "code").distinct(), "queries")
    across = -(-index.count() // INDEX_BLOCK) or 1
    down = -(-asked.count() // QUERY_BLOCK) or 1

    def blocks(n: int, key: str):
        return F.pmod(F.xxhash64(key), F.lit(n))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = index.withColumn("x", blocks(across, "code")).withColumn("y", each(down))
    right = asked.withColumn("y", blocks(down, "query_id")).withColumn("x", each(across))
    found = (left.groupBy("x", "y").cogroup(right.groupBy("x", "y"))
             .applyInArrow(lambda a, b: _searched(k, a, b), "query_id long, vec_id long, distance long"))
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def every_twentieth_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 20."""
    codes = stored(binary_codes(read_table(spark, tables_dir, "embeddings")), "vector-codes")
    return nearest_codes(codes.filter("vec_id % 20 = 0"), codes)
