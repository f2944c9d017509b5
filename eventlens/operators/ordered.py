"""Running aggregates over rows taken in order, without hot-key tasks.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of the data becomes a third of the job on one core.
These helpers cut each key's rows into ordered slices (for example by arrival
time) and work in two levels:

* per (key, slice) the slice total is a grouped aggregate (partially
  aggregated before the shuffle); a running aggregate over the small
  (key, slice) table gives everything before the slice;
* inside each (key, slice) a running window adds the rows before the current
  one.

Tasks are bounded by the slice size, not by the key size.

Without keys there is one table of slices for all rows.  It is itself cut into blocks
of slices and treated the same way, so slices can be short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import col_of, floor_div

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
SLICES_PER_BLOCK = 3_600


def _both(agg: str, a: Column, b: Column) -> Column:
    """The aggregate of two parts, each null when it has no values."""
    if agg == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b) if agg == "max" else F.least(a, b)


def _before_each(totals: DataFrame, keys: list, order: str, aggs: list, value: str, out: str) -> DataFrame:
    """Add ``out<i>``: the aggregate of ``value<i>`` over the earlier rows of a small table."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("*", *[_AGGS[a](f"{value}{i}").over(earlier).alias(f"{out}{i}") for i, a in enumerate(aggs)])


def _before_each_slice(totals: DataFrame, aggs: list) -> DataFrame:
    """The same for slices of the whole table, block by block."""
    blocks = totals.withColumn("__b", floor_div("__s", SLICES_PER_BLOCK))
    per_block = blocks.groupBy("__b").agg(*[_AGGS[a](f"__st{i}").alias(f"__bt{i}") for i, a in enumerate(aggs)])
    inside = _before_each(blocks, ["__b"], "__s", aggs, "__st", "__in")
    joined = inside.join(_before_each(per_block, [], "__b", aggs, "__bt", "__out"), "__b")
    return joined.select("__s", *[_both(a, F.col(f"__out{i}"), F.col(f"__in{i}")).alias(f"__prior{i}")
                                  for i, a in enumerate(aggs)])


def _join_slices(rows: DataFrame, per_slice: DataFrame, cols: list) -> DataFrame:
    # A plain equi-join on (keys, slice): the rows are already hash-partitioned
    # on exactly these columns by the window, so only the small per-slice
    # table moves.  Every (key, slice) of ``rows`` exists in ``per_slice``.
    return rows.join(per_slice, cols, "inner")


def running_agg(df: DataFrame, keys: list, slice_col: Column, order_cols: list,
                value: Column, out: str, agg: str = "sum",
                include_current: bool = True) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the key's rows up to the current
    one in ``order_cols`` order (or strictly before it when
    ``include_current`` is false).  ``slice_col`` must be non-decreasing in
    that order and never null, and ``keys`` must not be null (filter null
    keys first).  Sums of no values are 0; max/min of no values are null."""
    return running_aggs(df, keys, slice_col, order_cols, [(out, col_of(value), agg)], include_current)


def running_aggs(df: DataFrame, keys: list, slice_col: Column, order_cols: list,
                 specs: list, include_current: bool = True, include_ties: bool = True) -> DataFrame:
    """Several running aggregates in one two-level pass: ``specs`` is a list
    of ``(out, value, agg)`` with ``agg`` one of sum, max, min.  All share
    the slice totals, the running window over the (key, slice) table, the
    window inside each slice and the single join.

    Without ``include_ties``, only rows with a smaller order value count, so rows
    of one instant get the same result.  This takes a single order column of whole numbers."""
    t = df.withColumn("__s", slice_col)
    for i, (_, value, _) in enumerate(specs):
        t = t.withColumn(f"__v{i}", col_of(value))
    part = list(keys) + ["__s"]
    totals = t.groupBy(*part).agg(*[_AGGS[a](f"__v{i}").alias(f"__st{i}") for i, (_, _, a) in enumerate(specs)])
    aggs = [a for _, _, a in specs]
    prior = (_before_each(totals, keys, "__s", aggs, "__st", "__prior") if keys else _before_each_slice(totals, aggs)) \
        .select(*part, *[f"__prior{i}" for i in range(len(specs))])
    ordered = Window.partitionBy(*part).orderBy(*order_cols)
    if include_ties:
        within_w = ordered.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    else:
        within_w = ordered.rangeBetween(Window.unboundedPreceding, -1)
    for i, (_, _, a) in enumerate(specs):
        t = t.withColumn(f"__within{i}", _AGGS[a](f"__v{i}").over(within_w))
    joined = _join_slices(t, prior, part)
    for i, (out, _, a) in enumerate(specs):
        joined = joined.withColumn(out, _both(a, F.col(f"__prior{i}"), F.col(f"__within{i}")))
    scratch = ["__s"] + [f"__{n}{i}" for i in range(len(specs)) for n in ("v", "prior", "within")]
    return joined.drop(*scratch)
