"""Incremental (micro-batch) forms of the watermark, window and running-sum
operators, for use inside ``foreachBatch``.

Within a micro-batch the batch operators run unchanged; what crosses batch
boundaries is small state: the largest event time seen so far, the partial
aggregates of windows still open, running totals per key, or a key's
pending row of an unfinished count window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to
from eventlens.operators import event_time as et


def carried_watermark(batch: DataFrame, carried_max, delay_ms: int, tiebreak: str,
                      event_ms: str = "event_ms", arrival_ts: str = "arrival_ts") -> DataFrame:
    """Per-row bounded watermark continuing from the largest event time of
    earlier batches (``carried_max``, None before the first row)."""
    labelled = et.with_bounded_watermark(batch, event_ms, arrival_ts, tiebreak, delay_ms, "__wm_in")
    carried = F.lit(carried_max - delay_ms - 1 if carried_max is not None else None).cast("long")
    return labelled.withColumn("watermark_ms", F.greatest("__wm_in", carried)).drop("__wm_in")


def merge_max(carried_max, batch: DataFrame, event_ms: str = "event_ms"):
    m = batch.agg(F.max(event_ms)).first()[0]
    if carried_max is None:
        return m
    if m is None:
        return carried_max
    return max(carried_max, m)


def windows_closed_by(ws_ms, size_ms: int, watermark_ms) -> F.Column:
    """A window is final once its last millisecond is at or before the watermark."""
    if watermark_ms is None:
        return F.lit(False)
    return (F.col(ws_ms) + F.lit(size_ms - 1)) <= F.lit(watermark_ms)


def window_start(event_ms: str, size_ms: int):
    return floor_to(F.col(event_ms), size_ms)
