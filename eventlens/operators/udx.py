"""User-supplied functions: flat maps, aggregates and keyed processes.

These are the extension points for logic the built-in operators cannot
express.  All three run Python over Arrow batches:

* :func:`flat_map` maps each row to zero or more rows (``mapInArrow``).
* :func:`custom_aggregate` takes a user aggregate as create/add/merge/result
  steps.  Accumulators are built per partition and key first (so a hot key
  is pre-aggregated where it is read), then hash-partitioned and sorted by key
  and merged.  Python holds a bounded number of accumulators, however many
  groups there are.
* :func:`keyed_process` runs a user function with per-key state and an
  event-time timer on a stream (``applyInPandasWithState``).
* :func:`timed_process` runs user functions with maps as per-key state and any
  number of event-time timers (``transformWithStateInPandas``).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor

from eventlens.session import ship_package


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType) -> DataFrame:
    """Apply ``fn(row_as_dict)`` to every row; each yielded tuple is a row of
    ``schema``."""
    ship_package(df.sparkSession)
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([t for rec in batch.to_pylist() for t in fn(rec)], target)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch; whole numbers next to nulls stay exact."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


# Groups that a task aggregates before it passes their accumulators on.
HELD_GROUPS = 100_000


@dataclass
class UserAggregate:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> tuple``."""
    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def custom_aggregate(df: DataFrame, keys: list, agg: UserAggregate, key_schema: T.StructType,
                     result_schema: T.StructType) -> DataFrame:
    """Apply ``agg`` per group of ``keys``: partial accumulators per input
    partition, then a merge per key after one shuffle of the partials."""
    ship_package(df.sparkSession)
    partial_schema = T.StructType(list(key_schema.fields) + [T.StructField("__acc", T.BinaryType())])
    partial_arrow = to_arrow_schema(partial_schema)
    key_names = [f.name for f in key_schema.fields]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in key_names)
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, rec)
            if len(accs) >= HELD_GROUPS:
                yield packed(accs)
                accs = {}
        yield packed(accs)

    def packed(accs: dict) -> pa.RecordBatch:
        return _batch([(*k, pickle.dumps(a)) for k, a in accs.items()], partial_arrow)

    out_schema = T.StructType(list(key_schema.fields) + list(result_schema.fields))
    out_arrow = to_arrow_schema(out_schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All partials of a key follow one another after the exchange and the sort.
        last, acc, rows = None, None, []
        for batch in batches:
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in key_names)
                a = pickle.loads(rec["__acc"])
                if k == last:
                    acc = agg.merge(acc, a)
                    continue
                if last is not None:
                    rows.append((*last, *agg.result(acc)))
                last, acc = k, a
            yield _batch(rows, out_arrow)
            rows = []
        if last is not None:
            yield _batch([(*last, *agg.result(acc))], out_arrow)

    partials = df.mapInArrow(partial, partial_schema)
    return partials.repartition(*key_names).sortWithinPartitions(*key_names).mapInArrow(final, out_schema)


# Keys share Spark's state in so many groups, as each group costs far more than a key.
KEY_GROUPS = 1024


def keyed_process(stream: DataFrame, key: str, fn: Callable, output_schema: T.StructType) -> DataFrame:
    """Run ``fn(key, rows, state, watermark_ms, timed_out)`` per key and
    micro-batch with event-time timeouts.

    ``rows`` is a pandas frame of the key's new rows (empty on a timeout),
    ``state`` the previous state tuple or None.  ``fn`` returns
    ``(output_rows, new_state_or_None, timeout_ms_or_None)``.  The stream
    must carry a watermark.
    """
    ship_package(stream.sparkSession)
    out_names = [f.name for f in output_schema.fields]
    state_schema = T.StructType([T.StructField("keys", T.BinaryType())])

    def run(_, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        known = pickle.loads(state.get[0]) if state.exists else {}
        frames = list(pdfs)
        new = dict(iter(pd.concat(frames, ignore_index=True).groupby(key))) if frames else {}
        silent = [k for k, (_, timeout) in known.items() if timeout is not None and timeout < wm and k not in new]
        out = []
        for k, rows in [*new.items(), *((k, pd.DataFrame()) for k in silent)]:
            found, new_state, timeout = fn(k, rows, known.get(k, (None,))[0], wm, k not in new)
            out += found
            if new_state is None:
                known.pop(k, None)
            else:
                known[k] = (new_state, None if timeout is None else max(int(timeout), wm + 1))
        state.update((pickle.dumps(known),))
        timeouts = [timeout for _, timeout in known.values() if timeout is not None]
        if timeouts:
            state.setTimeoutTimestamp(min(timeouts))
        if out:
            yield pd.DataFrame(out, columns=out_names)

    return (stream.withColumn("__group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("__group")
            .applyInPandasWithState(run, output_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout))


@dataclass
class TimedProcess(StatefulProcessor):
    """User functions for the rows and the timers of a key.

    ``on_rows(key, frames, state)`` gets the key's new rows as the pandas frames
    that Spark delivers, so a key with very many rows is never held whole.
    ``on_timer(key, watermark_ms, state)`` is called once for each timer that event
    time has passed, also when the key has no new rows.  Both return output rows.
    Every call costs far more than a row, so a key should stand for many small things.
    ``maps`` names the state's maps with the columns of their keys and values.
    """
    on_rows: Callable[[Any, Iterator[pd.DataFrame], TimedState], Iterable[tuple]]
    on_timer: Callable[[Any, int, TimedState], Iterable[tuple]]
    maps: dict[str, tuple[str, str]]
    columns: list[str]

    def init(self, handle) -> None:
        self.state = TimedState({name: handle.getMapState(name, *kinds) for name, kinds in self.maps.items()},
                                handle.registerTimer)

    def handleInputRows(self, key, rows, timerValues):
        yield self._frame(self.on_rows(key[0], rows, self.state))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield self._frame(self.on_timer(key[0], timerValues.getCurrentWatermarkInMs(), self.state))

    def close(self) -> None:
        pass

    def _frame(self, rows: Iterable[tuple]) -> pd.DataFrame:
        rows = list(rows)
        return pd.DataFrame(rows, columns=self.columns) if rows else pd.DataFrame()


@dataclass
class TimedState:
    """What a key keeps between calls, across restarts of the stream."""
    maps: dict[str, MapState]
    set_timer: Callable[[int], None]


STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def timed_process(stream: DataFrame, key: str, on_rows: Callable, on_timer: Callable,
                  maps: dict[str, tuple[str, str]], output_schema: T.StructType) -> DataFrame:
    """Run a :class:`TimedProcess` over a keyed stream that carries a watermark.

    The query must start with the settings ``STATE_STORE``.
    """
    ship_package(stream.sparkSession)
    process = TimedProcess(on_rows, on_timer, maps, output_schema.names)
    return stream.groupBy(key).transformWithStateInPandas(process, output_schema, "append", "EventTime")
