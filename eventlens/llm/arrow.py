"""Small helpers for functions that map Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.session import ship_package


# Rows that a function sees at a time, so that its working arrays stay small.
ROWS = 2000


def map_batches(df: DataFrame, fn: Callable, schema: str, **params) -> DataFrame:
    """``mapInArrow`` with a function of one batch that returns one batch.

    ``params`` go to ``fn`` as keyword arguments.  Empty batches are skipped.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                yield fn(batch.slice(start, ROWS), **params)

    return df.mapInArrow(run, schema)


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))
