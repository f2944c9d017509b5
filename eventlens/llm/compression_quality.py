"""Quality scores from two compression dictionaries.

One zstandard dictionary is built from documents labelled good and one from bad
ones.  A text is compressed with each, block by block, so that the dictionaries
keep their weight in long texts.  The difference of the two sizes, divided by
their sum, says which kind the text resembles.  A logistic curve fitted on other
labelled documents turns it into the probability of a good label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm.arrow import map_batches
from eventlens.llm.labelled import calibration_fold, held_out, training_documents
from eventlens.session import read_table

BLOCK, LEVEL = 512, 1
DICTIONARY_BYTES = 112 << 10
# Blocks that one document gives to a dictionary, spread over its text.
BLOCKS_PER_DOCUMENT = 8
GOOD_FROM = 0.7


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the logistic curve."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[k:k + BLOCK] for k in range(0, len(raw), BLOCK)]


def _chosen_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
        blocks = _blocks(text)
        places = np.unique(np.linspace(0, len(blocks) - 1, BLOCKS_PER_DOCUMENT).astype(int)) if blocks else []
        rows += [(label, blocks[k]) for k in places]
    labels, blocks = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(labels, pa.int32()), pa.array(blocks, pa.binary())], names=["label", "block"])


def _dictionary(blocks: list[bytes]) -> bytes:
    """Trained on the blocks, or the blocks themselves where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


_COMPRESSORS: dict[tuple[bytes, bytes], list[zstandard.ZstdCompressor]] = {}


def _compressors(model: CompressionModel) -> list[zstandard.ZstdCompressor]:
    """This process's compressors for a model."""
    key = model.bad, model.good
    if key not in _COMPRESSORS:
        _COMPRESSORS.clear()
        made = []
        for content in key:
            shared = zstandard.ZstdCompressionDict(content) if content else None
            if shared:
                shared.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=False,
                                                 write_content_size=False, write_dict_id=False))
        _COMPRESSORS[key] = made
    return _COMPRESSORS[key]


def _compared(batch: pa.RecordBatch, shared) -> pa.RecordBatch:
    as_bad, as_good = _compressors(shared.value)
    differences = []
    for text in batch["text"].to_pylist():
        blocks = _blocks(text)
        bad = sum(len(as_bad.compress(b)) for b in blocks)
        good = sum(len(as_good.compress(b)) for b in blocks)
        differences.append((bad - good) / max(bad + good, 1))
    kept = [c for c in batch.schema.names if c != "text"]
    return pa.record_batch([*(batch[c] for c in kept), pa.array(differences, pa.float64())],
                           names=[*kept, "difference"])


def _differences(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``difference`` in place of ``text``: positive for good text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return map_batches(docs, _compared, ", ".join([*kept, "difference double"]), shared=shared)


def logistic_curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(label = 1), by Newton's method with a slight pull to 0."""
    scale = float(x.std()) or 1.0
    rows, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    pull = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull,
                               rows.T @ (label - p) - pull @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """A model of ``quality``; without labels every text scores one half."""
    sample = training_documents(docs, labels, "quality")
    blocks = map_batches(sample.filter(~calibration_fold()), _chosen_blocks, "label int, block binary").collect()
    by_label = [sorted(bytes(r.block) for r in blocks if r.label == label) for label in (0, 1)]
    order = np.random.default_rng(0)
    for some in by_label:
        order.shuffle(some)
    model = CompressionModel(*map(_dictionary, by_label))
    known = (_differences(sample.filter(calibration_fold()), model).select("label", "difference")
             .toPandas().sort_values(["difference", "label"]))
    if known.empty:
        return model
    return CompressionModel(model.bad, model.good,
                            *logistic_curve(known["difference"].to_numpy(), known["label"].to_numpy(dtype=float)))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score) per row of ``docs``, the whole text compressed.

    A null or empty text scores as one that resembles neither kind.
    """
    found = _differences(docs.select(F.col("doc_id").cast("long"), "text"), model)
    curve = 1 / (1 + F.exp(-(F.col("difference") * model.slope + model.offset)))
    return found.select("doc_id", curve.alias("score"))


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
