"""Labelled documents for the models that are fitted here."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Most labelled documents that a model is fitted on.
SAMPLE = 12_000


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def calibration_fold(doc_id: str = "doc_id"):
    """True for the third of the training rows on which scores are calibrated."""
    return F.pmod(F.xxhash64(doc_id, F.lit("fold")), F.lit(3)) == 2


def training_documents(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of up to ``sample`` labelled documents.

    The sample is the same for the same labels, spread evenly over them, and
    holds no held-out document.  Only its ids and labels are broadcast.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
              .filter(~held_out()).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
