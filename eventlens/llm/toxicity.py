"""Toxicity scores from gradient-boosted trees over dense features.

The lexicon is learned: beginnings of words that occur in several toxic
documents and hardly in any other.  Beginnings also catch inflected words.  A
text's features are how dense its lexicon words are, how often someone is
addressed next to one, and its rates of capitals, punctuation and words with
digits or signs inside.  Isotonic regression on other labelled documents
calibrates the trees' scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import wordhash
from eventlens.llm.arrow import map_batches
from eventlens.llm.labelled import calibration_fold, held_out, training_documents
from eventlens.session import read_table, stored

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes"]
# Bytes of a word's beginning, and what makes one a lexicon entry.
BEGINNINGS = (4, 5, 6, 7)
SEEN_IN, PRECISION, LEXICON = 4, 0.9, 4000
NEAR = 5
TOXIC_FROM = 0.3

FEATURES = ["lexicon_density", "lexicon_words", "different_words", "addressed_hits", "second_person",
            "capitals", "marks", "obfuscated", "length"]

_U = np.uint64
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*map(ord, "0123456789*@$#!")]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*map(ord, "!?")]] = True


def _lowered(raw: np.ndarray) -> np.ndarray:
    return np.where(_UPPER[raw], raw + np.uint8(32), raw)


def beginnings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word's beginnings, one column per length; 0 where the word is shorter."""
    low, out = _lowered(raw), np.zeros((len(starts), len(BEGINNINGS)), dtype=_U)
    h = np.zeros(len(starts), dtype=_U)
    for k in range(max(BEGINNINGS)):
        inside = starts + k < ends
        h = h * _U(257) + low[np.minimum(starts + k, len(raw) - 1)].astype(_U) + _U(1)
        if k + 1 in BEGINNINGS:
            out[:, BEGINNINGS.index(k + 1)] = np.where(inside, wordhash.mix(h), _U(0))
    return out


def _spans(batch: pa.RecordBatch):
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, ends, hashes = wordhash.words(raw, bounds)
    return raw, bounds, starts, ends, hashes, wordhash.row_bounds(starts, bounds)


def _beginning_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Documents of a batch with each beginning: all, and toxic ones."""
    raw, _, starts, ends, _, rows = _spans(batch)
    found = beginnings(raw, starts, ends) if len(starts) else np.zeros((0, 1), dtype=_U)
    toxic = batch["label"].to_numpy() == 1
    each = [np.unique(found[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    terms, of = np.unique(np.concatenate(each), return_inverse=True)
    owner = np.repeat(toxic, list(map(len, each)))
    return pa.record_batch([pa.array(terms.view(np.int64)), pa.array(np.bincount(of, minlength=len(terms))),
                            pa.array(np.bincount(of, weights=owner, minlength=len(terms)).astype(np.int64))],
                           names=["term", "n", "toxic"])


def _families(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The smallest shingle hash of each text, which near copies mostly share."""
    *_, hashes, rows = _spans(batch)
    least = [wordhash.shingles(hashes[a:b]).min() if b > a else _U(0) for a, b in zip(rows[:-1], rows[1:])]
    return pa.record_batch([*batch.columns, pa.array(np.array(least, dtype=_U).view(np.int64))],
                           names=[*batch.schema.names, "family"])


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of up to ``LEXICON`` beginnings; near copies count once."""
    single = (map_batches(sample, _families, "doc_id long, text string, label int, family long")
              .dropDuplicates(["family"]).select("text", "label"))
    rows = (map_batches(single, _beginning_counts, "term long, n long, toxic long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
            .filter((F.col("toxic") >= SEEN_IN) & (F.col("toxic") >= PRECISION * F.col("n")) & (F.col("term") != 0))
            .orderBy(F.desc("toxic"), "term").limit(LEXICON).collect())
    return np.sort(np.array([r.term for r in rows], dtype=np.int64).view(_U))


def _addressing() -> np.ndarray:
    raw, bounds = wordhash.text_buffer(pa.array(SECOND_PERSON))
    return np.sort(wordhash.words(raw, bounds)[2])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _features(batch: pa.RecordBatch, shared) -> pa.RecordBatch:
    raw, bounds, starts, ends, hashes, rows = _spans(batch)
    n = len(starts)
    words, size = np.maximum(np.diff(rows), 1), np.maximum(np.diff(bounds), 1)
    terms = beginnings(raw, starts, ends) if n else np.zeros((0, 1), dtype=_U)
    hit = np.isin(terms, shared.value).any(axis=1)
    second = np.isin(hashes, _addressing())
    close = np.convolve(second, np.ones(2 * NEAR + 1))[NEAR:NEAR + n] > 0 if n else second
    odd = np.concatenate([[0], np.cumsum(_INSIDE[raw])])
    inner = odd[np.maximum(ends - 1, starts)] - odd[np.minimum(starts + 1, ends - 1)] > 0 if n else hit
    disguised = inner & _LETTERS[raw[starts]] & _LETTERS[raw[np.maximum(ends - 1, starts)]] if n else hit
    hits = _sums(hit, rows)
    different = [len(np.unique(hashes[a:b][hit[a:b]])) for a, b in zip(rows[:-1], rows[1:])]
    columns = [100 * hits / words, hits, different, _sums(hit & close, rows), _sums(second, rows) / words,
               _sums(_UPPER[raw], bounds) / size, _sums(_MARKS[raw], bounds) / words,
               _sums(disguised, rows) / words, np.log(words)]
    kept = [c for c in batch.schema.names if c != "text"]
    return pa.record_batch([*(batch[c] for c in kept), *(pa.array(np.asarray(c, dtype=float)) for c in columns)],
                           names=[*kept, *FEATURES])


def features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``docs`` with the features in place of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return map_batches(docs, _features, ", ".join([*kept, *(f"{c} double" for c in FEATURES)]), shared=shared)


class ToxicityModel:
    """Lexicon, trees and calibration.  Without documents of both labels in
    both folds, every text gets the share of toxic ones."""

    def __init__(self, docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 3):
        sample = stored(training_documents(docs, labels, "toxic").select("doc_id", "text", "label"), "toxicity-sample")
        # The calibration fold must be as new to the lexicon as the texts scored later.
        self.lexicon = learn_lexicon(sample.filter(~calibration_fold()))
        self.vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        known = stored(self.vector.transform(features(sample, self.lexicon))
                       .select("label", "features", calibration_fold().alias("other")), "toxicity-features")
        counts = {(r.other, r.label): r["count"] for r in known.groupBy("other", "label").count().collect()}
        every = sum(counts.values())
        self.share = sum(n for (_, label), n in counts.items() if label == 1) / every if every else 0.0
        self.trees = self.curve = None
        if len(counts) == 4:
            self.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(known.filter("not other"))
            self.curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
                self._raw(known.filter("other")))

    def _raw(self, data: DataFrame) -> DataFrame:
        return self.trees.transform(data).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) per row of ``docs``, read from the whole text.

        Null and empty texts have no lexicon word and score like other such texts.
        """
        found = features(docs.select(F.col("doc_id").cast("long"), "text"), self.lexicon)
        if self.trees is None:
            return found.select("doc_id", F.lit(float(self.share)).alias("score"))
        return self.curve.transform(self._raw(self.vector.transform(found))).select("doc_id", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    found = ToxicityModel(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
