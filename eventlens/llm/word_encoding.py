"""Encoding of texts into token ids and back through word and piece tables.

Each task splits its documents into words and keeps a table of the distinct
ones.  A word is encoded when it is first met; its ids then join every position
at which the word stands.  Decoding joins each id with its piece of the
vocabulary.  The tables stay with the tasks, so texts are never shuffled.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm.arrow import list_column, map_batches
from eventlens.llm.wordpieces import Vocabulary, encode_texts, word_table
from eventlens.session import read_table


def _encoded(batch: pa.RecordBatch, shared) -> pa.RecordBatch:
    ids = encode_texts(batch["text"].to_pylist(), word_table(shared.value))
    return pa.record_batch([batch["doc_id"], list_column([i.view(np.int32) for i in ids], pa.int32())],
                           names=["doc_id", "ids"])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the ids that the ``tokenizers``
    library gives for the whole text, special tokens in the text included and
    none added.

    A null or empty text has no ids.  Repeated rows and rows without
    ``doc_id`` are encoded like any other.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _encoded,
                       "doc_id long, ids array<int>", shared=shared)


def _decoded(batch: pa.RecordBatch, shared) -> pa.RecordBatch:
    pieces = shared.value.pieces
    # One document's ids at a time: as Python numbers they take ten times the room.
    texts = [b"".join(map(pieces.get, ids.as_py() or (), itertools.repeat(b""))).decode("utf-8", "replace")
             for ids in batch["ids"]]
    return pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                           names=["doc_id", "ids", "text"])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, text): the text of each row's ids, special tokens kept.

    Ids outside the vocabulary give nothing, and bytes that are not UTF-8 give
    the replacement character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(encoded.select("doc_id", "ids"), _decoded,
                       "doc_id long, ids array<int>, text string", shared=shared)


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of ids and digests of ids and decoded text, to
    compare two encodings of a corpus without moving them."""
    vocabulary = Vocabulary.read(tokenizer)
    both = decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
