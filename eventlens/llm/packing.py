"""Packing of tokenised documents into training sequences of a fixed length.

A document is its token ids and an end id.  One longer than a sequence is
first cut into full sequences.  What is left of the documents is packed by
best-fit decreasing: the longest remainder goes first, each into the open
sequence that it fills best.  A segment tree over the remaining capacities
finds that sequence.

A task packs the documents that it reads, so no text or id is shuffled and a
lost task is simply packed again.  Its last sequences stay partly empty, which
costs well under a percent of padding when a task reads a few hundred
documents or more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm.arrow import list_column, map_batches
from eventlens.llm.wordpieces import Vocabulary, encode_texts, word_table
from eventlens.session import read_table, ship_package

SEQUENCE_TOKENS = 1024
END_ID = 0
# Ids and pieces that a task holds before it packs them: 4,000 sequences, or
# fewer of very short documents.
HELD_IDS, HELD_PIECES = 4 << 20, 200_000

SCHEMA = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
          "sequence_id long, offset long")


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree.

    A node counts the open sequences whose capacity lies in its range.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove the sequence with the smallest capacity of at least ``least``."""
        node = least + self.leaves
        while not self.count[node]:
            # Up until a right-hand neighbour exists, and over to it.
            while node & 1:
                node >>= 1
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences.

    Equal lengths keep their order.
    """
    opened = OpenSequences(size)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    made = 0
    order = np.argsort(-lengths, kind="stable")
    for k, length in zip(order.tolist(), lengths[order].tolist()):
        found = opened.take(length)
        if found is None:
            found, made = (size, made), made + 1
        capacity, number = found
        sequence[k], offset[k] = number, size - capacity
        if capacity > length:
            opened.put(capacity - length, number)
    return sequence, offset, made


def _pieces(doc_ids, texts, table, size, end_id):
    """(doc_id, start, length, ids, doc_tokens) of every piece of a batch."""
    for doc_id, ids in zip(doc_ids, encode_texts(texts, table)):
        ids = np.append(ids, end_id).astype(np.int32)
        for start in range(0, len(ids), size):
            piece = ids[start:start + size]
            yield doc_id, start, len(piece), piece, len(ids)


def _packed(rows: list[tuple], size: int, first: int) -> tuple[pa.RecordBatch, int]:
    doc_id, start, length, ids, doc_tokens = zip(*rows)
    sequence, offset, made = best_fit_decreasing(np.array(length, dtype=np.int64), size)
    arrays = [list_column(c, pa.int32()) if c is ids else pa.array(c, pa.int64())
              for c in (doc_id, start, length, ids, doc_tokens, sequence + first, offset)]
    return pa.record_batch(arrays, names=[c.split()[0] for c in SCHEMA.split(", ")]), first + made


def pack(docs: DataFrame, vocabulary: Vocabulary, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its token ids, and its place in the
    document and in its sequence.

    A training sequence is the ``ids`` of its pieces by ``offset``.

    A null or empty text is a document of the end id alone.  Repeated rows and
    rows without ``doc_id`` are packed like any other.  The offsets of a
    sequence leave no gap.  Sequence ids are unique but not consecutive: the
    upper half names the task.  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first = word_table(shared.value), TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        n_ids = 0
        for batch in batches:
            for row in _pieces(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), table, size, end_id):
                held.append(row)
                n_ids += row[2]
                if n_ids >= HELD_IDS or len(held) >= HELD_PIECES:
                    packed, first = _packed(held, size, first)
                    yield packed
                    held, n_ids = [], 0
        if held:
            yield _packed(held, size, first)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def _with_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``ids`` as the CRC-32 of its little-endian 32-bit numbers."""
    digests = [zlib.crc32(ids.values.to_numpy().astype("<i4", copy=False)) for ids in batch["ids"]]
    at = batch.schema.get_field_index("ids")
    return batch.set_column(at, "ids_crc32", pa.array(digests, pa.int64()))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with digests of the ids."""
    packed = pack(read_table(spark, tables_dir, "documents"), Vocabulary.read(tokenizer))
    return map_batches(packed, _with_digests, SCHEMA.replace("ids array<int>", "ids_crc32 long"))
