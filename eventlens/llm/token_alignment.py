"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers split a text's bytes.  Where a token of each ends at the same
byte, the text can be cut for both.  The cuts are found by divide and conquer:
bisection locates the common end nearest to the middle of an interval, both halves
are searched in turn, and an interval without a cut is a group of tokens that
match only as a whole.

Neither vocabulary has a token that crosses from another character into a space,
so every such place is a cut.  The parts between these places repeat all over a
corpus; a process aligns a distinct one once.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm.arrow import list_column
from eventlens.llm.wordpieces import Vocabulary, WordTable, encode_texts, ragged
from eventlens.session import read_table, ship_package, stored

# Distinct parts that a process remembers before it starts afresh.
REMEMBERED = 400_000
# Documents whose links are counted at a time.
ROWS = 500
# Pairs that every task can look up.  A rarer one is in less than this fraction
# of the documents' links, so a join by pair has no heavy key.
FREQUENT = 200_000

_PART = re.compile(r"(?<=\S)(?= )")
ID_LIMIT = 1 << 20  # ids are below it; a pair of ids is one number: a * ID_LIMIT + b
_LINKED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def pieces_path(path: str | None = None) -> str:
    """``path``, or the piece model in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the ascending ends ``a`` whether ``b`` holds it too.

    All intervals of one depth are divided together.
    """
    cut = np.zeros(len(a), dtype=bool)
    low, high = np.array([0]), np.array([len(a)])
    while len(low):
        low, high = low[low < high], high[low < high]
        middle = (low + high) // 2
        at = np.full(len(low), -1)
        waiting, away = np.arange(len(low)), 0
        while len(waiting):
            for near in {-away, away}:
                place = middle[waiting] + near
                inside = (at[waiting] < 0) & (place >= low[waiting]) & (place < high[waiting])
                who, place = waiting[inside], place[inside]
                found = np.searchsorted(b, a[place])
                hit = found < len(b)
                hit[hit] = b[found[hit]] == a[place[hit]]
                at[who[hit]] = place[hit]
            away += 1
            left = (at[waiting] < 0) & ((middle - away >= low) | (middle + away < high))[waiting]
            waiting = waiting[left]
        split = at >= 0
        cut[at[split]] = True
        low, high = np.concatenate([low[split], at[split] + 1]), np.concatenate([at[split], high[split]])
    return cut


@dataclasses.dataclass
class Aligned:
    """The aligned tokens of several texts, end to end.

    Group i holds the next ``na[i]`` ids of ``a`` and the next ``nb[i]`` of ``b``.
    """

    a: np.ndarray
    b: np.ndarray
    na: np.ndarray
    nb: np.ndarray
    n_a: np.ndarray       # by text, as below
    n_b: np.ndarray
    n_groups: np.ndarray

    def of_groups(self) -> np.ndarray:
        """The text of every group."""
        return np.repeat(np.arange(len(self.n_groups)), self.n_groups)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, times) of all distinct pairs of ids that share a group in a text."""
        partners = np.repeat(self.nb, self.na)  # of each token of a
        start = np.repeat(np.cumsum(self.nb) - self.nb, self.na)
        text = np.repeat(self.of_groups(), self.na)
        # Text, id and id in one number, which sorts fastest.
        every = np.repeat((text * ID_LIMIT + self.a) * ID_LIMIT, partners) + ragged(self.b, start, partners)
        every.sort()
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[:len(every)])
        text, pair = np.divmod(every[first], ID_LIMIT ** 2)
        return text, pair, np.diff(first, append=len(every))

    def written(self) -> list[bytes]:
        """Each text's groups as a1,a2|b1;a3|b2,b3."""
        # The tokens of a group in turn, each with the sign that follows it.
        ends_a, ends_b = np.cumsum(self.na), np.cumsum(self.nb)
        ids = np.zeros(len(self.a) + len(self.b), dtype=np.int64)
        signs = np.zeros(len(ids), dtype=np.int64)
        before_b, before_a = np.repeat(ends_a, self.nb), np.repeat(ends_b - self.nb, self.na)
        ids[np.arange(len(self.a)) + before_a] = self.a
        ids[np.arange(len(self.b)) + before_b] = self.b
        signs[ends_a + ends_b - self.nb - 1] = 1
        signs[ends_a + ends_b - 1] = 2
        names = _names(int(ids.max(initial=0)) + 1)[signs, ids]
        flat = names.view(np.uint8)
        lengths = np.concatenate([[0], np.cumsum((flat.reshape(-1, 8) > 0).sum(axis=1))])
        ends = lengths[np.cumsum(self.n_a + self.n_b)].tolist()
        flat = flat[flat > 0].tobytes()
        # No sign follows a text's last group.
        return [flat[a:max(a, b - 1)] for a, b in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=4)
def _names(n: int) -> np.ndarray:
    """The numbers below ``n`` followed by a comma, a bar and a semicolon."""
    return np.array([[f"{i}{sign}" for i in range(n)] for sign in ",|;"], dtype="S8")


class Aligner:
    """Two tokenizers, and the parts of texts that they have split."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        # Without special tokens: their strings in a text are plain text.
        plain = {i: b for i, b in vocabulary.pieces.items() if i not in vocabulary.specials.values()}
        self.table = WordTable(dataclasses.replace(vocabulary, pieces=plain, specials={}))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.space = names.index("▁")
        self.bytes = ([plain.get(i, b"") for i in range(max(plain) + 1)],
                      [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)])
        self.lengths = [np.fromiter(map(len, of), dtype=np.int64) for of in self.bytes]
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        # By part: start and length in the arrays of ids and of groups, and whether its bytes came back.
        self.parts = np.zeros((0, 7), dtype=np.int64)
        self.arrays = [np.zeros(0, dtype=np.int32) for _ in range(4)]

    def _kept(self, parts: list[str], ids: tuple[list, list]) -> np.ndarray:
        """Whether the ids of each part give back its bytes in both vocabularies."""
        raw = "".join(parts).encode()
        if all(b"".join(map(of.__getitem__, chain.from_iterable(i))) == raw for of, i in zip(self.bytes, ids)):
            return np.ones(len(parts), dtype=bool)
        return np.array([all(b"".join(map(of.__getitem__, i)) == part.encode() for of, i in zip(self.bytes, pair))
                         for part, *pair in zip(parts, *ids)])

    def _add(self, parts: list[str]) -> None:
        """Align parts that start with a space."""
        a = [ids.tolist() for ids in encode_texts(parts, self.table)]
        # The pieces put a space before a text, unless it is empty.
        b = [ids or [self.space] for ids in self.pieces.encode([p[1:] for p in parts])]
        kept = self._kept(parts, (a, b))
        if not kept.all():
            a, b = ([ids if k else [] for ids, k in zip(side, kept)] for side in (a, b))
        counts = [np.fromiter(map(len, side), dtype=np.int64, count=len(parts)) for side in (a, b)]
        flat = [np.fromiter(chain.from_iterable(side), dtype=np.int32) for side in (a, b)]
        ends = [np.cumsum(of[ids]) for of, ids in zip(self.lengths, flat)]
        cut = np.flatnonzero(shared_cuts(*ends))
        na = np.diff(cut + 1, prepend=0)
        nb = np.diff(np.searchsorted(ends[1], ends[0][cut]) + 1, prepend=0)
        groups = np.diff(np.searchsorted(cut, np.cumsum(counts[0])), prepend=0)
        start = [len(self.arrays[k]) + np.cumsum(n) - n for k, n in enumerate((*counts, groups))]
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.parts = np.concatenate([self.parts, np.stack([start[0], counts[0], start[1], counts[1],
                                                           start[2], groups, kept], axis=1)])
        self.arrays = [np.concatenate([old, new.astype(np.int32)]) for old, new in zip(self.arrays, (*flat, na, nb))]

    def align(self, texts: list[str | None]) -> Aligned:
        """Texts that are null or empty, or whose bytes a tokenizer does not give
        back, have no tokens."""
        if len(self.known) > REMEMBERED:
            self._reset()
        split = [_PART.split(" " + t) if t else [] for t in texts]
        new = {p for parts in split for p in parts if p not in self.known}
        if new:
            self._add(list(new))
        size = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        of = np.repeat(np.arange(len(split)), size)
        part = self.parts[np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=len(of))]
        whole = np.bincount(of, weights=part[:, 6] == 0, minlength=len(split)) == 0
        part, of = part[whole[of]], of[whole[of]]
        a, b, na, nb = (ragged(array, part[:, k], part[:, k + 1]) for array, k in zip(self.arrays, (0, 2, 4, 4)))
        sums = (np.bincount(of, weights=part[:, k], minlength=len(split)).astype(np.int64) for k in (1, 3, 5))
        return Aligned(a, b, na, nb, *sums)


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(vocabulary: Vocabulary, model: bytes) -> Aligner:
    """This process's aligner for two tokenizers; tasks that follow use it again."""
    key = vocabulary.digest + hashlib.sha256(model).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(vocabulary, model)
    return _ALIGNERS[key]


def _map(docs: DataFrame, fn: Callable, schema: str, vocabulary: Vocabulary, model: bytes) -> DataFrame:
    """``fn`` of (doc ids, aligned texts) over all of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                yield fn(some["doc_id"], aligner.align(some["text"].to_pylist()))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _groups(doc_id: pa.Array, batch: Aligned) -> pa.RecordBatch:
    lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(ids))
             for n, ids in ((batch.na, batch.a), (batch.nb, batch.b))]
    ends = pa.array(np.concatenate([[0], np.cumsum(batch.n_groups)]), pa.int32())
    groups = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(lists, names=["a", "b"]))
    return pa.record_batch([doc_id, groups], names=["doc_id", "groups"])


def align(docs: DataFrame, vocabulary: Vocabulary, model: bytes) -> DataFrame:
    """(doc_id, groups) per row of ``docs``: groups (a, b) of the ids that a
    byte-level vocabulary and a piece model give the same stretch of text.

    The byte-level ids are those of the text after a space, which the piece
    model puts there by itself.  Texts that are null or empty, or that a
    tokenizer does not give back byte by byte, have no groups.
    """
    return _map(docs, _groups, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>", vocabulary, model)


def _linked(doc_id: pa.Array, batch: Aligned) -> pa.RecordBatch:
    text, pair, times = batch.links()
    cuts = np.searchsorted(text, np.arange(1, len(doc_id)))
    n_links = np.bincount(text, weights=times, minlength=len(doc_id)).astype(np.int64)
    digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in batch.written()]
    return pa.record_batch([doc_id, *map(pa.array, (batch.n_a, batch.n_b, batch.n_groups, n_links)),
                            pa.array(digests, pa.string()), list_column(np.split(pair, cuts), pa.int64()),
                            list_column(np.split(times.astype(np.int32), cuts), pa.int32())],
                           names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, docs = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
        yield pa.record_batch([pa.array(pair), pa.array(docs)], names=["pair", "docs"])


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, docs, is_best) of the distinct ``pairs`` of each row: how many rows
    hold a pair, and whether no other partner of its first id has more."""
    counts = stored(linked.select("pairs").mapInArrow(_counted, "pair long, docs long")
                    .groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")
    first = F.floor(F.col("pair") / ID_LIMIT)
    # One row per id of the vocabulary.
    best = counts.groupBy(first.alias("a")).agg(F.max("docs").alias("best"))
    return counts.join(best, first == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("best")).alias("is_best"))


def _looked_up(shared) -> Callable:
    """Sums over the frequent pairs of each row; the others are returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, is_best = shared.value
        for batch in batches:
            pair, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch["pairs"].offsets.to_numpy()))
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            at, rest = place[known], np.flatnonzero(~known)
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            for total, value in zip(sums, (is_best[at], docs[at])):
                np.add.at(total, row[known], times[known] * value)
            cuts = np.searchsorted(row[rest], np.arange(1, batch.num_rows))
            yield pa.record_batch([batch["row"], *map(pa.array, sums), list_column(np.split(pair[rest], cuts), pa.int64()),
                                   list_column(np.split(times[rest], cuts), pa.int32())],
                                  names=["row", "n_best", "count_sum", "pairs", "times"])
    return run


def link_usage(linked: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) for (row, pairs, times): how many links no other
    partner of their first id beats, and the sum of the counts of all links."""
    counts = stored(pair_counts(linked), "pairs")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    # At most FREQUENT pairs can each have more than that share of all links.
    top = counts.filter(F.col("docs") > total / FREQUENT).orderBy("pair").toPandas()
    shared = linked.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in top.columns])
    sums = stored(linked.select("row", "pairs", "times").mapInArrow(
        _looked_up(shared), "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "link-sums")
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
            .join(counts, F.col("pairs") == F.col("pair"))
            .select("row", F.expr("if(is_best, times, 0)").cast("long").alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum")))
    return (sums.select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def alignment_profile(docs: DataFrame, vocabulary: Vocabulary, model: bytes) -> DataFrame:
    """Per row of ``docs`` the size of its alignment, a digest of its groups, and
    how usual its links are in the corpus.

    A link is a pair of tokens that share a group, and its count the number of
    rows that link the same two ids.  ``n_best`` counts the links that no other
    partner of their first id beats, ``count_sum`` adds up the counts.
    Texts without groups have zeros and an empty digest.
    """
    linked = stored(_map(docs, _linked, _LINKED, vocabulary, model)
                    .withColumn("row", F.monotonically_increasing_id()), "token-links")
    return (linked.drop("pairs", "times").join(link_usage(linked), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                        pieces: str | None = None) -> DataFrame:
    """The alignment of all documents between two public vocabularies."""
    with open(pieces_path(pieces), "rb") as f:
        model = f.read()
    return alignment_profile(read_table(spark, tables_dir, "documents"), Vocabulary.read(tokenizer), model)
