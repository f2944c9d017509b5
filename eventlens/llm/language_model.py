"""Log-probabilities of whole texts under a smoothed n-gram model of the corpus.

The model is a weighted automaton.  A state is a history of up to ``order - 1``
tokens that the training texts hold.  An arc leads from it for every token seen
there, and a failure arc leads to the next shorter history.  A text is read once
from left to right, carrying the state and adding up the weights of its arcs.

The n-grams of a large corpus fit no single machine, so neighbouring documents
form a block, and each block gets the part of the automaton that its own texts
can reach.  Blocks send every n-gram they hold, with their own count, to be
summed over the corpus; only sums that differ from a block's own count go back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventlens.llm.wordhash import mix, row_bounds, text_buffer, words
from eventlens.session import read_table, ship_package, stored

ORDER = 2
# Documents of a block: their n-grams are one task's working set.
BLOCK = 2048

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_END = _U(0x5851F42D4C957F2D)  # stands for the end of a text
_COUNTS = "gram long, block int, n int, is_word boolean"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Corpus:
    """Totals over the training texts."""

    tokens: int
    types: int
    # After 2 ** ``seen`` tokens, the next one is new with probability ``novel``.
    seen: np.ndarray
    novel: np.ndarray

    def novelty(self, n: np.ndarray) -> np.ndarray:
        """The share of a history's mass, seen ``n`` times, that goes to its failure arc."""
        return np.interp(np.log2(n), self.seen, self.novel)


def _in_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """(block, doc_id, text, held_out); a block is a run of rows of one file.

    Rows that come straight from files have a fixed place there.  Any others
    are written first.
    """
    place = F.hash("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text",
               F.coalesce(held_out, F.lit(False)).alias("held_out")]
    try:
        return docs.select(place.alias("block"), *columns)
    except AnalysisException:
        return stored(docs.select(*columns), "texts").select(place.alias("block"), "doc_id", "text", "held_out")


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts as hashes, an end after each text, and the places of those ends."""
    raw, bounds = text_buffer(texts)
    start, _, hashes = words(raw, bounds)
    ends = row_bounds(start, bounds)[1:]
    return np.insert(hashes, ends, _END), ends + np.arange(len(ends))


def grams_of(tokens: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, the n-gram that ends at every token, and
    whether there is one: the first token of a text follows an end, and nothing before that."""
    grams = [(tokens, np.ones(len(tokens), dtype=bool))]
    inside = np.concatenate([[False], tokens[:-1] != _END])
    for k in range(2, order + 1):
        last, there = grams[-1]
        before = np.concatenate([[_END], last[:-1]])
        there = there if k == 2 else np.concatenate([[False], there[:-1]]) & inside
        grams.append((mix(before * _STEP + tokens + _U(k)), there))
    return grams


@dataclass(frozen=True)
class Grams:
    """The distinct n-grams of one length in some texts, in order of their hashes."""

    names: np.ndarray
    counts: np.ndarray  # in training texts
    which: np.ndarray   # the n-gram that ends at each token
    place: np.ndarray   # a token where each n-gram ends

    @staticmethod
    def of(gram: np.ndarray, there: np.ndarray, training: np.ndarray) -> Grams:
        at = np.flatnonzero(there)
        at = at[np.argsort(gram[at])]
        names = gram[at]
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[:len(names)])
        which = np.zeros(len(gram), dtype=np.int64)
        which[at] = np.repeat(np.arange(len(first)), np.diff(first, append=len(at)))
        counts = np.bincount(which[at], weights=training[at], minlength=len(first)).astype(np.int64)
        return Grams(names[first], counts, which, at[first])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Consecutive rows of one block, also where Spark cuts a batch within it."""
    name, parts = None, []
    for batch in batches:
        block = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if parts and block[a] != name:
                yield name, pa.Table.from_batches(parts)
                parts = []
            name = block[a]
            parts.append(batch.slice(a, b - a))
    if parts:
        yield name, pa.Table.from_batches(parts)


def _counted(order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in _whole_blocks(batches):
            tokens, ends = tokens_of(docs["text"])
            training = np.repeat(~docs["held_out"].to_numpy(), np.diff(ends, prepend=-1))
            for k, (gram, there) in enumerate(grams_of(tokens, order)):
                own = Grams.of(gram, there, training)
                n = len(own.names)
                yield pa.record_batch([pa.array(own.names.view(np.int64)), pa.array(np.full(n, block, dtype=np.int32)),
                                       pa.array(own.counts.astype(np.int32)), pa.array(np.full(n, k == 0))],
                                      names=["gram", "block", "n", "is_word"])
    return run


def ngram_counts(docs: DataFrame, order: int) -> DataFrame:
    """(block, gram, total, once): the counts over all training texts that a
    block cannot know by itself.  ``once`` marks one row of every known word."""
    all_rows = Window.partitionBy("gram").orderBy("block")
    total = F.sum("n").over(all_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    summed = (docs.select("block", "text", "held_out").mapInArrow(_counted(order), _COUNTS)
              .withColumn("total", total).withColumn("place", F.row_number().over(all_rows))
              .withColumn("once", F.expr("is_word and place = 1 and total > 0")))
    return summed.filter("once or total != n").select("block", "gram", "total", "once")


def corpus_totals(counts: DataFrame) -> Corpus:
    """Totals, and how likely a new word is after so many tokens of the corpus.

    Words of about the same count are taken together, so the table of counts
    that is gathered here has a few hundred rows at any size.
    """
    near = F.floor(F.log2("total") * 8)
    rows = (counts.filter("once").groupBy(near).agg(F.sum("total").alias("tokens"), F.count(F.lit(1)).alias("types"))
            .select("tokens", "types").collect())
    tokens, types = (np.array([r[k] for r in rows], dtype=float) for k in (0, 1))
    total = tokens.sum()
    seen = 2.0 ** np.arange(0, 61)
    share = tokens / np.maximum(total, 1)
    novel = np.array([(share * np.exp(m * np.log1p(-np.minimum(share / types, 1 - 1e-12)))).sum() for m in seen])
    # A floor keeps every failure arc open.
    return Corpus(int(total), int(types.sum()), np.log2(seen), np.clip(novel, 1e-9, 1.0))


def _corrected(own: Grams, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The corpus counts of a block's n-grams, from sorted n-grams and counts."""
    names, totals = known
    if not len(names) or not len(own.names):
        return own.counts
    place = np.minimum(np.searchsorted(own.names, names), len(own.names) - 1)
    here = own.names[place] == names
    counts = own.counts.copy()
    counts[place[here]] = totals[here]
    return counts


class Automaton:
    """The arcs that the texts of one block can take.

    A state is a history of known tokens.  Within a text it is given by the
    place and the number of tokens, so arcs are laid out by place: ``arcs[k]`` for
    reading a token after ``k`` others, ``fails[k]`` for giving up the first of ``k``.
    """

    NONE = 1.0  # no such arc; real weights are logarithms of chances

    def __init__(self, grams, training: np.ndarray, known: tuple[np.ndarray, np.ndarray], corpus: Corpus):
        """``known`` are sorted n-grams and their counts where they differ from the block's own."""
        levels = [Grams.of(gram, there, training) for gram, there in grams]
        counts = [_corrected(level, known) for level in levels]
        self.base = np.log10((counts[0] + 0.5) / (corpus.tokens + 0.5 * (corpus.types + 1)))[levels[0].which]
        self.known = counts[0][levels[0].which] > 0
        # A text begins after the end of another one.
        end = int(np.searchsorted(levels[0].names, _END))
        self.top = len(grams) - 1
        self.start = int(self.top > 0 and len(counts[0]) > 0 and counts[0][end] > 0)
        self.arcs, self.fails = [self.base], [np.zeros(len(self.base))]
        chance = 10.0 ** self.base[levels[0].place]
        for k in range(1, len(grams)):
            level, shorter = levels[k], levels[k - 1]
            before = np.concatenate([[end if k == 1 else 0], shorter.which[:-1]])
            seen = np.maximum(counts[k - 1], 1)
            novel = corpus.novelty(seen)
            history = before[level.place]
            chance = ((1 - novel[history]) * counts[k] / seen[history]
                      + novel[history] * chance[shorter.which[level.place]])
            there = grams[k][1]
            arc = np.full(len(there), self.NONE)
            arc[there] = np.where(counts[k] > 0, np.log10(chance), self.NONE)[level.which[there]]
            self.arcs.append(arc)
            self.fails.append(np.log10(novel)[before])

    def read(self, first: int, last: int) -> float:
        """The log10 probability of the text between two places, its end included."""
        arcs, fails = ([x[first:last + 1].tolist() for x in table] for table in (self.arcs, self.fails))
        state, top, total = self.start, self.top, 0.0
        for at, known in enumerate(self.known[first:last + 1].tolist()):
            while arcs[state][at] == self.NONE:
                total += fails[state][at]
                state -= 1
            total += arcs[state][at]
            # The token joins the history, unless no training text holds it.
            state = min(state + 1, top) if known else 0
        return total


def _scored(order: int, corpus: Corpus):
    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, ends = tokens_of(docs["text"])
        held = docs["held_out"].to_numpy()
        lengths = np.diff(ends, prepend=-1)
        gram = counts["gram"].to_numpy().view(np.uint64)
        sorting = np.argsort(gram)
        model = Automaton(grams_of(tokens, order), np.repeat(~held, lengths),
                          (gram[sorting], counts["total"].to_numpy()[sorting]), corpus)
        first = ends + 1 - lengths
        scores = [model.read(a, b) for a, b in zip(first.tolist(), ends.tolist())]
        known = np.add.reduceat(model.known.astype(np.int64), first)
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": lengths.astype(np.int64),
                         "n_known": known, "base_score": np.add.reduceat(model.base, first),
                         "score": np.array(scores)})
    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model learns from all rows for which ``held_out`` is not true.  Tokens are
    words, A-Z lower-cased, and one end per text.  ``n_known`` counts those
    that training texts hold, and ``train_tokens`` all tokens of those texts.  ``base_score``
    takes each token by itself; ``score`` is the log10 probability under the
    model of ``order`` tokens.  A null or empty text is just its end.  Repeated rows count
    and are scored each time; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    placed = _in_blocks(docs, held_out)
    counts = stored(ngram_counts(placed, order), "ngram-counts")
    corpus = corpus_totals(counts)
    # Rows of one block together take less room on their way back.
    answers = counts.select("block", "gram", "total").sortWithinPartitions("block")
    return (placed.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_scored(order, corpus), _SCORES)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out of the model."""
    return score_texts(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
