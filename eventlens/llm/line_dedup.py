"""Removal of lines and passages that earlier texts already hold, by winnowing.

A line of ``LINE_WORDS`` words or more that equals an earlier line is cut, whatever
the space between its words.  Copies are often wrapped differently or changed in
places, so longer runs of words are also found where no line matches.

A passage is a run of ``PASSAGE_WORDS`` words, wherever lines begin or end.  One
that stands at an earlier place of the corpus, by ``doc_id`` and then word, is
cut, so every word that goes has an earlier copy that stays.

Listing all passages would take a row for each word.  Instead every passage has
an anchor: of its runs of ``GRAM_WORDS`` words, the one with the smallest hash.
Neighbouring passages mostly share their anchor and form one span.

1. Equal spans are found by hash.  All but the first are cut whole.  Inside a
   copied text nearly all spans are equal.
2. Where a copy begins or ends, spans with the same anchor differ.  Equal
   passages have equal anchors, so only the passages of such spans are listed,
   one span of each kind, and again all but the first are cut.
3. A line too short to hold a passage is a span with an anchor of its own.

No pairs of documents are listed, so a passage in very many of them costs a few
rows for each.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import wordhash
from eventlens.llm.arrow import list_column, map_batches
from eventlens.session import read_table, stored

GRAM_WORDS, PASSAGE_WORDS = 25, 50
LINE_WORDS = 10
# Words looked at together: bounds the working arrays.
GROUP_WORDS = 1 << 18

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The hashes of each text's words."""
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, _, hashes = wordhash.words(raw, bounds, lower=False)
    rows = wordhash.row_bounds(starts, bounds)
    return [hashes[a:b] for a, b in zip(rows[:-1], rows[1:])]


def _window_lows(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from windows of doubling width."""
    lows, have = grams, 1
    while have < width:
        step = min(have, width - have)
        lows = np.minimum(lows[:-step], lows[step:])
        have += step
    return lows


def spans(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor's hash of each span; text i has the words
    ``rows[i]`` to ``rows[i + 1]``."""
    if len(hashes) < PASSAGE_WORDS:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64)
    at = np.arange(len(hashes) - GRAM_WORDS + 1)
    grams = wordhash.runs(hashes, at, at + GRAM_WORDS)
    lows = _window_lows(grams, PASSAGE_WORDS - GRAM_WORDS + 1)
    # The anchor is the leftmost smallest run: it changes with a smaller one, or once it is passed.
    new = np.ones(len(lows) + 1, dtype=bool)
    new[1:-1] = (lows[1:] != lows[:-1]) | (grams[:len(lows) - 1] == lows[:-1])
    new[rows[:-1][rows[:-1] < len(new)]] = True
    stop = np.repeat(rows[1:], np.diff(rows))[:len(lows)]
    first = np.flatnonzero(new[:-1] & (at[:len(lows)] + PASSAGE_WORDS <= stop))
    end = np.minimum(np.append(first[1:], len(hashes)) + PASSAGE_WORDS - 1, stop[first])
    return first, end, lows[first]


def lines(line: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line that is long enough to count but holds no
    passage; ``line`` numbers the line of each word."""
    new = np.diff(line, prepend=-1) != 0
    new[rows[:-1][rows[:-1] < len(line)]] = True
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(line))[:len(first)]
    some = (end - first >= LINE_WORDS) & (end - first < PASSAGE_WORDS)
    return first[some], end[some]


def _groups(rows: np.ndarray):
    """Bounds of neighbouring texts with ``GROUP_WORDS`` words together, or of one longer text."""
    a = 0
    while a < len(rows) - 1:
        b = max(a + 1, int(np.searchsorted(rows, rows[a] + GROUP_WORDS, "right")) - 1)
        yield a, b
        a = b


def _span_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Spans and lines of each text, many texts at a time."""
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, _, hashes = wordhash.words(raw, bounds, lower=False)
    line = np.searchsorted(np.flatnonzero(raw == ord("\n")), starts)
    every = wordhash.row_bounds(starts, bounds)
    sizes, columns = [], []
    for a, b in _groups(every):
        rows, mine = every[a:b + 1] - every[a], slice(every[a], every[b])
        first, end, anchor = spans(hashes[mine], rows)
        line_first, line_end = lines(line[mine], rows)
        at, end = np.concatenate([first, line_first]), np.concatenate([end, line_end])
        found = wordhash.runs(hashes[mine], at, end)
        anchor = np.concatenate([anchor, wordhash.mix(found[len(first):])])
        order = np.argsort(at, kind="stable")
        text = np.searchsorted(rows, at[order], "right") - 1
        sizes.append(np.bincount(text, minlength=b - a))
        columns.append((at[order] - rows[text], end[order] - rows[text], found[order].view(np.int64),
                        anchor[order].view(np.int64)))
    ends = pa.array(np.cumsum(np.concatenate([[0], *sizes])), pa.int32())
    return pa.record_batch([batch["key"], *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), pa.int64()))
                                            for c in zip(*columns))],
                           names=["key", "at", "end", "hash", "anchor"])


def _passage_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The passages of the spans from ``at`` to ``end``."""
    places, found = [], []
    for k, hashes in enumerate(_texts(batch)):
        bounds = zip(batch["at"][k].as_py(), batch["end"][k].as_py())
        at = np.concatenate([np.arange(a, b - PASSAGE_WORDS + 1) for a, b in bounds])
        places.append(at)
        found.append(wordhash.runs(hashes, at, at + PASSAGE_WORDS).view(np.int64))
    return pa.record_batch([batch["key"], *(list_column(c, pa.int64()) for c in (places, found))],
                           names=["key", "at", "hash"])


_KEY = "struct<doc_id:bigint,name:bigint>"


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with equal ``doc_id`` and text are one document."""
    return docs.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("name"))))


def _exploded(lists: DataFrame, *columns: str) -> DataFrame:
    return (lists.select("key", F.explode(F.arrays_zip(*columns)).alias("x"))
            .select("key", *(F.col("x")[c].alias(c) for c in columns)))


def _later(places: DataFrame) -> DataFrame:
    """``places`` (key, at, hash, ...) without the first of each hash."""
    # Stored, so that the join can split the places of a frequent hash over tasks.
    first = stored(places.groupBy("hash").agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("hash", "first"), "first-places")
    return places.join(first, "hash").filter(F.struct("key", "at") != F.col("first"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """(key, at, end): for each document with later copies of lines or passages, the
    words that these take, as lists of first words and ends."""
    plain = _keyed(docs.select("doc_id", "text")).select("key", "text").filter("key is not null")
    every = stored(map_batches(plain, _span_rows, f"key {_KEY}, at array<long>, end array<long>, "
                                                  "hash array<long>, anchor array<long>")
                   .filter(F.size("at") > 0), "spans")
    # Most anchors stand in one place only, and their spans need no further look.
    shared = stored(_exploded(every, "hash", "anchor").groupBy("anchor")
                    .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n"))
                    .filter("n > 1").select("anchor", (F.col("low") < F.col("high")).alias("differ")), "anchors")
    places = stored(_exploded(every, "at", "end", "hash", "anchor").join(shared, "anchor")
                    .select("key", "at", "end", "hash", "differ"), "shared-spans")
    whole = stored(_later(places).select("key", "at", "end"), "repeated-spans")
    unsettled = stored(places.filter("differ").groupBy("hash").agg(F.min(F.struct("key", "at", "end")).alias("first"))
                       .select("first.*").groupBy("key").agg(F.collect_list(F.struct("at", "end")).alias("x"))
                       .select("key", F.col("x.at").alias("at"), F.col("x.end").alias("end")), "unsettled-spans")
    passages = stored(map_batches(plain.join(unsettled, "key"), _passage_rows,
                                  f"key {_KEY}, at array<long>, hash array<long>"), "passages")
    single = _later(_exploded(passages, "at", "hash")).select("key", "at", (F.col("at") + PASSAGE_WORDS).alias("end"))
    # A set, since repeated rows give the same words.
    return (whole.unionByName(single).groupBy("key").agg(F.collect_set(F.struct("at", "end")).alias("x"))
            .select("key", F.col("x.at").alias("at"), F.col("x.end").alias("end")))


def _cut_line(line: str, words: list[tuple[int, int]], gone: np.ndarray) -> str:
    """``line`` without the words ``gone`` and the space that each run of them leaves."""
    parts, at = [], 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    for a, b in zip(edges[::2], edges[1::2]):
        if b < len(words):
            cut = words[a][0], words[b][0]
        else:
            cut = words[a - 1][1], words[-1][1]
        parts.append(line[at:cut[0]])
        at = cut[1]
    return "".join([*parts, line[at:]])


def _cut(text: str, starts: list[int], ends: list[int]) -> tuple[str, int]:
    """``text`` without some of its words, and the number of lines that lost any."""
    gone = np.zeros(max(ends) + 1, dtype=np.int64)
    np.add.at(gone, starts, 1)
    np.add.at(gone, ends, -1)
    gone = np.cumsum(gone) > 0
    before, last = [0, *np.cumsum(gone).tolist()], len(gone)
    left, number, changed, some = [], 0, 0, False
    for line in text.split("\n"):
        n = len(_WORD.findall(line))
        lost = before[min(number + n, last)] - before[min(number, last)]
        changed += lost > 0
        if 0 < lost < n:
            mine = np.zeros(n, dtype=bool)
            known = gone[number:number + n]
            mine[:len(known)] = known
            line = _cut_line(line, [m.span() for m in _WORD.finditer(line)], mine)
        if lost < n or not n:
            left.append(line)
            some = some or n > 0
        number += n
    return "\n".join(left) if some else "", changed


def _without(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts without the words from ``at`` to ``end``."""
    cut = [_cut(text, at, end) if at else (text, 0)
           for text, at, end in zip(*(batch[c].to_pylist() for c in ("text", "at", "end")))]
    return pa.record_batch([batch["row"], pa.array([t for t, _ in cut], pa.string()),
                            pa.array([n for _, n in cut], pa.int64())], names=["row", "text", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the later copies of lines and passages cut out of ``text``, and
    ``n_removed``, the number of lines cut, whole or in part.

    A document that is one whole copy keeps an empty text.  Null and empty
    texts and rows without ``doc_id`` stay as they are.  Repeated rows are one
    document and get the same text.  Blank lines stay.  All columns are kept.
    """
    gone = stored(repeated_words(docs), "repeated-words")
    row = F.struct(*(F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns))
    # The other columns travel as one value, so none can clash with these.
    work = _keyed(docs.select("doc_id", "text", row.alias("row"))).join(gone, "key", "left")
    cut = map_batches(work.select("row", "text", "at", "end"), _without,
                      f"row {work.schema['row'].dataType.simpleString()}, text string, n_removed long")
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "text")
