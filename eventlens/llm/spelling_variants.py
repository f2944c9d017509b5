"""Groups spellings that differ by one character under their common form.

Two words are near if one insertion, deletion or replacement turns one into
the other.  That is so exactly when their common prefix and common suffix
together reach the longer length minus one.  Then one of the two covers half of
the longer word, so only words with an equal half are compared: densely, as
padded matrices of code points, one tile of words against another.  A half that
very many words share is split into blocks, and each pair of blocks is a tile of
its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlens.session import ship_package, stored

# Latin letters; a word is a run of them that nothing extends.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
# A spelling gives way to a near one that is so many times as frequent.
RATIO = 10
# Words of a block, and rows of a tile compared at a time.
BLOCK, ROWS = 4096, 256

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOUND = "word string, n_near long, near_n long, near string"


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of at least ``min_length`` letters, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{min_length},}})"))
    return (docs.select("doc_id", F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word")))


def _tiles(words: DataFrame) -> DataFrame:
    """Rows (longer, by_prefix, left, right, words): words to compare with each
    other, of length ``longer`` or one less, that share a half."""
    size = F.char_length("word")
    # Each word is the longer one of a pair, or one shorter than it.
    halves = (words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
              .select("word", "n", "longer", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_prefix"))
              .withColumn("half", F.expr("if(by_prefix, left(word, longer div 2), right(word, longer div 2))")))
    key = ["longer", "by_prefix", "half"]
    large = (halves.groupBy(*key).count().filter(F.col("count") > BLOCK)
             .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = (halves.join(large, key, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.groupBy(*key, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
            .agg(F.collect_list(F.struct("word", "n", "block")).alias("words"),
                 F.max(F.char_length("word")).alias("reached"))
            # Shorter words alone are compared where they are the longer ones.
            .filter((F.size("words") > 1) & (F.col("reached") == F.col("longer")))
            .select("longer", "by_prefix", "left", "right", "words"))


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, zero-padded on the right and on the left."""
    codes = np.zeros((len(words), width), dtype=np.uint32)
    shifted = np.zeros_like(codes)
    flat = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    at = 0
    for row, word in enumerate(words):
        end = at + len(word)
        codes[row, :len(word)] = flat[at:end]
        shifted[row, width - len(word):] = flat[at:end]
        at = end
    # Small code points in single bytes are compared several times faster.
    kind = np.min_scalar_type(int(codes.max(initial=0)))
    return codes.astype(kind), shifted.astype(kind)


def _common(a: np.ndarray, b: np.ndarray, columns) -> np.ndarray:
    """For every row of ``a`` and of ``b``, how many ``columns`` agree until one differs."""
    same = np.ones((len(a), len(b)), dtype=bool)
    total = np.zeros(same.shape, dtype=np.uint8 if a.shape[1] < 255 else np.uint32)
    for c in columns:
        same &= a[:, c, None] == b[None, :, c]
        if not same.any():
            break
        total += same
    return total


def near_in_tile(words: list[str], blocks: np.ndarray, longer: int, by_prefix: bool, one_block: bool
                 ) -> tuple[np.ndarray, np.ndarray]:
    """All (a, b) such that the words a and b are near and belong to this tile.

    A pair is found in both directions.  Pairs that share the first half are
    left to the tiles by prefix, and pairs within one of two blocks to that
    block's own tile.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    left, right = code_points(words, longer)
    long = np.flatnonzero(lengths == longer)
    found = []
    for at in range(0, len(long), ROWS):
        rows = long[at:at + ROWS]
        prefix = _common(left[rows], left, range(longer))
        suffix = _common(right[rows], right, range(longer - 1, -1, -1))
        near = (prefix.astype(np.int32) + suffix >= longer - 1) & (prefix < longer)
        if not by_prefix:
            near &= prefix < longer // 2
        if not one_block:
            near &= blocks[rows, None] != blocks[None, :]
        a, b = np.nonzero(near)
        found.append((rows[a], b))
    a, b = (np.concatenate(x) for x in zip(*found))
    back = lengths[b] < longer  # pairs of equal length were found from both ends
    return np.concatenate([a, b[back]]), np.concatenate([b, a[back]])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a tile, how many are near it there and the most frequent of them."""
    for batch in batches:
        out: tuple[list, list, list, list] = ([], [], [], [])
        for longer, by_prefix, left, right, items in zip(*(c for c in batch.columns)):
            # From the most frequent word to the rarest: the first near one wins.
            of = sorted(zip((-n for n in items.values.field("n").to_pylist()),
                            items.values.field("word").to_pylist(), items.values.field("block").to_pylist()))
            minus_n, words, blocks = zip(*of)
            a, b = near_in_tile(words, np.array(blocks), longer.as_py(), by_prefix.as_py(), left == right)
            if not len(a):
                continue
            order = np.lexsort((b, a))
            who, first, count = np.unique(a[order], return_index=True, return_counts=True)
            best = b[order][first].tolist()
            out[0].extend(words[k] for k in who.tolist())
            out[1].extend(count.tolist())
            out[2].extend(-minus_n[k] for k in best)
            out[3].extend(words[k] for k in best)
        yield pa.record_batch([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()),
                               pa.array(out[2], pa.int64()), pa.array(out[3], pa.string())],
                              names=["word", "n_near", "near_n", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): forms followed to the last one.

    Each step is ``ratio`` times as frequent as the one before, so chains are
    short; every pass doubles the steps that a word has taken.
    """
    to = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not to.filter("moved").isEmpty():
        step = to.select(F.col("word").alias("root"), F.col("root").alias("next"))
        to = stored(to.join(step, "root", "left")
                    .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                    "word-roots")
    return to.select("word", "root")


def spelling_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per distinct word of the column ``word``.

    Words of fewer than ``min_length`` characters or ``min_count`` rows are
    left out, as are nulls.  ``n`` counts a word's rows and ``n_near`` the words
    near it.  ``form`` is the most frequent near word (of equally frequent ones
    the first in code-point order) if it is at least ``ratio`` times as frequent,
    else null.  ``root`` is where forms lead in the end, the word itself if it
    has none.  An empty table gives an empty one; other columns are ignored.
    """
    ship_package(words.sparkSession)
    counted = stored(words.filter(F.char_length("word") >= min_length).groupBy("word")
                     .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = (_tiles(counted).mapInArrow(_compared, _FOUND)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    wins = -F.col("best.minus_n") >= ratio * F.col("n")
    known = stored(counted.join(near, "word", "left")
                   .select("word", F.when(wins, F.col("best.word")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(wins, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = _roots(known.filter("form is not null"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
