"""Quality rules: fixed limits, then a decision list learned from labels.

Every document is measured once (words, symbols, repeated lines and windows,
capitals).  ``learn_rules`` finds conjunctions of thresholds on the measures by
sequential covering.  A rule grows one threshold at a time on two thirds of the
labelled rows and is pruned on the rest, then the rows it covers are set aside
for the next rule.  The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.llm import wordhash
from eventlens.llm.arrow import map_batches
from eventlens.llm.labelled import training_documents
from eventlens.session import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A rule must be this precise on rows that it was not grown on, and cover this many.
PRECISION, SUPPORT, MAX_RULES = 0.95, 10, 12

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
_BLANK = " \t\n\x0b\x0c\r"


def _flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[[ord(c) for c in characters]] = True
    return flags


_SYMBOLS, _MARKS = _flags("#*$%&|<>"), _flags("!?")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LEADS = np.array([b & 0xC0 != 0x80 for b in range(256)])  # bytes that begin a character


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in three-word windows that occur twice or more."""
    if len(hashes) < 4:
        return 0
    _, of, count = np.unique(wordhash.shingles(hashes, 3), return_inverse=True, return_counts=True)
    again = count[of] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def _measured(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, ends, hashes = wordhash.words(raw, bounds, lower=False)
    rows = wordhash.row_bounds(starts, bounds)

    def count(flags: np.ndarray) -> np.ndarray:
        """Bytes with a flag, by row."""
        total = np.concatenate([[0], np.cumsum(flags[raw], dtype=np.int64)])
        return np.diff(total[bounds])

    blanks = _flags(_BLANK)
    columns = [np.diff(rows), count(_LEADS & ~blanks), count(_SYMBOLS),
               [_repeated_lines(t or "") for t in batch["text"].to_pylist()],
               [_repeated_words(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])],
               count(_UPPER), count(_MARKS)]
    return pa.record_batch([*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                           names=[*batch.schema.names, *COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, if present, ``label`` of ``docs`` with the counts of each text.

    A null text counts as empty.
    """
    keep = [c for c in ("doc_id", "text", "label") if c in docs.columns]
    plain = docs.select(*keep).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema),
                        *(f"{c} long" for c in COUNTS)])
    return map_batches(plain, _measured, schema)


def rates(counts, whole=lambda x: x) -> dict:
    """The measures that rules test; the same arithmetic for columns and arrays."""
    words, chars = whole(counts["n_words"]), whole(counts["word_chars"])
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_share": counts["n_repeat_words"] / words,
        "repeated_lines_per_word": counts["n_dup_lines"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "capitals_share": counts["n_upper"] / chars,
        "word_length": counts["word_chars"] / words,
    }


@dataclass(frozen=True)
class Rule:
    """Reject where every (measure, ">=" or "<", threshold) holds."""

    tests: tuple[tuple[str, str, float], ...]

    def covers(self, data: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(data.values()))), dtype=bool)
        for name, sign, at in self.tests:
            hit &= data[name] >= at if sign == ">=" else data[name] < at
        return hit

    def column(self, measures: dict[str, Column]) -> Column:
        hit = F.lit(True)
        for name, sign, at in self.tests:
            hit = hit & (measures[name] >= at if sign == ">=" else measures[name] < at)
        return hit


def _gain(hit: np.ndarray, bad: np.ndarray, before: float) -> float:
    """How much purer the covered rows are, weighted by the bad ones."""
    good = (hit & bad).sum()
    return float(good * (np.log2((good + 1e-9) / max(hit.sum(), 1)) - before)) if good else 0.0


def _grow(data: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    tests: list[tuple[str, str, float]] = []
    hit = np.ones(len(bad), dtype=bool)
    while (hit & ~bad).any() and len(tests) < 4:
        before = np.log2((hit & bad).sum() / hit.sum())
        options = [(name, sign, float(at)) for name, values in data.items()
                   for at in np.unique(np.quantile(values[hit], np.linspace(0.01, 0.99, 40)))
                   for sign in (">=", "<")]
        best = max(options, key=lambda t: _gain(hit & Rule((t,)).covers(data), bad, before))
        new = hit & Rule((best,)).covers(data)
        if _gain(new, bad, before) <= 0 or new.sum() == hit.sum():
            break
        # A sharper threshold on the same side replaces the earlier one.
        tests = [t for t in tests if t[:2] != best[:2]] + [best]
        hit = new
    return Rule(tuple(tests))


def _worth(rule: Rule, data: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = rule.covers(data)
    return ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1) if rule.tests else -1.0


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules for the rows where ``bad`` is true.

    Empty when no precise rule exists, as with very few labels.
    """
    rules: list[Rule] = []
    check = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < MAX_RULES and (left & bad & ~check).sum() >= SUPPORT:
        grown, held = left & ~check, left & check
        rule = _grow({k: v[grown] for k, v in data.items()}, bad[grown])
        apart = {k: v[held] for k, v in data.items()}
        # Prune from the end while that makes the rule no worse on other rows.
        shorter = [Rule(rule.tests[:n]) for n in range(1, len(rule.tests) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, apart, bad[held]))
        hit, seen = rule.covers(data) & left, rule.covers(apart)
        if hit.sum() < SUPPORT or not seen.any() or bad[held][seen].mean() < PRECISION or bad[hit].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fitted_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for documents labelled with quality 0."""
    rows = (measure(training_documents(docs, labels, "quality")).filter(F.col("n_words") > 0)
            .select("doc_id", "label", *COUNTS).toPandas().sort_values(["doc_id", *COUNTS]))
    if rows.empty:
        return []
    data = rates({c: rows[c].to_numpy(dtype=float) for c in COUNTS})
    return learn_rules(data, rows["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows; so null and empty texts fail.  ``rule`` is
    the number of the first learned rule that rejects the document, else null.
    """
    found = measure(docs)
    measures = rates({c: F.col(c) for c in COUNTS}, lambda c: F.greatest(c, F.lit(1)))
    verdict = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(rule.column(measures), F.lit(k)).otherwise(verdict)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (found.withColumn("base_failed", failed).withColumn("rule", verdict)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no limit and no learned rule rejects."""
    plain = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    rejected = judge(plain, fitted_rules(plain, labels)).filter("not kept")
    key = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_text")]
    gone = rejected.select(*key).distinct()
    return (docs.select("*", *key).join(gone, ["_id", "_text"], "left_anti").select(*docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    rules = fitted_rules(docs, read_table(spark, tables_dir, "labels"))
    return judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")
