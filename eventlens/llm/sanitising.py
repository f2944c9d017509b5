"""Personal data in texts, and the words around it that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.
Each value found is a protected entity.  A word can reveal an entity without
being part of it, such as a rare name that only ever stands next to one address.
The corpus says how strongly: with document counts c over N documents, word t
discloses the share

    PMI(t, e) / IC(e) = log(N c(t, e) / (c(t) c(e))) / log(N / c(e))

of the information in entity e.  Only words within ``NEAR`` words of the entity
are considered.  Words at or above ``DISCLOSURE`` are spans as well, wherever they
stand in those documents.  When texts are redacted, entities are replaced by their
kind, and such words by a general term.

A rare word that stood beside an entity once has a full share, but that is weak
evidence: most such words are ordinary ones.  So one sighting is enough only for a
word written like a name, with one capital letter in front.  Any other word must have been seen
in ``SURROUNDINGS`` different surroundings, so copies of one text do not count twice.

Counts cover every document.  They are added up within each task before they are
shuffled.  An entity brings only the words near it, so long lists of addresses and
entities that a large share of all documents hold cost each document a few rows.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import wordhash
from eventlens.llm.arrow import list_column, map_batches
from eventlens.session import read_table, stored

KINDS = ["email", "ip", "card", "phone", "term"]
DISCLOSURE = 0.9
NEAR, SURROUNDINGS = 24, 3

_LOCAL, _LABEL = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
# Possessive repeats and the look-behind keep long runs of digits or letters linear.
_EMAIL = re.compile(rf"{_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++")
_EMAIL_FROM_START = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str):
    at = 0
    while True:
        # Right after a match, the next one may begin within the same run.
        found = (at and _EMAIL.match(text, at)) or _EMAIL_FROM_START.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def _is_ip(value: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in value.split("."))


def _is_card(value: str) -> bool:
    digits = _NO_DIGIT.sub("", value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NO_DIGIT.sub("", value)) <= 15


def entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the entities in a text, by kind and then place.

    Matches of a kind do not overlap; those of different kinds may.
    """
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            if kind < 3 or "+" in text:
                found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end in characters, and hash, of every word."""
    raw, bounds = wordhash.text_buffer(pa.array([text]))
    starts, ends, hashes = wordhash.words(raw, bounds)
    place = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return place[starts], place[ends], hashes.view(np.int64)


def _covered(starts: np.ndarray, ends: np.ndarray, spans) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The words that each span touches, as first and end, and which words none touches."""
    bounds = [(int(np.searchsorted(ends, a, side="right")), int(np.searchsorted(starts, b))) for _, a, b in spans]
    free = np.ones(len(starts), dtype=bool)
    for a, b in bounds:
        free[a:b] = False
    return bounds, free


def _sightings(text: str, found: list[tuple[int, int, int]], names: np.ndarray) -> list[np.ndarray]:
    """Entity, word, its surroundings and whether it is written like a name, once
    for each entity and word near it."""
    starts, ends, hashes = _word_places(text)
    bounds, free = _covered(starts, ends, found)
    near = [np.arange(max(0, a - NEAR), min(len(hashes), b + NEAR)) for a, b in bounds]
    at, entity = np.concatenate(near), np.repeat(names, [len(k) for k in near])
    at, entity = at[free[at]], entity[free[at]]
    places = np.unique(at)
    capital = np.array([text[a].isupper() and not text[a + 1:a + 2].isupper() for a in starts[places]], dtype=bool)
    named = np.isin(hashes[at], hashes[places[capital]])
    around = np.concatenate([[0], hashes, [0]]).view(np.uint64)
    around = wordhash.mix(wordhash.mix(around[at]) + around[at + 2]).view(np.int64)
    pair = wordhash.mix(wordhash.mix(entity.view(np.uint64)) + hashes[at].view(np.uint64))
    _, once = np.unique(pair, return_index=True)
    return [entity[once], hashes[at][once], around[once], named[once].astype(np.int64)]


_SEEN = ("near", "word", "around", "named")


def _scanned(batch: pa.RecordBatch, keep_texts: bool) -> pa.RecordBatch:
    texts, columns = [], {c: [] for c in ("kind", "start", "end", "entity", *_SEEN)}
    for text in batch["text"].to_pylist():
        found = entities(text or "")
        texts.append(text if found or keep_texts else None)
        names = np.array([_name(k, text[a:b]) for k, a, b in found], dtype=np.int64)
        spans = np.array(found, dtype=np.int64).reshape(-1, 3).T
        seen = _sightings(text, found, names) if found else [names] * len(_SEEN)
        for name, values in zip(columns, [*spans, names, *seen]):
            columns[name].append(values)
    return pa.record_batch(
        [batch["row"], pa.array(texts, pa.string()), *(list_column(c, pa.int64()) for c in columns.values())],
        names=["row", "text", *columns])


def _name(kind: int, value: str) -> int:
    """Hash of an entity; numbers are the same however they are written."""
    plain = value.lower() if kind < 2 else _NO_DIGIT.sub("", value)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{plain}".encode(), digest_size=8).digest(), "little", signed=True)


def _document_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, _, hashes = wordhash.words(raw, bounds)
    rows = wordhash.row_bounds(starts, bounds)
    each = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    terms, count = np.unique(np.concatenate(each), return_counts=True)
    return pa.record_batch([pa.array(terms.view(np.int64)), pa.array(count)], names=["term", "n"])


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(id, terms): the words that disclose an entity of each document."""
    holders = (found.select(F.explode(F.array_distinct("entity")).alias("entity"))
               .groupBy("entity").agg(F.count("*").alias("c_e")))
    seen = (found.select("id", F.explode(F.arrays_zip(*_SEEN)).alias("x"))
            .select("id", F.col("x.near").alias("entity"), F.col("x.word").alias("term"), "x.around", "x.named"))
    pairs = (seen.groupBy("entity", "term", "around").agg(F.count("*").alias("n"), F.max("named").alias("named"))
             .groupBy("entity", "term").agg(F.sum("n").alias("c_te"), F.count("*").alias("surroundings"),
                                            F.max("named").alias("named"))
             .filter((F.col("named") == 1) | (F.col("surroundings") >= SURROUNDINGS)))
    counts = (map_batches(docs.select("text"), _document_counts, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("c_t")))
    total = F.lit(float(max(docs.count(), 1)))
    share = (F.log(total * F.col("c_te") / (F.col("c_t") * F.col("c_e")))
             / F.greatest(F.log(total / F.col("c_e")), F.lit(1e-9)))
    telling = counts.join(pairs.join(holders, "entity"), "term").filter(share >= DISCLOSURE).select("entity", "term")
    # Each document lists its own words only, however many disclose an entity elsewhere.
    return seen.join(telling, ["entity", "term"]).groupBy("id").agg(F.collect_set("term").alias("terms"))


def find_spans(docs: DataFrame, keep_texts: bool = True) -> DataFrame:
    """(row, text, kind, start, end, terms) per row of ``docs``.

    ``row`` holds the other columns.  ``kind``, ``start`` and ``end`` list the
    entities, as characters with the end exclusive; ``terms`` the hashes of the
    words that reveal them.  Without ``keep_texts``, texts without an entity
    are null.  A null text holds nothing.
    """
    row = F.struct(*(F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns))
    work = docs.select(row.alias("row"), "text")
    lists = ", ".join(f"{c} array<long>" for c in ("kind", "start", "end", "entity", *_SEEN))
    found = stored(map_batches(work, _scanned, f"row {work.schema['row'].dataType.simpleString()}, text string, "
                                               f"{lists}", keep_texts=keep_texts)
                   .withColumn("id", F.monotonically_increasing_id()), "entities")
    some = found.filter(F.size("entity") > 0)
    terms = revealing_terms(docs, some.select("id", "entity", *_SEEN))
    return found.join(terms, "id", "left").select("row", "text", "kind", "start", "end", "terms")


def _all_spans(text, kinds, starts, ends, terms) -> list[tuple[int, int, int]]:
    """Entities, then revealing words that are not part of one."""
    spans = list(zip(kinds, starts, ends))
    if terms:
        first, last, hashes = _word_places(text)
        _, free = _covered(first, last, spans)
        spans += [(4, int(first[k]), int(last[k])) for k in np.flatnonzero(np.isin(hashes, terms) & free)]
    return spans


_LISTS = ("text", "kind", "start", "end", "terms")


def _listed(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, base, every = [], [], []
    for values in zip(*(batch[c].to_pylist() for c in _LISTS)):
        spans = _all_spans(*values)
        written = [f"{KINDS[k]}:{a}:{b}" for k, a, b in spans]
        n = len(values[1])
        counts.append([values[1].count(k) for k in range(4)])
        base.append(hashlib.sha256(",".join(written[:n]).encode()).hexdigest())
        every.append(",".join(written))
    ids = batch["row"].field(batch["row"].type.get_field_index("doc_id"))
    return pa.record_batch([ids, *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(base), pa.array(every)],
                           names=["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"])


def _general(word: str) -> str:
    """What stands for a revealing word: its kind of word, no more."""
    return "[CODE]" if _DIGIT.search(word) else "[NAME]" if word[:1].isupper() else "[TERM]"


def _redacted(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = []
    for values in zip(*(batch[c].to_pylist() for c in _LISTS)):
        text, parts, at = values[0], [], 0
        for a, b, kind in sorted((a, b, k) for k, a, b in _all_spans(*values)):
            if a >= at:
                parts += [text[at:a], _general(text[a:b]) if kind == 4 else f"[{KINDS[kind].upper()}]"]
            at = max(at, b)
        texts.append("".join([*parts, text[at:]]) if parts else text)
    return pa.record_batch([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that reveal it replaced in ``text``."""
    found = find_spans(docs)
    clean = map_batches(found, _redacted, f"row {found.schema['row'].dataType.simpleString()}, text string")
    return clean.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_texts=False)
    return map_batches(found, _listed, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS[:4])
                       + ", base_sha256 string, spans string")
