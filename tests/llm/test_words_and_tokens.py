"""Spelling variants, language model scores and token alignment on small
made-up documents, against brute force."""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import language_model, spelling_variants, token_alignment
from eventlens.llm.wordpieces import Vocabulary, byte_characters, tokenizer_path

DOCS = "doc_id long, text string, word string, block string, pair string"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one  two"), (903, "one  two"), (904, "ONE two "), (905, " "),
       (None, "text without an id"), (906, "é" * 20_000 + " end"), (907, "a ▁ b"), (908, "<|endoftext|> <s> 日本 🙂\r\n  x")]


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in rows], DOCS)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_forms(words):
    n = {w: c for w, c in collections.Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block", [4096, 7])
def test_spellings_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)  # small blocks: one half is split over many tiles
    rnd = random.Random(3)
    words = []
    for base in ["thermometer", "aaaaaaa", "élévation", "señores", "readings"]:
        words += [base] * 300
        for _ in range(25):
            k, c = rnd.randrange(len(base)), rnd.choice("abé")
            words += [rnd.choice([base[:k] + base[k + 1:], base[:k] + c + base[k:], base[:k] + c + base[k + 1:]])] * rnd.choice([1, 2, 3, 30])
    words += ["thermometre"] * 3 + ["thermometrex"] * 2 + [None, "", "short", "x" * 300, "x" * 300, "x" * 299, "x" * 299]
    got = spelling_variants.spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {tuple(r) for r in got.collect()} == expected_forms(words)


def test_spellings_follow_chains(spark):
    words = ["chained"] * 1000 + ["chainedx"] * 100 + ["chainedxy"] * 10 + ["chaindxy"] * 1 + ["chaiedxy"] * 2
    got = {r.word: r.root for r in spelling_variants.spelling_forms(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got["chainedxy"] == got["chainedx"] == got["chained"] == "chained"


def test_runs_of_letters(spark):
    got = spelling_variants.letter_runs(table(spark, ODD + [(1, "Straßenbahn ÀÉÎÕÜabc x1234567 abcdefg-hijklmn")]))
    assert sorted(r.word for r in got.filter("doc_id = 1").collect()) == ["abcdefg", "hijklmn", "straßenbahn", "ÀÉÎÕÜabc"]
    assert spelling_variants.spelling_forms(got.filter("false")).collect() == []


WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = object()


def expected_scores(rows, held, order, corpus):
    texts = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [END] for _, t in rows]
    counts = collections.Counter()
    for text, out in zip(texts, held):
        if not out:
            for k in range(1, order + 1):
                padded = ([END] if k > 1 else []) + text
                counts.update(tuple(padded[i:i + k]) for i in range(len(padded) - k + 1))
    n = sum(c for g, c in counts.items() if len(g) == 1)
    v = sum(len(g) == 1 for g in counts)

    def chance(history, w):
        if not history:
            return (counts[w,] + 0.5) / (n + 0.5 * (v + 1))
        seen = counts[history]
        if not seen:
            return chance(history[1:], w)
        novel = float(corpus.novelty(np.array(seen)))
        return (1 - novel) * counts[(*history, w)] / seen + novel * chance(history[1:], w)

    out = []
    for text in texts:
        base = score = 0.0
        for i, w in enumerate(text):
            history = tuple(([END] + text[:i])[-(order - 1):]) if order > 1 else ()
            base += math.log10(chance((), w))
            score += math.log10(chance(history, w))
        out.append((len(text), sum(counts[w,] > 0 for w in text), n, base, score))
    words = [g[0] for g in counts if len(g) == 1]
    # All chances after a history add up to one, with one more word for all unknown ones.
    if order > 1 and words:
        assert sum(chance((END,), w) for w in [*words, "never seen"]) == pytest.approx(1)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK", 16)
    rnd = random.Random(order)
    rows = [(i, " ".join(rnd.choice("the a cat Dog sat on mat".split()) for _ in range(rnd.randrange(12)))) for i in range(80)]
    rows += [(i, t) for i, t in ODD if i is not None] + [(1, rows[1][1])]
    docs = table(spark, rows)
    found = {}
    real = language_model.corpus_totals
    monkeypatch.setattr(language_model, "corpus_totals", lambda counts: found.setdefault("corpus", real(counts)))
    got = language_model.score_texts(docs, F.col("doc_id") % 3 == 0, order).collect()
    want = expected_scores(rows, [i % 3 == 0 for i, _ in rows], order, found["corpus"])
    key = lambda r: (r[0], r[1:4], round(r[4], 6))
    expected = sorted([(i, *w) for (i, _), w in zip(rows, want)], key=key)
    mine = sorted([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got], key=key)
    assert [r[:4] for r in mine] == [r[:4] for r in expected]
    np.testing.assert_allclose([r[4:] for r in mine], [r[4:] for r in expected], rtol=1e-9)


def test_scores_without_training_texts(spark):
    docs = table(spark, [(1, "a b"), (2, None)])
    assert [(r.n_known, r.train_tokens, r.score) for r in language_model.score_texts(docs, F.lit(True)).collect()] == [(0, 0, 0.0)] * 2
    assert language_model.score_texts(docs.filter("false"), F.lit(False)).collect() == []


def test_cuts_are_the_shared_ends():
    rnd = random.Random(5)
    for _ in range(200):
        a, b = (np.array(sorted(rnd.sample(range(60), rnd.randrange(1, 40)))) for _ in range(2))
        assert a[token_alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert token_alignment.shared_cuts(np.array([], dtype=int), np.array([1])).tolist() == []


def expected_groups(text, a, b, a_bytes, b_bytes):
    if not text:
        return []
    sides = []
    for ids, of in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)):
        if b"".join(of[i] for i in ids) != (" " + text).encode():
            return []
        sides.append(list(zip(itertools.accumulate(len(of[i]) for i in ids), ids)))
    shared = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if low < e <= high] for side in sides) for low, high in zip([0, *shared], shared)]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 5])
def test_alignment_matches_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # few frequent pairs: the others are joined
    a = Tokenizer.from_file(tokenizer_path())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=token_alignment.pieces_path())
    characters = byte_characters()
    a_bytes = {i: bytes(characters.get(c, 0) for c in t) for t, i in a.get_vocab().items()}
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.vocab_size())]
    rnd = random.Random(7)
    rows = [(i, "".join(rnd.choice(["the ", "Thermometer's", "  ", "\n", "123", "é", "ñandú ", "　", "\x1f ", "...", "naïve "])
                        for _ in range(rnd.randrange(30)))) for i in range(60)] + ODD
    groups = {(i, t): expected_groups(t, a, b, a_bytes, b_bytes) for i, t in rows}
    docs = table(spark, rows)
    with open(token_alignment.pieces_path(), "rb") as f:
        model = f.read()
    found = token_alignment.align(docs, Vocabulary.read(), model).collect()
    assert [[(g.a, g.b) for g in r.groups] for r in found] == [groups[row] for row in rows]

    links = [[(x, y) for xs, ys in groups[row] for x in xs for y in ys] for row in rows]
    count = collections.Counter(pair for doc in links for pair in set(doc))
    best = {x: max(n for (x2, _), n in count.items() if x2 == x) for x, _ in count}
    want = []
    for row, doc in zip(rows, links):
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups[row])
        want.append((row[0], sum(len(xs) for xs, _ in groups[row]), sum(len(ys) for _, ys in groups[row]), len(groups[row]),
                     len(doc), sum(count[p] == best[p[0]] for p in doc), sum(count[p] for p in doc),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    got = [tuple(r) for r in token_alignment.alignment_profile(docs, Vocabulary.read(), model).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert token_alignment.alignment_profile(docs.filter("false"), Vocabulary.read(), model).collect() == []
