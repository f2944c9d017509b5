"""Corpus operators on small made-up documents, against brute force.

All texts, addresses and numbers here are invented for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from eventlens.llm import (compression_quality, hamming_search, line_dedup, ngram_join, packing, quality_rules,
                           sanitising, toxicity, url_rules, word_encoding)
from eventlens.llm.wordpieces import Vocabulary, tokenizer_path

DOCS = "doc_id long, text string, lang string, tokens string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCS)


def sentences(seed, n, lines=1):
    rnd = random.Random(seed)
    return "\n".join(" ".join(f"w{rnd.randrange(5000)}" for _ in range(n)) for _ in range(lines))


def changed(text, seed, edits):
    words, rnd = text.split(" "), random.Random(seed)
    for k in rnd.sample(range(len(words)), edits):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "ONE two"), (905, "one"),
       (None, "text without an id, long enough for a shingle"), (906, "é" * 50_000 + " end")]


def components(rows):
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if i is not None], 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and name[a] != name[b]:
            low, high = sorted((name[a], name[b]))
            name = {i: low if n == high else n for i, n in name.items()}
    return {(i, len(sets[i]), name[i]) for i in sets}


def test_similarity_components_match_all_pairs(spark):
    base, other = sentences(1, 150), sentences(2, 60)
    rows = [(k, changed(base, k, k % 5)) for k in range(60)]                    # a large family of near copies
    rows += [(100 + k, f"{other} {sentences(k + 50, 12)}") for k in range(40)]  # a passage that many share
    rows += [(200 + k, " ".join(base.split(" ")[:150 - 7 * k])) for k in range(12)]  # cut shorter and shorter
    rows += [(300, sentences(9, 80)), (301, sentences(9, 80)), (302, changed(sentences(9, 80), 5, 1))]
    rows += ODD
    got = ngram_join.similarity_components(table(spark, rows + rows[:3]))
    assert {tuple(r) for r in got.collect()} == components(rows)
    assert got.count() == len(rows) + 3


def test_one_id_with_two_texts_keeps_both_links(spark):
    first, second = sentences(11, 60), sentences(12, 60)
    rows = [(1, first), (1, second), (1, first), (2, changed(first, 1, 1)), (3, changed(second, 2, 1)),
            (4, second), (5, sentences(13, 60))]
    got = ngram_join.similarity_components(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 5)]


def test_pages_from_one_template_match_all_pairs(spark):
    rnd, base, rows = random.Random(7), sentences(21, 100).split(" "), []
    for k in range(260):
        words = list(base)
        for place in (12, 37, 62, 87)[:3 + k % 2]:
            words[place] = f"slot{place}x{rnd.randrange(6 if k % 2 else 40)}"
        rows.append((k, " ".join(words)))
    got = ngram_join.similarity_components(table(spark, rows)).collect()
    assert {tuple(r) for r in got} == components(rows)


def test_copies_are_told_apart_by_id_and_text(spark):
    first, second, third = sentences(31, 60), sentences(32, 60), sentences(33, 60)
    rows = [(1, first), (2, changed(first, 1, 1)), (2, second), (3, third), (3, third), (None, first), (None, first)]
    kept = ngram_join.keep_one_of_each(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "tokens"]
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted(
        [(0, first), (0, first), (1, first), (2, second), (3, third)])


def test_one_document_of_each_group_stays(spark):
    text = sentences(3, 40)
    kept = ngram_join.keep_one_of_each(table(spark, [(2, text), (1, text), (3, sentences(4, 40)), *ODD[:3]]))
    assert {r.doc_id for r in kept.collect()} == {1, 3, 900, 901, 902}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


def test_packing_places_every_id_once(spark, vocabulary):
    rows = [(k, sentences(k, 5 + 37 * k)) for k in range(40)] + ODD
    pieces = [r.asDict() for r in packing.pack(table(spark, rows), vocabulary).collect()]
    by_sequence, by_doc = {}, {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        by_doc.setdefault(p["doc_id"], []).append((p["start"], p["length"], p["doc_tokens"]))
    for parts, total in [(sorted(v), None) for v in by_sequence.values()] + [(sorted(v), v[0][2]) for v in by_doc.values()]:
        at = 0
        for start, length, *_ in parts:
            assert start == at
            at += length
        assert at <= 1024 if total is None else at == total
    assert set(by_doc) == {i for i, _ in rows}


def test_packed_sequences_hold_the_token_ids(spark, vocabulary):
    rows = [(k, sentences(k, 5 + 97 * k)) for k in range(20)] + ODD
    docs = table(spark, rows)
    pieces = packing.pack(docs, vocabulary).orderBy("doc_id", "start").collect()
    got = {}
    for p in pieces:
        assert len(p.ids) == p.length
        got.setdefault(p.doc_id, []).extend(p.ids)
    encoded = word_encoding.decode(word_encoding.encode(docs, vocabulary), vocabulary).collect()
    assert got == {r.doc_id: [*r.ids, packing.END_ID] for r in encoded}


def test_best_fit_decreasing_takes_the_tightest_sequence():
    sequence, offset, made = packing.best_fit_decreasing(np.array([5, 8, 2, 4]), 10)
    assert made == 2 and sequence.tolist() == [1, 0, 0, 1] and offset.tolist() == [0, 0, 8, 5]


def test_encoding_equals_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_path())
    rnd, parts = random.Random(5), ["a", "It", "'s", "'", "'re", " ", "  ", "\n", "7", "!", "é", "中", "　", "🙂",
                                    "<|endoftext|>", "<|end", "\r\n", "\x1c", "ꟊ", "'S"]
    rows = [(k, "".join(rnd.choices(parts, k=rnd.randrange(14)))) for k in range(1500)] + ODD
    got = word_encoding.decode(word_encoding.encode(table(spark, rows), vocabulary), vocabulary).collect()
    expected = {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: list(r.ids) for r in got} == expected
    assert {r.doc_id: r.text for r in got} == {i: whole.decode(x, skip_special_tokens=False) for i, x in expected.items()}


def test_personal_data_by_plain_patterns():
    text = "é mail a.b@x-y.example.org.c_d@z.co or 10.0.0.1.2 and 1.2.3.999, +1 (234) 555-0100, 4111 1111 1111 1111."
    found = {(sanitising.KINDS[k], text[a:b]) for k, a, b in sanitising.entities(text)}
    assert found == {("email", "a.b@x-y.example.org.c"), ("email", "_d@z.co"), ("ip", "10.0.0.1"),
                     ("phone", "+1 (234) 555-0100"), ("card", "4111 1111 1111 1111")}
    assert sanitising.entities("9" * 200_000 + "a" * 200_000) == []


def test_words_that_reveal_an_entity_are_replaced(spark):
    rows = [(k, f"{sentences(k, 9)} Zorblatt writes from k@mail.example {sentences(k + 99, 9)}") for k in range(4)]
    rows += [(10 + k, f"he writes {sentences(k + 500, 30)}") for k in range(60)] + ODD
    got = {r.doc_id: r.text for r in sanitising.redact(table(spark, rows)).collect()}
    assert all("[NAME] writes" in got[k] and "[EMAIL]" in got[k] and "Zorblatt" not in got[k] for k in range(4))
    assert all(got[i] == t for i, t in rows if i is None or i >= 10)


def test_later_copies_of_a_passage_go(spark):
    passage, own = sentences(1, 20, 4), [sentences(k + 10, 30, 2) for k in range(5)]
    rows = [(k, f"{own[k]}\n\n{passage}\n{sentences(k + 90, 8)}") for k in range(5)] + [(7, passage), *ODD]
    cut = line_dedup.remove_repeated_lines(table(spark, rows))
    assert cut.columns == ["doc_id", "text", "lang", "tokens", "n_removed"]
    got = {r.doc_id: (r.text, r.n_removed) for r in cut.collect()}
    assert got[0] == (rows[0][1], 0) and got[7] == ("", 4)
    assert all(got[k] == (f"{own[k]}\n\n{sentences(k + 90, 8)}", 4) for k in range(1, 5))
    assert all(got[i] == (t, 0) for i, t in ODD)


def test_a_name_seen_once_with_an_entity_is_replaced(spark):
    common = "he often writes long letters about the weather and the garden"
    rows = [(k, f"{common} {common}") for k in range(60)]
    rows += [(100, f"Quillibrand {common} {common} to q@mail.example"), (101, f"Ostervane {common}"),
             (102, "SHOUTED OFFERS NOBODY ELSE MAKES r@mail.example"), (103, f"{common} some rare words s@mail.example")]
    got = {r.doc_id: r.text for r in sanitising.redact(table(spark, rows)).collect()}
    # The word "to" is as rare here as the name, but nothing else marks it.
    assert got[100] == f"[NAME] {common} {common} to [EMAIL]"
    assert got[102] == "SHOUTED OFFERS NOBODY ELSE MAKES [EMAIL]" and got[103] == f"{common} some rare words [EMAIL]"
    assert all(got[i] == t for i, t in rows if i not in (100, 102, 103))


def test_repeated_lines_go_without_their_surroundings(spark):
    line, short, own = sentences(41, 30), sentences(42, 9), [sentences(k + 50, 12) for k in range(4)]
    rows = [(1, f"{own[0]}\n{line}\n{short}"), (2, f"{own[1]}\n  {line.replace(' ', '  ')}\r\n{short}\n{own[2]}"),
            (3, line), (4, f"{own[3]} {line}"), (5, f"{sentences(60, 10)}\n{sentences(60, 10)}")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{own[1]}\n{short}\n{own[2]}", 1), 3: ("", 1), 4: (rows[3][1], 0),
                   5: (sentences(60, 10), 1)}


def without_repeats(rows):
    """The words left of each text when every repeated run of 50 is looked up."""
    seen, left = set(), {}
    for i, t in sorted(rows):
        words, gone = t.split(), set()
        for k in range(len(words) - 49):
            run = tuple(words[k:k + 50])
            gone.update(range(k, k + 50) if run in seen else ())
            seen.add(run)
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def test_passages_go_however_lines_are_broken(spark):
    passage = sentences(1, 70).split(" ")
    inside = f"{sentences(2, 9)} {' '.join(passage)} {sentences(3, 9)}"
    wrapped = "\n".join(" ".join(passage[k:k + 7]) for k in range(0, 70, 7))
    rows = [(1, " ".join(passage)), (2, inside), (3, f"own words\n{wrapped}\nand more"),
            (4, f"  {sentences(4, 5)}\t{' '.join(passage[:50])} \n\nend"), (5, " ".join(passage[:49]))]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{sentences(2, 9)} {sentences(3, 9)}", 1), 3: ("own words\nand more", 10),
                   4: (f"  {sentences(4, 5)} \n\nend", 1), 5: (rows[4][1], 0)}


def test_passages_that_only_later_texts_share_go_too(spark):
    long, rnd = sentences(5, 400).split(" "), random.Random(6)
    rows = [(0, " ".join(long[100:180])), (1, " ".join(long)), (2, " ".join(long)), (3, "ha " * 130)]
    for k in range(4, 60):
        a = rnd.randrange(300)
        part = changed(" ".join(long[a:a + rnd.randrange(45, 300)]), k, rnd.randrange(4))
        rows.append((k, f"{sentences(k, 20)}\n{part} {sentences(k + 100, 20)} {part}"))
    got = line_dedup.remove_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: r.text.split() for r in got} == without_repeats(rows)


def test_quality_measures_and_rules(spark):
    good = [(k, sentences(k, 80)) for k in range(90)]
    bad = [(100 + k, " ".join(f"{w}###" for w in sentences(k + 200, 80).split())) for k in range(60)]
    docs = table(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int")
    rules = quality_rules.fitted_rules(docs, labels)
    judged = {r.doc_id: r for r in quality_rules.judge(docs, rules).collect()}
    assert all(judged[i].kept for i, _ in good) and not any(judged[i].kept for i, _ in bad)
    assert judged[900].n_words == 0 and judged[900].base_failed and judged[906].word_chars == 50_003
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == {i for i, _ in good}
    row = quality_rules.judge(table(spark, [(1, "a b c\nx\na b c\n a b c")]), []).first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (10, 1, 9)


def test_scores_learn_their_labels(spark):
    rnd = random.Random(8)
    plain = [sentences(k, 60) for k in range(240)]
    rude = [" ".join(f"snarg{rnd.choice('aeiou')}" if rnd.random() < .1 else w for w in t.split()) for t in plain[:80]]
    noisy = [" | ".join(t.split()) for t in plain[80:160]]
    rows = list(enumerate(rude + noisy + plain[160:]))
    docs = table(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(not 80 <= i < 160), int(i < 80)) for i, _ in rows],
                                   "doc_id long, quality int, toxic int")
    for found, label in ((toxicity.ToxicityModel(docs, labels).score(docs), lambda i: i < 80),
                         (compression_quality.score(docs, compression_quality.fit(docs, labels)),
                          lambda i: not 80 <= i < 160)):
        scores = {r.doc_id: r.score for r in found.collect()}
        assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
        assert sum((scores[i] >= 0.5) == label(i) for i, _ in rows) > 0.95 * len(rows)
    empty = toxicity.ToxicityModel(docs, labels.limit(0))
    assert {r.score for r in empty.score(docs).collect()} == {0.0}


def test_nearest_codes_match_all_distances(spark):
    rnd = random.Random(4)
    vectors = [(k, [rnd.gauss(0, 1) for _ in range(64)], "x") for k in range(300)]
    vectors += [(400 + k, vectors[7][1], "x") for k in range(30)] + [(500, None, "x"), (501, [1.0], "x"), (None, vectors[0][1], "x")]
    codes = hamming_search.binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, code string"))
    got = {}
    for r in hamming_search.nearest_codes(codes.filter("vec_id % 20 = 0"), codes, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    bits = {i: [x > 0 for x in v] for i, v, _ in vectors[:330]}
    for q in (i for i in bits if i % 20 == 0):
        assert got.pop(q) == sorted((sum(a != b for a, b in zip(bits[q], bits[i])), i) for i in bits if i != q)[:5]
    assert not got


@pytest.mark.parametrize("url,expected", [
    ("https://A.Example.ORG/es/1?x=/en/", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("http://x.com/de", ("x.com", "/de", None, "allow")), ("http://x.com?/de/", ("x.com", "", None, "allow")),
    ("x.com/de/", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow"))])
def test_url_rules(url, expected):
    host, path = url_rules.split_url(url)
    found = url_rules.RuleTrie(url_rules.PAGE_RULES).match(host, path) or (None, "allow")
    assert (host, path, *found) == expected


def test_empty_tables(spark, vocabulary):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [ngram_join.similarity_components(docs), packing.pack(docs, vocabulary), sanitising.redact(docs),
               line_dedup.remove_repeated_lines(docs), quality_rules.keep_good(docs, labels),
               word_encoding.encode(docs, vocabulary),
               compression_quality.score(docs, compression_quality.fit(docs, labels)),
               toxicity.ToxicityModel(docs, labels).score(docs)]
    assert [r.count() for r in results] == [0] * len(results)
    codes = hamming_search.binary_codes(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert hamming_search.nearest_codes(codes, codes).count() == 0
