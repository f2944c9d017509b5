"""Token ids of whole texts from a table of distinct words.

A byte-level BPE tokenizer first cuts a text into words (letters, digits or
signs with the space before them, contractions, runs of white space) and then
encodes each word by itself.  So a text's ids are its words' ids in order, and
each distinct word needs to be encoded once.  The words are cut here in numpy
for many texts at a time.  The merges run in ``tiktoken``, several times faster
than in ``tokenizers``, over the vocabulary of a ``tokenizers`` file; the ids
are the same.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex
import tiktoken
from tokenizers import pre_tokenizers

from eventlens.llm.wordhash import mix

# Characters cut at a time, which bounds the working arrays.
PIECE = 1 << 20
# Distinct words a process remembers before it starts afresh.
REMEMBERED = 400_000

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters are themselves, the rest follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every id, and the special tokens among them."""

    digest: str  # of the file
    pieces: dict[int, bytes]
    specials: dict[str, int]

    @staticmethod
    def read(path: str | None = None) -> Vocabulary:
        """From a ``tokenizers`` file of a byte-level BPE whose ids follow the
        order of its merges."""
        with open(tokenizer_path(path), "rb") as f:
            raw = f.read()
        content = json.loads(raw)
        of = byte_characters()
        specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        pieces = {i: bytes(map(of.__getitem__, t)) for t, i in content["model"]["vocab"].items()
                  if t not in specials}
        return Vocabulary(hashlib.sha256(raw).hexdigest(), pieces | {i: t.encode() for t, i in specials.items()}, specials)


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, digit, white space or other for every code point.

    Libraries follow different versions of Unicode.  Where two of them differ
    on a character, the tokenizer's own cutting decides.
    """
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = [chr(c) for c in range(0x110000)]
    major = np.array([unicodedata.category(c)[0] for c in every])
    kinds[major == "L"], kinds[major == "N"] = _LETTER, _DIGIT
    newer = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_DIGIT, r"\p{N}")):
        newer[[ord(c) for c in regex.findall(pattern, "".join(every))]] = kind
    open_cases = np.flatnonzero(kinds != newer)
    cut = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ends = {end for _, (_, end) in cut.pre_tokenize_str("".join(f"a{every[c]}1" for c in open_cases))}
    for k, c in enumerate(open_cases):
        kinds[c] = _LETTER if 3 * k + 1 not in ends else _DIGIT if 3 * k + 2 not in ends else _OTHER
    # Unicode's White_Space property.
    kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return kinds


@dataclass
class Words:
    """Words of several texts laid end to end in ``text``."""

    text: str
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray     # 64-bit hash of each word
    bounds: np.ndarray  # text i holds the words bounds[i] to bounds[i + 1]


def _marks(text: str, cuts: np.ndarray, specials) -> np.ndarray:
    """Ranges of special tokens that lie within one text; they stay whole."""
    found = []
    for token in specials:
        at = text.find(token)
        while at >= 0:
            if not cuts[at + 1:at + len(token)].any():
                found.append((at, at + len(token)))
                at += len(token)
            else:
                at += 1
            at = text.find(token, at)
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 2)


def cut_words(texts: list[str], specials) -> Words:
    """Cut texts into the words that byte-level BPE encodes one by one."""
    text = "".join(texts)
    lengths = np.cumsum([0, *map(len, texts)])
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = len(code)
    cuts = np.zeros(n + 1, dtype=bool)
    cuts[lengths] = True
    whole = _marks(text, cuts, specials)
    cuts[whole] = True
    kind = _kinds()[code]
    begins = cuts[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]

    space = kind == _SPACE
    # The last white space before a word leaves its run: a space joins the
    # word, any other one stands alone.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~cuts[1:-1]) if n else np.zeros(0, dtype=np.int64)
    begins[last] = True
    joins = last[code[last] == 0x20]
    begins[joins + 1] = False

    # 's 't 'm 'd 're 've 'll after no space and no other sign.
    mark = np.flatnonzero((code[:-1] == 0x27) & begins[:-1] & (kind[1:] == _LETTER) & ~cuts[1:-1]) if n else last
    if len(mark):
        one = code[mark + 1]
        two = np.where(mark + 2 < n, code[np.minimum(mark + 2, n - 1)], 0)
        two[cuts[mark + 2]] = 0
        width = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            width[(one == ord(a)) & (two == ord(b))] = 2
        mark, width = mark[width > 0], width[width > 0]
        begins[mark + 1] = False
        after = mark + 1 + width
        inside = after[after < n]
        begins[inside] = True
        # What follows keeps its own start even if it is a lone white space.
    for a, b in whole:
        begins[a + 1:b] = False
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    up, down = _power(_BASE, n + 1), _power(pow(_BASE, -1, 1 << 64), n + 1)
    sums = np.zeros(n + 1, dtype=_U)
    np.cumsum(mix(code.astype(_U) + _U(1)) * up[:n], out=sums[1:])
    key = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))
    return Words(text, start, end, key, np.searchsorted(start, lengths))


_POWERS: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE * 2), base, dtype=_U)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= PIECE * 2:
            _POWERS[base] = have
    return have


def pieces_of(text: str) -> list[str]:
    """A long text in parts that can be cut into words one by one.

    A part ends before white space that follows something else, where a word
    ends in any case.
    """
    parts, at = [], 0
    while len(text) - at > PIECE:
        end = at + PIECE
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()
                                       and text[end] not in "\x1c\x1d\x1e\x1f"):
            end += 1
        parts.append(text[at:end])
        at = end
    return [*parts, text[at:]]


def grouped(texts: list[str | None]):
    """Consecutive texts of about ``PIECE`` characters: lists of (row, part)."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for part in pieces_of(text or ""):
            if group and size + len(part) > PIECE:
                yield group
                group, size = [], 0
            group.append((row, part))
            size += len(part)
    if group:
        yield group


def ragged(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``flat[start[i]:start[i] + length[i]]`` for every i, end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(start - (ends - length), length)]


class WordTable:
    """The ids of every distinct word met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.specials = vocabulary.specials
        ranks = {b: i for i, b in vocabulary.pieces.items() if i not in self.specials.values()}
        # One word a line: the words are cut already.
        self.lines = tiktoken.Encoding("lines", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.newline = ranks[b"\n"]
        self._reset()

    def _reset(self):
        self.place: dict[int, int] = {}
        self.start = np.zeros(1024, dtype=np.int64)
        self.length = np.zeros(1024, dtype=np.int64)
        self.ids = np.zeros(4096, dtype=np.uint32)
        self.used = 0

    def _add(self, keys: list[int], words: list[str]):
        # Words that hold a line break, and special tokens, go one by one.
        own = {k: [self.specials[w]] if w in self.specials else self.whole.encode_ordinary(w)
               for k, w in enumerate(words) if "\n" in w or w in self.specials}
        for k in own:
            words[k] = ""
        lines = np.array(self.lines.encode_ordinary("\n".join(words) + "\n"), dtype=np.uint32)
        stops = np.flatnonzero(lines == self.newline)
        lengths = np.diff(stops, prepend=-1) - 1
        flat = np.delete(lines, stops)
        if own:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for k, ids in own.items():
                parts[k] = np.array(ids, dtype=np.uint32)
            lengths, flat = np.array(list(map(len, parts))), np.concatenate(parts)
        first, n = len(self.place), len(self.place) + len(keys)
        self.place.update(zip(keys, range(first, n)))
        if n > len(self.start):
            self.start, self.length = (np.resize(x, 2 * n) for x in (self.start, self.length))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.used + len(flat)))
        self.start[first:n] = self.used + np.cumsum(lengths) - lengths
        self.length[first:n] = lengths
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = cut_words(texts, self.specials)
        if not len(words.key):
            return [np.zeros(0, dtype=np.uint32) for _ in texts]
        keys, first, of = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED:
            self._reset()
        names = keys.tolist()
        new = [k for k, name in enumerate(names) if name not in self.place]
        if new:
            self._add([names[k] for k in new],
                      [words.text[words.start[first[k]]:words.end[first[k]]] for k in new])
        place = np.fromiter(map(self.place.__getitem__, names), dtype=np.int64, count=len(names))[of]
        length = self.length[place]
        flat = ragged(self.ids, self.start[place], length)
        ends = np.concatenate([[0], np.cumsum(length)])[words.bounds]
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


_TABLES: dict[str, WordTable] = {}


def word_table(vocabulary: Vocabulary) -> WordTable:
    """This process's table for a vocabulary; tasks that follow use it again."""
    if vocabulary.digest not in _TABLES:
        _TABLES.clear()
        _TABLES[vocabulary.digest] = WordTable(vocabulary)
    return _TABLES[vocabulary.digest]


def encode_texts(texts: list[str | None], table: WordTable) -> list[np.ndarray]:
    """The ids of whole texts; a null text has none."""
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    for group in grouped(texts):
        for (row, _), ids in zip(group, table.encode([part for _, part in group])):
            parts[row].append(ids)
    return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]
