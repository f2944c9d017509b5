"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D.  UTF-8 never
uses those bytes inside a character, so the text is cut without decoding it.
The hash of a word is a polynomial over its bytes.  One running sum over the
buffer gives the polynomial of every word at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: bounds the working arrays (about 40 bytes per byte).
SLICE = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {flag: _byte_values(flag) for flag in (False, True)}
_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE + 1), base, dtype=_U)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n > SLICE + 1:
            return have
        _POWERS[name] = have
    return have


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds in them.

    A null row is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    return raw, bounds - bounds[0]


def words(raw: np.ndarray, bounds: np.ndarray, lower: bool = True
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; no word crosses a row's bounds."""
    cuts = np.zeros(len(raw) + 1, dtype=bool)
    cuts[bounds] = True
    parts, at = [], 0
    while at < len(raw):
        end = _slice_end(raw, cuts, at)
        parts.append(_slice_words(raw[at:end], cuts[at:end], at, lower))
        at = end
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0, dtype=_U)
    return tuple(np.concatenate(p) for p in zip(*parts))


def _slice_end(raw: np.ndarray, cuts: np.ndarray, at: int) -> int:
    """A slice ends between words: at the last such place, or the next one."""
    end = at + SLICE
    if end >= len(raw):
        return len(raw)
    near = raw[end - 4096:end]
    free = np.flatnonzero(~_IS_WORD[near] | cuts[end - 4096:end])
    if len(free) and end - 4096 + free[-1] > at:
        return int(end - 4096 + free[-1])
    while end < len(raw):
        ahead = slice(end, end + SLICE)
        free = np.flatnonzero(~_IS_WORD[raw[ahead]] | cuts[:-1][ahead])
        if len(free):
            return int(end + free[0])
        end += SLICE
    return len(raw)


def _slice_words(raw, cuts, offset, lower):
    inside = _IS_WORD[raw]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    begins = inside & (~before | cuts)
    # A word ends where the next byte is outside or begins another word.
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(raw) + 1, dtype=_U)
    np.cumsum(_VALUES[lower][raw] * _powers("up", _BASE, len(raw))[:len(raw)], out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    h = (sums[end] - sums[start]) * _powers("down", inverse, len(raw))[start]
    return start + offset, end + offset, mix(h + (end - start).astype(_U))


def row_bounds(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Row i holds the words ``result[i]`` to ``result[i + 1]``."""
    return np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order, repeats kept.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.full(n - width + 1, width, dtype=_U)
    for k in range(width):
        total = total * _U(_BASE) + hashes[k:n - width + 1 + k]
    return mix(total)


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words ``starts[i]`` to ``ends[i]`` of one text, whatever the lengths."""
    sums = np.zeros(len(hashes) + 1, dtype=_U)
    np.cumsum(hashes * _powers("up", _BASE, len(hashes))[:len(hashes)], out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    h = (sums[ends] - sums[starts]) * _powers("down", inverse, len(hashes))[starts]
    return mix(h + (ends - starts).astype(_U))
