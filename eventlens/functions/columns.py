"""Column helpers: epoch arithmetic, calendar keys, hashing draws, names.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.  Time arithmetic works on
epoch milliseconds with floor semantics, so instants before 1970 and any
session time zone give the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
TWO_POW_32 = 4_294_967_296

__all__ = [
    "col_of", "int_div", "floor_div", "floor_to", "ts_to_ms", "ms_to_ts",
    "utc_date_of_ms", "utc_date_of_ts", "date_key", "month_key", "trunc_mean",
    "md5_draw", "upper_snake", "snake_to_camel", "wildcard_to_regex",
    "wildcard_match", "MS_PER_DAY", "TWO_POW_32",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """SQL ``a div b``: integral division truncating toward zero."""
    b = F.lit(b) if isinstance(b, int) else col_of(b)
    return F.call_function("div", col_of(a), b)


def floor_div(a, b: int) -> Column:
    """Integer division rounding toward negative infinity, exact for longs."""
    a = col_of(a)
    return int_div(a - F.pmod(a, F.lit(b)), b)


def floor_to(a, size: int) -> Column:
    """The largest multiple of ``size`` at or below ``a`` (epoch alignment)."""
    a = col_of(a)
    return a - F.pmod(a, F.lit(size))


def ts_to_ms(ts) -> Column:
    """A timestamp as epoch milliseconds, truncated toward the past."""
    return floor_div(F.unix_micros(col_of(ts)), 1000)


def ms_to_ts(ms) -> Column:
    return F.timestamp_millis(col_of(ms))


def utc_date_of_ms(ms) -> Column:
    """The UTC calendar date holding an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_date_of_ts(ts) -> Column:
    return utc_date_of_ms(ts_to_ms(ts))


def date_key(d) -> Column:
    """A date as the integer yyyyMMdd."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d) -> Column:
    """A date's month as the integer yyyyMM."""
    d = col_of(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def trunc_mean(total, count) -> Column:
    """``total div count`` truncated toward zero; null for an empty group."""
    count = col_of(count)
    return F.when(count > 0, int_div(col_of(total).cast("long"), count.cast("long")))


def md5_draw(text) -> Column:
    """Unsigned integer of the first 8 hex digits of the MD5 of UTF-8 ``text``.

    A reproducible pseudo-random draw in [0, 2**32) that any engine with MD5
    can recompute.
    """
    return F.conv(F.substring(F.md5(col_of(text)), 1, 8), 16, 10).cast("long")


def upper_snake(name) -> Column:
    """camelCase to UPPER_SNAKE: '_' before every A-Z except a first character."""
    return F.upper(F.regexp_replace(col_of(name), r"(?s)(?<=.)([A-Z])", "_$1"))


def snake_to_camel(name) -> Column:
    """Drop every '_' and upper-case the character after it."""
    parts = F.split(col_of(name), "_", -1)
    return F.array_join(
        F.transform(parts, lambda p, i: F.when(
            i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))),
        "")


def wildcard_to_regex(pattern: str) -> str:
    """Translate a '.'/'*' wildcard pattern into an anchored Java regex.

    '.' is any single character (newline included); a character or '.'
    followed by '*' repeats zero or more times; every other character,
    including a '*' with no atom before it, matches itself.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        atom = "." if ch == "." else _java_literal(ch)
        if i + 1 < len(pattern) and pattern[i + 1] == "*":
            out.append(f"(?:{atom})*")
            i += 2
        else:
            out.append(atom)
            i += 1
    return r"(?s)\A" + "".join(out) + r"\z"


def _java_literal(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch
    return ch


def wildcard_match(text, pattern: str) -> Column:
    """True when the whole ``text`` matches ``pattern``; null text is false."""
    return F.coalesce(F.regexp_like(col_of(text), F.lit(wildcard_to_regex(pattern))), F.lit(False))
