"""Allow and block rules for URLs, looked up in a trie.

A rule names a host and the beginning of a path.  It fits that host and all its
subdomains.  The trie follows the host's labels from the last to the first and
then the characters of the path, segment by segment, so the deepest rule found
on the way is the longest match.  The rules are a configured list: the trie is
broadcast and every page is judged where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm.arrow import map_batches
from eventlens.session import read_table

# (verdict, host, beginning of the path)
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


@dataclass
class _Node:
    labels: dict[str, _Node] = field(default_factory=dict)    # next host label
    segments: dict[str, _Node] = field(default_factory=dict)  # next whole path segment
    # Rules that end here: the beginning of the next segment and the verdict.
    ends: list[tuple[str, str, str]] = field(default_factory=list)


class RuleTrie:
    """Longest match over rules: the longer host first, then the longer path."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root = _Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks, not {verdict!r}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends.append((last, verdict, f"{host}{path}"))
            # Of equal rules, a block wins.
            node.ends.sort(key=lambda e: (-len(e[0]), e[1] != "block"))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits."""
        found, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = self._on_path(node, segments) or found
        return found

    @staticmethod
    def _on_path(node: _Node, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            for beginning, verdict, rule in node.ends:
                if segment.startswith(beginning):
                    found = rule, verdict
                    break
            node = node.segments.get(segment)
            if node is None:
                break
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; both empty for a null or one without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((k for c in "?#" if (k := rest.find(c)) >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _judged(batch: pa.RecordBatch, shared, otherwise: str) -> pa.RecordBatch:
    trie = shared.value
    parts = [split_url(u) for u in batch["url"].to_pylist()]
    found = [trie.match(host, path) or (None, otherwise) for host, path in parts]
    columns = [[p[0] for p in parts], [p[1] for p in parts], [f[0] for f in found], [f[1] for f in found]]
    return pa.record_batch([batch["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                           names=["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages``.

    ``rule`` is null where none fits, and the verdict then is ``otherwise``.
    That holds for null and empty URLs and for those without ``://``.
    Repeated rows are judged each; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    return map_batches(pages.select(F.col("page_id").cast("long"), "url"), _judged,
                       "page_id long, host string, path string, rule string, verdict string",
                       shared=shared, otherwise=otherwise)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page judged by ``PAGE_RULES``."""
    return judge_urls(read_table(spark, tables_dir, "pages"), PAGE_RULES)
