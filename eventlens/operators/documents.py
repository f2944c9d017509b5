"""Documents inside landed files: JSON messages and YAML and properties
configuration.  (Line-based formats such as SQL DDL, column lists and
Markdown tables are plain Spark SQL in :mod:`eventlens.plans.landed`.)

Two steps need a real parser and run as Arrow-batched pandas functions, one file
or one line per call: strict JSON validation (a line must be exactly one
standard JSON object) and YAML documents (PyYAML's ``BaseLoader``, which
keeps every scalar as text).  Typed extraction and all grouping stay in
Spark.
"""

from __future__ import annotations

import json
import sys
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import ship_package

INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Digits of a number and levels of nesting that Spark's JSON parser takes.
PARSER_LIMIT = 1000
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


# ---------------------------------------------------------------- JSON ----

def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def normalize_json_object(text: str | None) -> str | None:
    """The line when it is exactly one standard JSON object, else None.

    The text stays as written, so numbers keep their digits.  An object that
    repeats a name is serialized again, with the last value.  So is one that goes
    beyond what Spark's parser takes, without what lies below the second level.
    """
    if text is None:
        return None
    repeated, beyond = [], []

    def members(pairs):
        found = dict(pairs)
        if len(found) < len(pairs):
            repeated.append(True)
        return found

    def whole(digits):
        if len(digits) < PARSER_LIMIT:
            return int(digits)
        beyond.append(True)
        return _finite_number(digits)

    def fraction(number):
        if len(number) >= PARSER_LIMIT:
            beyond.append(True)
        return _finite_number(number)

    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=members,
                         parse_float=fraction, parse_int=whole)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    if beyond or text.count("[") + text.count("{") >= PARSER_LIMIT:
        return json.dumps({name: _outline(value) for name, value in obj.items()})
    # Escapes keep lone surrogates, which no UTF-8 text can hold.
    return json.dumps(obj) if repeated else text


def _outline(value):
    """A value whose own lists and objects are empty."""
    if isinstance(value, dict):
        return {k: type(v)() if isinstance(v, (dict, list)) else v for k, v in value.items()}
    if isinstance(value, list):
        return [type(v)() if isinstance(v, (dict, list)) else v for v in value]
    return value


def _finite_number(text: str) -> float:
    """A number beyond the range of a double becomes the largest one."""
    return max(-sys.float_info.max, min(sys.float_info.max, float(text)))


@F.pandas_udf(T.StringType())
def strict_json_object(lines: pd.Series) -> pd.Series:
    return lines.map(normalize_json_object)


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant value: null, boolean, number, string, array, object."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), None)
            .when(s == "VOID", "null").when(s == "BOOLEAN", "boolean").when(s == "STRING", "string")
            .when(s.startswith("ARRAY"), "array").when(s.startswith("OBJECT"), "object")
            .otherwise("number"))


def _is_int(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin(*INT_KINDS)
                      & F.try_variant_get(v, "$", "bigint").between(INT_MIN, INT_MAX), F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$['{name}']", "variant")


def typed_message_fields(v: Column) -> list:
    """``key, value, number, int, array, map`` from a parsed JSON object;
    a field of another kind (or with any non-integer element) is null."""
    key, value, number, i, arr, mp = (_field(v, n) for n in ("key", "value", "number", "int", "array", "map"))
    arr_items = F.try_variant_get(arr, "$", "array<variant>")
    map_items = F.try_variant_get(mp, "$", "map<string,variant>")
    return [
        F.when(json_kind(key) == "string", F.variant_get(key, "$", "string")).alias("key"),
        F.when(json_kind(value) == "number", F.variant_get(value, "$", "double")).alias("value"),
        F.when(json_kind(number) == "number", F.variant_get(number, "$", "double")).alias("number"),
        F.when(_is_int(i), F.variant_get(i, "$", "int")).alias("int"),
        F.when((json_kind(arr) == "array") & F.forall(arr_items, _is_int),
               F.transform(arr_items, lambda x: F.variant_get(x, "$", "int"))).alias("array"),
        F.when((json_kind(mp) == "object") & F.forall(F.map_values(map_items), _is_int),
               F.transform_values(map_items, lambda k, x: F.variant_get(x, "$", "int"))).alias("map"),
    ]


def parse_json_lines(lines: DataFrame, keep=("file_id", "line_no")) -> DataFrame:
    """Non-blank lines parsed into typed message columns with ``is_malformed``
    and the normalized variant ``__doc`` for further profiling."""
    ship_package(lines.sparkSession)
    rows = lines.filter(strip_ws(F.col("line")) != "")
    normalized = rows.withColumn("__norm", strict_json_object("line"))
    parsed = normalized.withColumn("__doc", F.try_parse_json("__norm"))
    return parsed.select(*keep, "line", "__doc", *typed_message_fields(F.col("__doc")),
                         F.col("__doc").isNull().alias("is_malformed"))


def field_profile(parsed: DataFrame) -> DataFrame:
    """Per top-level field of well-formed objects: lines present, null count,
    sorted distinct kinds.  One partial aggregate over exploded fields."""
    entries = F.map_entries(F.try_variant_get(F.col("__doc"), "$", "map<string,variant>"))
    exploded = (parsed.filter(~F.col("is_malformed"))
                .select(F.explode(entries).alias("e"))
                .select(F.col("e.key").alias("field"), json_kind(F.col("e.value")).alias("kind")))
    return (exploded.groupBy("field")
            .agg(F.count(F.lit(1)).alias("lines_present"),
                 F.count_if(F.col("kind") == "null").alias("null_count"),
                 F.array_sort(F.collect_set("kind")).alias("kinds")))


# ---------------------------------------------------------------- YAML ----

YAML_ROW = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("doc_index", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_error", T.BooleanType()),
])


def split_yaml_documents(text: str) -> list:
    """Split a YAML stream at '---' lines; an empty preamble before a first
    separator is not a document, and directives belong to the document after
    them."""
    docs, cur = [], []
    for line in text.split("\n"):
        if line.rstrip("\r") == "---" or line.startswith("--- "):
            docs.append("\n".join(cur))
            cur = []
            rest = line[4:] if line.startswith("--- ") else ""
            if rest.strip():
                cur.append(rest)
        else:
            cur.append(line)
    docs.append("\n".join(cur))
    out, header = [], ""
    for i, body in enumerate(docs):
        own, following = _cut_directives(body) if i < len(docs) - 1 else (body, "")
        if i > 0 or len(docs) == 1 or _has_content(own):
            out.append(header + own)
        header = following
    return out


def _cut_directives(body: str) -> tuple:
    """The text without the directives at its end, and these as a header for
    the next document.  They follow the start of the stream or a '...' line."""
    lines = body.split("\n")
    at = len(lines)
    while at and (not lines[at - 1].strip() or lines[at - 1][0] in "%#"):
        at -= 1
    found = [line for line in lines[at:] if line.startswith("%")]
    if not found or (at and lines[at - 1].rstrip() != "..."):
        return body, ""
    return "\n".join(lines[:at]), "\n".join([*found, "---", ""])


def _has_content(body: str) -> bool:
    return any(ln.strip() and not ln.lstrip().startswith("#") for ln in body.split("\n"))


def flatten_tree(node, prefix: str, out: list) -> None:
    if isinstance(node, dict):
        for k, v in node.items():
            flatten_tree(v, f"{prefix}.{k}" if prefix else str(k), out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            flatten_tree(v, f"{prefix}[{i}]", out)
    else:
        out.append((prefix, "" if node is None else str(node)))


def flatten_yaml_text(file_id: int, text: str) -> list:
    import yaml
    rows = []
    for idx, body in enumerate(split_yaml_documents(text)):
        try:
            tree = yaml.load(body, Loader=yaml.BaseLoader)
        except yaml.YAMLError:
            rows.append((file_id, idx, None, None, True))
            continue
        if tree is None:
            continue
        leaves: list = []
        flatten_tree(tree, "", leaves)
        rows.extend((file_id, idx, p, v, False) for p, v in leaves)
    return rows


def _flatten_batches(batches):
    for pdf in batches:
        rows = []
        for fid, text in zip(pdf["file_id"], pdf["text"]):
            rows.extend(flatten_yaml_text(int(fid), text or ""))
        yield pd.DataFrame(rows, columns=[f.name for f in YAML_ROW.fields])


def flatten_yaml(files: DataFrame) -> DataFrame:
    """One row per scalar leaf of every YAML document of every file."""
    from eventlens.sources.landed import utf8_text
    ship_package(files.sparkSession)
    texts = files.select("file_id", utf8_text("content").alias("text"))
    return texts.mapInPandas(_flatten_batches, YAML_ROW)


# ----------------------------------------------------------- properties ----

_SEGMENT_INDEX = re.compile(r"^(.*?)((?:\[\d+\])*)$")


def _path_parts(key: str) -> list:
    parts = []
    for seg in key.split("."):
        m = _SEGMENT_INDEX.match(seg)
        name, idx = m.group(1), m.group(2)
        parts.append(name)
        for n in re.findall(r"\[(\d+)\]", idx):
            parts.append(int(n))
    return parts


class _Conflict(Exception):
    pass


class _Gap(int):
    """So many items that are missing from a list."""


# Bytes of a document: Spark cannot hold a text of twice that size.
LARGEST_TEXT = 1 << 30


def build_tree(pairs) -> dict:
    """Nested mappings (and lists for ``name[i]``) from dotted key-value pairs;
    raises when a key is both a leaf and a parent, or has both list items and
    named parts.  Items missing from a list stand as one :class:`_Gap`."""
    root: dict = {}
    for key, value in pairs:
        parts = _path_parts(key)
        node = root
        for j, part in enumerate(parts):
            last = j == len(parts) - 1
            if last:
                if part in node:
                    raise _Conflict(key)
                node[part] = value
            else:
                child = node.get(part)
                if child is None:
                    child = {}
                    node[part] = child
                elif not isinstance(child, dict):
                    raise _Conflict(key)
                node = child
    return _lists(root)


def _lists(node):
    if not isinstance(node, dict):
        return node
    indexes = [k for k in node if isinstance(k, int)]
    if not indexes:
        return {k: _lists(v) for k, v in node.items()}
    if len(indexes) < len(node):
        raise _Conflict(indexes[0])
    items, end = [], 0
    for i in sorted(indexes):
        items += [_Gap(i - end)] * (i > end) + [_lists(node[i])]
        end = i + 1
    return items


def _quoted_dumper():
    import yaml

    class QuotedDumper(yaml.SafeDumper):
        """Writes every string double-quoted, so characters YAML treats as
        line breaks or indicators are escaped and read back unchanged."""

    QuotedDumper.add_representer(
        str, lambda dumper, s: dumper.represent_scalar("tag:yaml.org,2002:str", s, style='"'))
    # The only text without quotes.
    QuotedDumper.add_representer(_Gap, lambda dumper, n: dumper.represent_scalar("tag:yaml.org,2002:int", f"{int(n)}"))
    return QuotedDumper


def _fill(gap: re.Match) -> str:
    """Missing items as empty mappings, which hold no value."""
    before = gap[1]
    return f"{before}- {{}}" + f"\n{' ' * len(before)}- {{}}" * (int(gap[2]) - 1)


def render_yaml(pairs) -> str | None:
    """The YAML document of the pairs, or None if they contradict each other or
    a list is too long for any text."""
    import yaml
    try:
        tree = build_tree(pairs)
    except _Conflict:
        return None
    text = yaml.dump(tree, Dumper=_quoted_dumper(), default_flow_style=False, allow_unicode=True,
                     sort_keys=False, width=1 << 30)
    gaps = re.compile(r"^(.*)- (\d+)$", re.MULTILINE)
    if sum(int(n) * (len(before) + 5) for before, n in gaps.findall(text)) > LARGEST_TEXT:
        return None
    return gaps.sub(_fill, text)


@F.pandas_udf(T.StringType())
def render_yaml_udf(pairs: pd.Series) -> pd.Series:
    return pairs.map(lambda ps: render_yaml([(p["key"], p["value"]) for p in ps]))


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")
