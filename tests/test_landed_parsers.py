"""Landed-file parsing checked against plain Python on made-up files and on
the landed test files."""

import json

import pytest
from pyspark.sql import functions as F

from eventlens.operators import documents as docs


def files_df(spark, items):
    rows = [(i, p, bytearray(b)) for i, (p, b) in enumerate(items)]
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def py_lines(b: bytes):
    t = b.decode("utf-8", errors="replace")
    if t == "":
        return []
    parts = t.split("\n")
    if t.endswith("\n"):
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") and i < len(t.split("\n")) - 1 else p for i, p in enumerate(parts)]


# Made-up message lines, including malformed ones.
JSON_LINES = [
    '{"key": " a b ", "value": 12e5, "number": -2, "int": 3, "array": [1, 2, 3], "map": {"x": 1}}',
    '{key: 1}', '{"a": 1} x', '[1, 2]', '{"int": 1.0}', '{"int": 2147483648}', '{"array": [1, 2.5]}',
    '{"key": 1}', '{"key": "a", "key": "b"}', '   ', '{"value": null, "map": {"a": "s"}}', '{"number": NaN}',
]


# A made-up configuration file, with a tab-indented (invalid) last document.
YAML_TEXT = """# made-up settings
server:
  port: 8080
  hosts:
    - a
    - 'b: c'
  empty:
  flag: yes
---
other: ~
dup: 1
dup: 2
---
bad:
\tindent: 1
"""


def test_yaml_flatten(spark):
    got = docs.flatten_yaml(files_df(spark, [("/c.yml", YAML_TEXT.encode())])).collect()
    rows = sorted((r.doc_index, r.path, r.value, r.is_error) for r in got)
    assert rows == [(0, "server.empty", "", False), (0, "server.flag", "yes", False),
                    (0, "server.hosts[0]", "a", False), (0, "server.hosts[1]", "b: c", False),
                    (0, "server.port", "8080", False), (1, "dup", "2", False), (1, "other", "~", False),
                    (2, None, None, True)]


def test_properties_round_trip():
    pairs = [("a.b", "1"), ("a.c[0]", "x"), ("a.c[1]", "yes"), ("d", "has = sign"), ("e", "")]
    text = docs.render_yaml(pairs)
    rows = docs.flatten_yaml_text(0, text)
    assert sorted((p, v) for _, _, p, v, _ in rows) == sorted(pairs)
    assert docs.render_yaml([("a.b", "1"), ("a.b.c", "2")]) is None
    assert docs.render_yaml([("a", "1"), ("a[0]", "2")]) is None


def test_properties_lists_with_gaps():
    pairs = [("a[0]", "x"), ("a[2]", "y"), ("b[1].c", "z")]
    rows = docs.flatten_yaml_text(0, docs.render_yaml(pairs))
    assert sorted((p, v) for _, _, p, v, _ in rows) == pairs
    assert docs.render_yaml([("b[0]", "1"), ("b.c", "2")]) is None
    assert docs.render_yaml([("a[999999999]", "1")]) is None


def test_yaml_directives_belong_to_the_next_document():
    text = "%YAML 1.1\n# settings\n---\na: 1\n...\n%TAG !e! tag:example.org,2000:\n---\nb: !e!x 2\n---\nc: '%d'\n"
    assert docs.flatten_yaml_text(7, text) == [
        (7, 0, "a", "1", False), (7, 1, "b", "2", False), (7, 2, "c", "%d", False)]


def test_json_export_round_trip(spark, sf001):
    from eventlens.plans.calls import json_record_export
    from eventlens.session import read_table
    exported = {r.call_id: json.loads(r.json) for r in json_record_export(spark, sf001).collect()}
    source = read_table(spark, sf001, "call_logs").collect()
    assert len(exported) == len(source)
    for r in source:
        assert exported[r.call_id] == r.asDict()


@pytest.mark.parametrize("line,malformed", [
    ('{"key":"\\ud800"}', False), ('{"value":1e400}', False), ('{"value":NaN}', True), ('{key:1}', True),
    ('{"key":"a","key":"b"}', False)])
def test_odd_json_lines(spark, line, malformed):
    df = spark.createDataFrame([(line,)], "line string").select(docs.strict_json_object("line").alias("j"))
    parsed = df.select("j", F.try_parse_json("j").alias("v")).select(F.col("v").isNull(), F.col("j").isNull()).first()
    assert tuple(parsed) == (malformed, malformed)
