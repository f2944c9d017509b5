"""Plain-Python statements of job results, row by row, for jobs whose result
is hard to state in SQL.  Slow but obvious; used on the small test tables."""

from __future__ import annotations

import hashlib
import json
import re
import urllib.parse

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def draw(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def claim_payouts(tables_dir: str) -> list:
    budgets = {b["budget_id"]: b for b in table(tables_dir, "budgets")}
    claims = {c["claim_id"]: c for c in table(tables_dir, "claims")}
    per_budget: dict = {}
    out = []
    for c in claims.values():
        if c["budget_id"] not in budgets:
            out.append((c["claim_id"], c["budget_id"], None, "no_budget", None))
        else:
            per_budget.setdefault(c["budget_id"], []).append(c)
    for bid, cs in per_budget.items():
        b = budgets[bid]
        people, total = b["people"], b["total_cents"]
        valid = people >= 1 and total >= people
        rest = total
        for k, c in enumerate(sorted(cs, key=lambda c: (c["claimed_at"], c["claim_id"])), start=1):
            if not valid:
                out.append((c["claim_id"], bid, k, "invalid_budget", None))
            elif k > people:
                out.append((c["claim_id"], bid, k, "rejected", None))
            else:
                left = people - k + 1
                if left == 1:
                    amount = rest
                else:
                    amount = (draw(f"42:{bid}:{k}") * 2 * rest) // (left * 4294967296)
                    amount = min(max(amount, 1), rest - (left - 1))
                rest -= amount
                out.append((c["claim_id"], bid, k, "paid", amount))
    return out


def decode_uri(uri):
    if uri is None or re.search(r"%(?![0-9A-Fa-f]{2})", uri):
        return None
    raw = urllib.parse.unquote_to_bytes(uri.replace("+", " "))
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def request_screen(tables_dir: str, prefix: str = "/files") -> list:
    seen = {}
    for r in table(tables_dir, "requests"):
        seen[r["request_id"]] = r
    out = []
    for rid, r in seen.items():
        d = decode_uri(r["uri"])
        if r["method"] != "GET":
            status = 405
        elif d is None:
            status = 400
        elif (not d.startswith(prefix) or "/." in d or "./" in d or d.endswith(".")
              or any(ch in d for ch in '<>&"')):
            status = 403
        else:
            status = 200
        out.append((rid, r["method"], status, d if status in (200, 403) else None))
    return out


def files(tables_dir: str, *exts) -> list:
    return [f for f in table(tables_dir, "source_files") if f["path"].endswith(exts)]


def lines_of(content: bytes) -> list:
    t = content.decode("utf-8", errors="replace")
    if t == "":
        return []
    parts = t.split("\n")
    if t.endswith("\n"):
        parts = parts[:-1]
        return [p[:-1] if p.endswith("\r") else p for p in parts]
    return [p[:-1] if p.endswith("\r") else p for p in parts[:-1]] + [parts[-1]]


def text_line_scan(tables_dir: str) -> list:
    return [(f["file_id"], i + 1, ln) for f in files(tables_dir, ".log") for i, ln in enumerate(lines_of(f["content"]))]


def reverse_lines(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".log"):
        ls = lines_of(f["content"])
        out += [(f["file_id"], len(ls) - i, ln) for i, ln in enumerate(ls)]
    return out


def delimited_record_scan(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".dat"):
        pieces = f["content"].split(b"$_")[:-1]
        for i, p in enumerate(pieces):
            out.append((f["file_id"], i + 1, p.decode("utf-8", errors="replace"), len(p), len(p) > 1024))
    return out


def fixed_length_record_scan(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".bin"):
        c = f["content"]
        out += [(f["file_id"], i + 1, c[i * 20:(i + 1) * 20]) for i in range(len(c) // 20)]
    return out


def readme_link_projection(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".md"):
        for i, ln in enumerate(lines_of(f["content"])):
            if ln.startswith("| [") and ln.count("|") >= 3:
                cut = ln.split("|")
                head = "|".join(cut[:3]) + "|"
                out.append((f["file_id"], i + 1, head.replace("(./", "(./archive/")))
    return out


def camel(name: str) -> str:
    parts = name.split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


def column_comment_catalog(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".txt"):
        for i, ln in enumerate(lines_of(f["content"])):
            if not ln.strip():
                continue
            if "," in ln:
                name, comment = ln.split(",", 1)
                name, comment = name.strip(), comment.strip()
            else:
                name, comment = ln.strip(), None
            out.append((f["file_id"], i + 1, name, camel(name), comment))
    return out


def ddl_column_catalog(tables_dir: str) -> list:
    mapping = {"bigint": "bigint", "varchar": "string", "tinyint": "int", "datetime": "timestamp"}
    out = []
    for f in files(tables_dir, ".sql"):
        table_name = None
        for i, ln in enumerate(lines_of(f["content"])):
            s = ln.lstrip()
            if s.startswith("CREATE TABLE"):
                m = re.search(r"`([^`]*)`", ln)
                table_name = m.group(1) if m else ""
                continue
            if s.startswith(")"):
                table_name = None
                continue
            if table_name is not None and s.startswith("`"):
                m = re.match(r"\s*`([^`]*)`\s*([^\s(]*)", ln)
                col, typ = m.group(1), m.group(2).lower()
                cm = re.search(r"COMMENT\s*'([^']*)'", ln)
                out.append((f["file_id"], i + 1, table_name, col, camel(col), typ, mapping.get(typ, "string"),
                            cm.group(1) if cm else None))
    return out


def _int_ok(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31


def json_message_ingest(tables_dir: str) -> list:
    out = []
    for f in files(tables_dir, ".jsonl"):
        for i, ln in enumerate(lines_of(f["content"])):
            if not ln.strip():
                continue
            try:
                obj = json.loads(ln, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                out.append((f["file_id"], i + 1, None, None, None, None, None, None, True))
                continue

            def num(v):
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            k = obj.get("key")
            arr = obj.get("array")
            mp = obj.get("map")
            out.append((f["file_id"], i + 1, k if isinstance(k, str) else None, num(obj.get("value")),
                        num(obj.get("number")), obj.get("int") if _int_ok(obj.get("int")) else None,
                        arr if isinstance(arr, list) and all(_int_ok(x) for x in arr) else None,
                        mp if isinstance(mp, dict) and all(_int_ok(x) for x in mp.values()) else None, False))
    return out


def _flatten(node, prefix, out):
    if isinstance(node, dict):
        for k, v in node.items():
            _flatten(v, f"{prefix}.{k}" if prefix else str(k), out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            _flatten(v, f"{prefix}[{i}]", out)
    else:
        out.append((prefix, "" if node is None else node))


def yaml_files_without_errors(tables_dir: str):
    """(file_id, rows) for YAML files every document of which loads."""
    import yaml
    for f in files(tables_dir, ".yml", ".yaml"):
        text = f["content"].decode("utf-8", errors="replace")
        try:
            docs = list(yaml.load_all(text, Loader=yaml.BaseLoader))
        except yaml.YAMLError:
            continue
        rows = []
        for i, d in enumerate(docs):
            if d is None:
                continue
            leaves = []
            _flatten(d, "", leaves)
            rows += [(f["file_id"], i, p, v, False) for p, v in leaves]
        yield f["file_id"], rows


def json_field_profile(tables_dir: str) -> list:
    stats: dict = {}
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    for f in files(tables_dir, ".jsonl"):
        for ln in lines_of(f["content"]):
            if not ln.strip():
                continue
            try:
                obj = json.loads(ln, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            for k, v in obj.items():
                s = stats.setdefault(k, [0, 0, set()])
                s[0] += 1
                s[1] += v is None
                s[2].add("null" if v is None else kinds[type(v)])
    return [(k, p, n, sorted(ks)) for k, (p, n, ks) in stats.items()]


def properties_pairs(tables_dir: str) -> dict:
    out = {}
    for f in files(tables_dir, ".properties"):
        pairs = {}
        for ln in lines_of(f["content"]):
            s = ln.strip()
            if not s or s.startswith("#") or s.startswith("!"):
                continue
            k, _, v = ln.partition("=")
            pairs[k.strip()] = v.strip()
        out[f["file_id"]] = pairs
    return out


def request_status_daily(tables_dir: str) -> list:
    received = {r["request_id"]: r["received_at"] for r in table(tables_dir, "requests")}
    counts: dict = {}
    for rid, _, status, _ in request_screen(tables_dir):
        key = (received[rid].date(), status)
        counts[key] = counts.get(key, 0) + 1
    return [(d, s, n) for (d, s), n in counts.items()]
