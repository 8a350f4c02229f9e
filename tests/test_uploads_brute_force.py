"""CSV upload jobs against a plain Python reading of the same lines."""

import math
import re

import pytest

from kestrel import spec
from kestrel.plans import data_jobs

EXPECTED = spec.LABELLED_COLUMNS
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def split_line(line):
    """Split at commas outside double quotes; a quote toggles the quoted state."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if f.startswith('"'):
            body = f[1:-1] if len(f) >= 2 and f.endswith('"') else f[1:]
            f = body.replace('""', '"')
        out.append(f)
    return out


def number(text):
    t = text.strip()
    if NUMBER.fullmatch(t) or t.lower().lstrip("+-") in ("nan", "inf", "infinity"):
        return float(t)
    return None


def label(text):
    x = number(text)
    if x is None or math.isnan(x) or not (-(2**31) - 1 < x < 2**31):
        return None
    return int(x)


def brute(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    rows, bad, heads = {}, {}, {}
    for name, by_no in files.items():
        header = split_line(by_no[1].removesuffix("\r")) if 1 in by_no else []
        missing = [c for c in EXPECTED if c not in header]
        extra = [c for c in header if c not in EXPECTED]
        present = [c for c in header if c in EXPECTED]
        heads[name] = (missing, extra, present != [c for c in EXPECTED if c in header], len(by_no) - (1 in by_no))
        for no, line in by_no.items():
            if no == 1:
                continue
            line = line.removesuffix("\r")
            fields = split_line(line)
            if missing:
                bad[(name, no)] = ("missing_columns", None, None)
            elif line.strip() == "":
                bad[(name, no)] = ("blank", None, None)
            elif len(fields) != len(header):
                bad[(name, no)] = ("field_count", len(header), len(fields))
            else:
                pos = {c: header.index(c) for c in EXPECTED}
                rows[(name, no)] = tuple(number(fields[pos[c]]) for c in spec.FEATURES) + (label(fields[pos["Class"]]),)
    return rows, bad, heads


def same_number(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_csv_jobs_match_python(spark, folder):
    lines = spark.read.parquet(f"{folder}/upload_lines.parquet").collect()
    rows, bad, heads = brute(lines)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in EXPECTED) for r in data_jobs.csv_ingest(spark, folder).collect()}
    assert set(got) == set(rows)
    for k, want in rows.items():
        assert all(same_number(a, b) for a, b in zip(got[k], want)), k
    got_bad = {
        (r["file_name"], r["line_no"]): (r["reason"], r["expected_fields"], r["found_fields"])
        for r in data_jobs.csv_bad_lines(spark, folder).collect()
    }
    assert got_bad == bad
    got_heads = {
        r["file_name"]: (list(r["missing"]), list(r["extra"]), r["reordered"], r["data_lines"])
        for r in data_jobs.upload_headers(spark, folder).collect()
    }
    assert got_heads == heads


def test_first_rows_keeps_smallest_lines(spark, folder):
    ingested = data_jobs.csv_ingest(spark, folder).select("file_name", "line_no").collect()
    keep = {}
    for r in sorted(ingested, key=lambda r: (r["file_name"], r["line_no"])):
        keep.setdefault(r["file_name"], [])
        if len(keep[r["file_name"]]) < 5:
            keep[r["file_name"]].append(r["line_no"])
    got = {}
    for r in data_jobs.first_rows(spark, folder, n=5).select("file_name", "line_no").collect():
        got.setdefault(r["file_name"], []).append(r["line_no"])
    assert {k: sorted(v) for k, v in got.items()} == keep
