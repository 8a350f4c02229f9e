"""Raw CSV uploads stored one physical line per row: (file_name, line_no, line).

Line 1 of each file is its header. Lines are tokenised with a regular
expression inside Spark (no Python per line): fields are split at commas
outside double quotes, a quoted field loses its quotes and a doubled quote
inside it becomes one. Columns are then matched by header name, so reordered,
extra or quoted header names read the same as the canonical layout.

The header of each file is a one-row-per-file table joined to the data lines
on file_name; adaptive execution broadcasts it when small and splits a hot file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel import spec

# One field: a run of quoted sections (to the next quote, or to the end of an
# unclosed quote) and unquoted non-comma characters, right after a comma. The
# repeats are possessive: they never step back, whatever the length of a field.
FIELD_PATTERN = r',((?:"[^"]*+"?|[^",]++)*+)'
# A decimal or scientific number, or NaN / inf / infinity in any case, with an optional sign.
NUMERIC_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: _unquote_expr(f))


def _unquote_expr(f: Column) -> Column:
    body = F.when((F.length(f) >= 2) & f.endswith('"'), f.substr(F.lit(2), F.length(f) - 2)).otherwise(
        f.substr(F.lit(2), F.length(f))
    )
    return F.when(f.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(f)


def parse_number(text: Column) -> Column:
    """A double from text with surrounding blanks removed; NaN and infinities by name; else null.

    Out-of-range numbers become infinities, as a correctly rounded parse does.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMERIC_TEXT), F.regexp_replace(t, r"^-(?=(?i:nan)$)", "").try_cast("double"))


def parse_label(text: Column) -> Column:
    """The number truncated toward zero as an int; null when not numeric or out of int range."""
    d = parse_number(text)
    ok = ~F.isnan(d) & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(ok, d.cast("int"))


def _lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("line"))


def headers(lines: DataFrame, expected: Sequence[str] = spec.LABELLED_COLUMNS) -> DataFrame:
    """One row per file: header names, and the 1-based position of each expected name (0 if absent).

    data_lines counts the file's lines after line 1. Computed in one aggregate per file.
    """
    agg = _lines(lines).groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )
    names = F.coalesce(split_fields(F.col("_header")), F.array().cast("array<string>"))
    out = agg.select("file_name", names.alias("header"), "data_lines")
    return out.select(
        "*", *[F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in expected]
    )


def upload_headers(lines: DataFrame, expected: Sequence[str] = spec.LABELLED_COLUMNS) -> DataFrame:
    """Each file's header against the expected columns: missing, extra, reordered, usable."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = headers(lines, expected)
    missing = F.filter(exp, lambda x: ~F.array_contains(F.col("header"), x))
    extra = F.filter(F.col("header"), lambda x: ~F.array_contains(exp, x))
    in_header_order = F.filter(F.col("header"), lambda x: F.array_contains(exp, x))
    in_expected_order = F.filter(exp, lambda x: F.array_contains(F.col("header"), x))
    return h.select(
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        (F.array_distinct(in_header_order) != in_expected_order).alias("reordered"),
        F.col("data_lines").cast("long").alias("data_lines"),
        (F.size(missing) == 0).alias("usable"),
    )


def _classified(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    h = headers(lines, expected).drop("data_lines")
    data = _lines(lines).filter(F.col("line_no") > 1)
    joined = data.join(h, "file_name", "left")
    fields = split_fields(F.col("line"))
    usable = F.lit(True)
    for c in expected:
        usable = usable & (F.coalesce(F.col(f"_pos_{c}"), F.lit(0)) > 0)
    expected_n = F.size(F.coalesce(F.col("header"), F.array().cast("array<string>")))
    blank = F.col("line").rlike(r"^\s*$")
    out = joined.select("*", fields.alias("_fields"), usable.alias("_usable"), expected_n.alias("_expected"))
    reason = (
        F.when(~F.col("_usable"), F.lit("missing_columns"))
        .when(blank, F.lit("blank"))
        .when(F.size("_fields") != F.col("_expected"), F.lit("field_count"))
    )
    return out.withColumn("reason", reason)


def csv_ingest(lines: DataFrame, features: Sequence[str] = spec.FEATURES, label: str = spec.LABEL) -> DataFrame:
    """Typed labelled rows from every usable data line, matched by header name."""
    expected = list(features) + [label]
    c = _classified(lines, expected).filter(F.col("reason").isNull())
    cols = [F.element_at("_fields", F.col(f"_pos_{f}")) for f in expected]
    return c.select(
        "file_name",
        "line_no",
        *[parse_number(v).alias(f) for v, f in zip(cols[:-1], features)],
        parse_label(cols[-1]).alias(label),
    )


def csv_bad_lines(lines: DataFrame, expected: Sequence[str] = spec.LABELLED_COLUMNS) -> DataFrame:
    """Data lines that cannot become rows, with the cause and, for field counts, both counts."""
    c = _classified(lines, expected).filter(F.col("reason").isNotNull())
    fc = F.col("reason") == "field_count"
    return c.select(
        "file_name",
        "line_no",
        "reason",
        F.when(fc, F.col("_expected")).cast("int").alias("expected_fields"),
        F.when(fc, F.size("_fields")).cast("int").alias("found_fields"),
    )


def first_rows(rows: DataFrame, n: int = 1000, group: str = "file_name", order: str = "line_no") -> DataFrame:
    """The n rows with the smallest `order` of each group.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before
    the shuffle, so a hot file ships at most n rows per partition.
    """
    w = Window.partitionBy(group).orderBy(order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
