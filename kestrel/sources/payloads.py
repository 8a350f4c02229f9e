"""JSON bodies of scoring requests and topic messages, typed and checked in Spark.

A body is parsed once with ``from_json`` into ``map<string, variant>``: a
non-object body gives null, keys keep their exact case, and each value keeps
its JSON type (number, string, boolean, null, object, array). Two rule sets
read the same typed map:

* the request rule of the scoring service: quoted numbers and booleans are
  coerced, and the first faulty feature is named;
* the topic rule of the stream scorer: every feature must be a finite JSON
  number, anything else sends the message to the dead letters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.functions.columns import is_finite
from kestrel.sources.uploads import parse_number

NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

# Key of the object that is set behind each text to see where its value ends.
END_KEY = "__end_of_text__"

# Per-feature outcome codes.
OK, NON_NUMERIC, NON_FINITE = 0, 1, 2


def parse_object(text: Column) -> Column:
    """The JSON object as map<string, variant>; null when the text is not exactly one JSON object."""
    # The parser stops at the end of the first value. As one of two array elements, the text must end where its value does.
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":0}}]'))
    parsed = F.from_json(pair, "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    # A lambda binds the parsed pair, so that it is not parsed again for each use.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & F.map_contains_key(F.get(p, F.lit(1)), F.lit(END_KEY)))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _cells(obj: Column, features: Sequence[str]) -> Column:
    """Per feature, in order: has (key present), t (JSON type), raw (variant) and v (double if a JSON number).

    Written once as a lambda over the feature names, so the per-value logic is
    compiled once instead of once per feature.
    """
    names = F.array(*[F.lit(f) for f in features])

    def cell(k: Column) -> Column:
        raw = F.try_element_at(obj, k)
        return F.struct(F.map_contains_key(obj, k).alias("has"), raw.alias("raw"), F.schema_of_variant(raw).alias("t"))

    return F.transform(names, cell)


def _with_number(cells: Column) -> Column:
    def add(c: Column) -> Column:
        num = c["t"].isin(*NUMBER_TYPES) | c["t"].startswith("DECIMAL")
        return c.withField("num", num).withField("v", F.when(num, F.try_variant_get(c["raw"], "$", "double")))

    return F.transform(cells, add)


def typed(df: DataFrame, text: Column, features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Add ``_obj`` (the parsed object) and ``_cells``: per feature has, t, raw, num and v."""
    # The parsed object is the output of a generator (one row in, one row out).
    # A filter on anything derived from it cannot be pushed below a generator,
    # so the optimiser never copies the parse into a pushed-down filter and each
    # body is parsed exactly once.
    out = df.select("*", F.inline(F.array(F.struct(parse_object(text).alias("_obj")))))
    out = out.withColumn("_cells", _cells(F.col("_obj"), features))
    return out.withColumn("_cells", _with_number(F.col("_cells")))


def _coerced(c: Column) -> Column:
    """Request rule for one value as a double: JSON numbers, numeric text, booleans as 1 and 0; else null."""
    return (
        F.when(c["num"], c["v"])
        .when(c["t"] == "BOOLEAN", F.when(F.try_variant_get(c["raw"], "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(c["t"] == "STRING", parse_number(F.try_variant_get(c["raw"], "$", "string")))
    )


def _code(x: Column) -> Column:
    return F.when(x.isNull(), F.lit(NON_NUMERIC)).when(~is_finite(x), F.lit(NON_FINITE)).otherwise(F.lit(OK))


def request_check(df: DataFrame, payload: str = "payload", features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Add ``valid``, ``reason``, ``columns`` and the coerced features (as their own names).

    Reasons, first that applies: malformed (not a JSON object); missing (all
    absent keys listed); non_numeric or non_finite (the first faulty feature in
    order decides); negative_amount. Coerced features are kept only for valid rows.
    """
    names = F.array(*[F.lit(f) for f in features])
    amount = list(features).index(spec.AMOUNT) if spec.AMOUNT in features else None
    t = typed(df, F.col(payload), features)
    t = t.withColumn("_x", F.transform(F.col("_cells"), _coerced))
    t = t.withColumn("_code", F.transform(F.col("_x"), _code))
    t = t.select(
        "*",
        F.filter(names, lambda k: ~F.map_contains_key(F.col("_obj"), k)).alias("_absent"),
        F.array_position(F.transform(F.col("_code"), lambda c: c != OK), True).cast("int").alias("_bad"),
    )
    neg = F.col("_x")[amount] < 0 if amount is not None else F.lit(False)
    reason = (
        F.when(F.col("_obj").isNull(), F.lit("malformed"))
        .when(F.size("_absent") > 0, F.lit("missing"))
        .when(
            F.col("_bad") > 0,
            F.when(F.element_at("_code", F.greatest(F.col("_bad"), F.lit(1))) == NON_NUMERIC, "non_numeric").otherwise(
                "non_finite"
            ),
        )
        .when(neg, F.lit("negative_amount"))
    )
    t = t.withColumn("reason", reason)
    empty = F.array().cast("array<string>")
    columns = (
        F.when(F.col("reason") == "missing", F.col("_absent"))
        .when(F.col("reason").isin("non_numeric", "non_finite"), F.array(F.element_at(names, F.greatest(F.col("_bad"), F.lit(1)))))
        .when(F.col("reason") == "negative_amount", F.array(F.lit(spec.AMOUNT)))
        .otherwise(empty)
    )
    t = t.withColumn("columns", columns).withColumn("valid", F.col("reason").isNull())
    return t.select(
        *df.columns,
        "valid",
        "reason",
        "columns",
        *[F.when(F.col("valid"), F.col("_x")[i]).alias(f) for i, f in enumerate(features)],
    )


def decode_utf8(value: Column) -> Column:
    """Bytes as text, null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


OUTCOMES = ["valid", "non_finite", "not_number", "missing_key", "malformed"]


def _severity(c: Column) -> Column:
    """0 finite number, 1 non-finite number, 2 not a number, 3 key absent."""
    return (
        F.when(~c["has"], F.lit(3))
        .when(~c["num"], F.lit(2))
        .when(~is_finite(c["v"]), F.lit(1))
        .otherwise(F.lit(0))
    )


def message_outcome(df: DataFrame, value: str = "value", features: Sequence[str] = spec.FEATURES) -> DataFrame:
    """Add ``outcome`` (valid, null_value, malformed, missing_key, not_number, non_finite),
    ``source_payload`` (the value as text) and the parsed features for valid messages.

    The outcome reads the parsed cells once: the worst severity over all features.
    """
    raw = F.col(value)
    t = typed(df.withColumn("source_payload", raw.cast("string")), decode_utf8(raw), features)
    worst = F.aggregate(F.col("_cells"), F.lit(0), lambda acc, c: F.greatest(acc, _severity(c)))
    malformed = len(OUTCOMES) - 1
    code = F.when(F.col("_obj").isNull(), F.lit(malformed)).otherwise(F.coalesce(worst, F.lit(malformed)))
    outcome = F.when(raw.isNull() | (F.length(raw) == 0), F.lit("null_value")).otherwise(
        F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), code + 1)
    )
    t = t.withColumn("outcome", outcome)
    return t.select(
        *df.columns,
        "source_payload",
        "outcome",
        *[F.when(F.col("outcome") == "valid", F.col("_cells")[i]["v"]).alias(f) for i, f in enumerate(features)],
    )
