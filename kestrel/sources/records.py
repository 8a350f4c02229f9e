"""Publishing labelled rows as topic messages, and writing JSON record sinks.

A message value is a JSON object of exactly the 30 features in feature order;
no label, no id. Numbers are written so that they parse back to the same
double; null stays null, NaN and the infinities are written as NaN, Infinity
and -Infinity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators.ordered import positions


def feature_json(features: Sequence[str] = spec.FEATURES) -> Column:
    """The JSON object text of the features, in order."""
    parts = [
        F.concat(F.lit(f'"{f}": '), F.coalesce(F.col(f).cast("double").cast("string"), F.lit("null")))
        for f in features
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def to_messages(
    txns: DataFrame, key: str = "txn_id", limit: int | None = None, features: Sequence[str] = spec.FEATURES
) -> DataFrame:
    """(seq, txn_id, value): one message per row in key order, seq 1-based, stopping after `limit`."""
    rows = txns.select(key, feature_json(features).alias("value"))
    numbered = positions(rows, [], key, [], name="seq")
    if limit is not None:
        numbered = numbered.filter(F.col("seq") <= limit)
    return numbered.select(F.col("seq").cast("long"), key, "value")


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Append the messages' ``value`` column, in ``seq`` order, to a topic (``fmt="kafka"``) or a folder."""
    out = messages.orderBy("seq").select(F.col("value").cast("string"))
    writer = out.write.format(fmt).options(**dict(options or {}))
    if fmt == "kafka":
        writer.option("topic", target).save()
    else:
        writer.mode("append").save(target)


def json_records(df: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Each row as one JSON record in ``value`` (null fields kept unless asked otherwise)."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(F.to_json(F.struct(*df.columns), opts).alias("value"))
