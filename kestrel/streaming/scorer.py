"""Stream scoring of the transaction topic.

read topic → type and check each message → drop redelivered messages (same topic,
partition, offset), however late either delivery comes → score the valid ones with a
logistic model compiled into one expression → append predictions; send the
rest to a dead-letter output. Each output has its own checkpoint, so a
restart resumes without lost or repeated rows (file sinks commit per batch).

Sources and sinks are named by format: ``kafka`` in production, files (for
example Parquet dumps of a topic) in tests and replays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel import spec
from kestrel.functions.scoring import LogisticTerms, alert
from kestrel.sources.payloads import message_outcome

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, msg_ts timestamp, key binary, value binary"
)
MESSAGE_KEYS = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    fmt: str,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of (topic, partition, offset, msg_ts, key, value)."""
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("msg_ts"), "key", "value")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(MESSAGE_SCHEMA).load(path)


def checked_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each message once, typed and checked: the valid ones, and the rejected ones with their text.

    Deliveries of one message are equal, so they are checked first, and only what an
    output needs is shuffled and remembered. The keys seen so far are kept for good: a
    watermark would bound them, but also lose first deliveries that come late. Use the
    RocksDB state store.
    """
    checked, valid = message_outcome(messages), F.col("outcome") == "valid"
    return (
        checked.filter(valid).select(*MESSAGE_KEYS, "outcome", *spec.FEATURES).dropDuplicates(MESSAGE_KEYS),
        checked.filter(~valid).select(*MESSAGE_KEYS, "outcome", "source_payload", "value").dropDuplicates(MESSAGE_KEYS),
    )


def predictions(checked: DataFrame, model: LogisticTerms, run_id: str, threshold: float) -> DataFrame:
    p = model.probability()
    valid = checked.filter(F.col("outcome") == "valid")
    scored = valid.select(*MESSAGE_KEYS, *spec.FEATURES, p.alias("fraud_probability"))
    return scored.select(
        "*",
        alert(F.col("fraud_probability"), threshold).alias("predicted_class"),
        F.lit(run_id).alias("model_version"),
        F.current_timestamp().alias("processed_at"),
    )


def dead_letters(checked: DataFrame) -> DataFrame:
    """Rejected messages; ``valid_text`` is false if the payload was not UTF-8 and its text is a replacement."""
    return checked.filter(F.col("outcome") != "valid").select(
        *MESSAGE_KEYS,
        "source_payload",
        F.lit(spec.SCHEMA_FAILED).alias("reason"),
        F.current_timestamp().alias("processed_at"),
        F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True)).alias("valid_text"),
    )


def display_columns(pred: DataFrame) -> DataFrame:
    """The console view: six formatted columns; the processing time is written in UTC."""
    zone = pred.sparkSession.conf.get("spark.sql.session.timeZone")
    return pred.select(
        F.col("Time").try_cast("bigint").alias("Time"),
        F.round("Amount", 2).alias("Amount"),
        F.round("fraud_probability", 6).alias("fraud_probability"),
        "predicted_class",
        F.substring("model_version", 1, 16).alias("model_version"),
        F.date_format(F.to_utc_timestamp("processed_at", zone), "yyyy-MM-dd HH:mm:ss").alias("processed_at"),
    )


def start_json_sink(
    df: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append rows as JSON records (null fields kept) to a folder, or to a topic with ``fmt="kafka"``."""
    opts = dict(options or {})
    if fmt == "kafka":
        out = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))
        writer = out.writeStream.format("kafka").option("topic", target).options(**opts)
    else:
        writer = df.writeStream.format(fmt).option("path", target).option("ignoreNullFields", "false").options(**opts)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_console(df: DataFrame, checkpoint: str) -> StreamingQuery:
    return (
        display_columns(df).writeStream.format("console").option("truncate", "false")
        .option("checkpointLocation", checkpoint).outputMode("append").start()
    )


PREDICTION_SCHEMA = (
    "topic string, partition int, offset bigint, "
    + ", ".join(f"{f} double" for f in spec.FEATURES)
    + ", fraud_probability double, predicted_class int, model_version string, processed_at timestamp"
)
DEAD_LETTER_SCHEMA = "topic string, partition int, offset bigint, source_payload string, reason string, processed_at timestamp"
