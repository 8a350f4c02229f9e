"""Second reading of the stream scorer's dead letters.

The scorer takes JSON numbers only. The rules of the scoring service also read
quoted numbers and booleans, so part of the dead letters can still be scored. The
dead-letter output is read as a stream with checkpoints of its own: each letter is
worked off once, and later runs take only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scoring import LogisticTerms
from kestrel.sources.payloads import request_check
from kestrel.streaming import scorer

UNRECOVERED_SCHEMA = (
    "topic string, partition int, offset bigint, source_payload string, reason string, columns array<string>, processed_at timestamp"
)


def read_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter output as a stream, each letter checked by the service's rules."""
    letters = spark.readStream.schema(f"{scorer.DEAD_LETTER_SCHEMA}, valid_text boolean").json(path)
    # What was not UTF-8 has been changed by decoding, and is not read as if it had been sent so.
    text = F.when(F.coalesce("valid_text", F.lit(True)), F.col("source_payload"))
    return request_check(letters.drop("reason").withColumn("_text", text), "_text").drop("_text")


def recovered(checked: DataFrame, model: LogisticTerms, run_id: str, threshold: float) -> DataFrame:
    """Predictions for the letters that can be read, in the form of the scorer's own."""
    return scorer.predictions(checked.withColumn("outcome", F.when(F.col("valid"), "valid")), model, run_id, threshold)


def unrecovered(checked: DataFrame) -> DataFrame:
    """The other letters with their exact fault."""
    rest = checked.filter(~F.col("valid"))
    return rest.select(*scorer.MESSAGE_KEYS, "source_payload", "reason", "columns", F.current_timestamp().alias("processed_at"))
