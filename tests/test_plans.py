"""Plan shapes: scoring stays in the JVM, and no unaggregated rows meet in one partition."""

import pytest

from kestrel.operators import split as split_op
from kestrel.operators.validation import trainable_rows


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_split_ranks_no_whole_rows(spark):
    rows = spark.range(500).selectExpr("id AS txn_id", "CAST(id % 9 = 0 AS int) AS Class", "rand(1) AS V1")
    plan = split_op.stratified_split(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Union" not in plan


def test_split_never_gathers_a_class(spark, folder):
    rows = trainable_rows(spark.read.parquet(f"{folder}/card_txns.parquet"))
    plan = physical(split_op.stratified_split(rows))
    assert "SinglePartition" not in plan


def formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)
