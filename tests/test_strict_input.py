"""Bodies that are almost JSON, and CSV lines that are hard to split. All values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import validation
from kestrel.operators.ordered import positions
from kestrel.sources.payloads import parse_object
from kestrel.sources.uploads import split_fields, strip_cr


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


@pytest.mark.parametrize("text", ['{"a":1}', ' {"a":1}\n', '{"a":{"b":[1]}}'])
def test_objects_are_read(spark, text):
    assert one(spark, text, parse_object) is not None


@pytest.mark.parametrize(
    "text", ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", "[1]", "", '{"a":1}]', "3", '{"a":1', "null", None]
)
def test_anything_else_is_no_object(spark, text):
    assert one(spark, text, parse_object) is None


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,b", ["a", "b"]),
        ("", [""]),
        (",,", ["", "", ""]),
        ('1,"abc,', ["1", "abc,"]),
        ('"x,y",2,', ["x,y", "2", ""]),
        ("x" * 100_000 + ",1", ["x" * 100_000, "1"]),
    ],
)
def test_fields_of_a_line(spark, line, fields):
    assert one(spark, line, split_fields) == fields


def test_one_carriage_return_is_removed(spark):
    assert one(spark, "a\r\r", strip_cr) == "a\r"


def test_large_ids_keep_their_order(spark):
    ids = [2**60 + i for i in (5, 3, 1, 4, 2)]
    rows = positions(spark.createDataFrame([(i,) for i in ids], "id bigint"), [], "id", []).collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["position"])] == sorted(ids)


def test_nulls_in_text_columns_count(spark):
    rows = spark.createDataFrame([(None, 1.0, 0)], "Time string, Amount double, Class int")
    report = validation.validate_dataset(spark, rows, features=["Time", "Amount"], report_only=True)
    assert {r["check"]: r["count"] for r in report.collect()}["nulls"] == 1
    with pytest.raises(validation.DatasetValidationError):
        validation.validate_dataset(spark, rows, features=["Time", "Amount"])
