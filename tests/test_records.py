"""Row checks, request and message validation, and CSV upload parsing.

Every payload and file line below is made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.operators import validation
from kestrel.sources import payloads, uploads


def base_record(**over):
    rec = {f: 0.0 for f in spec.FEATURES}
    rec["Amount"] = 10.0
    rec.update(over)
    return rec


def labelled(spark, rows):
    cols = ", ".join(f"{f} double" for f in spec.FEATURES)
    return spark.createDataFrame(rows, f"txn_id long, snapshot string, {cols}, Class int")


def row(i, snapshot="s", cls=0, **over):
    rec = base_record(**over)
    return (i, snapshot, *[rec[f] for f in spec.FEATURES], cls)


def test_validate_dataset_basic_cases(spark):
    ok = validation.validate_dataset(spark, labelled(spark, [row(1)]))
    assert [r["failed"] for r in ok.collect()] == [False] * 6
    bad = labelled(spark, [row(1, Amount=-1.0)])
    with pytest.raises(validation.DatasetValidationError) as e:
        validation.validate_dataset(spark, bad)
    assert e.value.check == "negative_amount"
    inf = labelled(spark, [row(1, V1=float("inf")), row(2, V2=None)])
    report = {r["check"]: r for r in validation.validate_dataset(spark, inf, report_only=True).collect()}
    assert report["nulls"]["first_failure"] and report["nulls"]["count"] == 1
    assert report["non_finite"]["count"] == 1 and not report["non_finite"]["first_failure"]


def test_missing_columns_counted(spark):
    df = labelled(spark, [row(1)]).drop("V17")
    report = {r["check"]: r for r in validation.validate_dataset(spark, df, report_only=True).collect()}
    assert report["missing_columns"]["count"] == 1 and report["missing_columns"]["first_failure"]


def test_quarantine_names_first_fault(spark):
    rows = [
        row(1, V1=float("inf"), V2=None),  # null outranks non-finite
        row(2, V3=float("-inf")),
        row(3, Amount=-5.0),
        row(4, cls=2),
        row(5),
        row(5),  # a repeated key is a copy
    ]
    out = {r["txn_id"]: (r["reason"], r["column"]) for r in validation.row_quarantine(labelled(spark, rows)).collect()}
    assert out == {1: ("null", "V2"), 2: ("non_finite", "V3"), 3: ("negative_amount", "Amount"), 4: ("bad_label", "Class")}
    assert validation.trainable_rows(labelled(spark, rows)).count() == 1


def requests(spark, bodies):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "request_id string, payload string")


def test_request_rule_matrix(spark):
    bodies = [
        json.dumps(base_record()),  # valid
        json.dumps({"Amount": 1.0}),  # missing, all listed
        json.dumps(base_record(V3=None)),  # null → non_numeric
        json.dumps(base_record(V2="1.5")),  # quoted number is a number
        json.dumps(base_record(V2=True)),  # boolean counts as 1
        json.dumps(base_record(V1="Infinity", V2="abc")),  # first faulty feature decides
        json.dumps(base_record(Amount=-1.0)),
        json.dumps(base_record(V4={"x": 1})),
        "[1, 2]",
        "not json",
        json.dumps(base_record(V5=" 2.5 ")),
        json.dumps(base_record(extra="ignored")),
        '{"Time": NaN' + json.dumps(base_record())[len('{"Time": 0.0'):],
    ]
    out = {int(r["request_id"]): r for r in payloads.request_check(requests(spark, bodies)).collect()}
    assert out[0]["valid"] and out[0]["columns"] == []
    assert out[1]["reason"] == "missing" and out[1]["columns"] == [f for f in spec.FEATURES if f != "Amount"]
    assert (out[2]["reason"], out[2]["columns"]) == ("non_numeric", ["V3"])
    assert out[3]["valid"] and out[3]["V2"] == 1.5
    assert out[4]["valid"] and out[4]["V2"] == 1.0
    assert (out[5]["reason"], out[5]["columns"]) == ("non_finite", ["V1"])
    assert (out[6]["reason"], out[6]["columns"]) == ("negative_amount", ["Amount"])
    assert out[7]["reason"] == "non_numeric"
    assert out[8]["reason"] == "malformed" and out[9]["reason"] == "malformed"
    assert out[10]["valid"] and out[10]["V5"] == 2.5
    assert out[11]["valid"]
    assert (out[12]["reason"], out[12]["columns"]) == ("non_finite", ["Time"])


def test_topic_rule_matrix(spark):
    good = json.dumps(base_record())
    values = [
        good,
        json.dumps(base_record(V2="1.5")),  # quoted: not a JSON number
        json.dumps(base_record(V2=True)),
        good.replace('"V1": 0.0', '"V1": 1e999'),  # beyond double range
        good.replace('"V1": 0.0', '"V1": NaN'),
        json.dumps({k: v for k, v in base_record().items() if k != "V9"}),
        "",
        None,
        "[1]",
        json.dumps(base_record(Amount=-3.0)),  # negative amounts are scored on the topic
        good.replace('"Time": 0.0', '"Time": 12'),  # integers count
    ]
    df = spark.createDataFrame(
        [(i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)], "offset long, value binary"
    )
    out = {r["offset"]: r["outcome"] for r in payloads.message_outcome(df).collect()}
    assert out == {
        0: "valid",
        1: "not_number",
        2: "not_number",
        3: "non_finite",
        4: "non_finite",
        5: "missing_key",
        6: "null_value",
        7: "null_value",
        8: "malformed",
        9: "valid",
        10: "valid",
    }


def lines(spark, files):
    data = []
    for name, text_lines in files.items():
        for i, l in enumerate(text_lines, start=1):
            data.append((name, i, l))
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


CANON = ",".join(spec.LABELLED_COLUMNS)


def values_line(rec, order, extra=None):
    out = [str(rec[c]) for c in order]
    if extra is not None:
        out.append(extra)
    return ",".join(out)


def test_csv_reads_by_name_and_quotes(spark):
    rec = {**base_record(V1=1.25, Amount=3.5), "Class": 1}
    reordered = list(reversed(spec.LABELLED_COLUMNS))
    files = {
        "a.csv": [CANON, values_line(rec, spec.LABELLED_COLUMNS), "", "1,2,3"],
        "b.csv": [",".join(f'"{c}"' for c in reordered) + "\r", values_line(rec, reordered) + "\r"],
        "c.csv": [CANON + ",note", values_line(rec, spec.LABELLED_COLUMNS, '"says ""hi"", twice"')],
        "d.csv": [CANON.replace("Amount", "amount"), values_line(rec, spec.LABELLED_COLUMNS)],
    }
    df = lines(spark, files)
    got = {(r["file_name"], r["line_no"]): r for r in uploads.csv_ingest(df).collect()}
    assert set(got) == {("a.csv", 2), ("b.csv", 2), ("c.csv", 2)}
    for r in got.values():
        assert (r["V1"], r["Amount"], r["Class"]) == (1.25, 3.5, 1)
    bad = {(r["file_name"], r["line_no"]): r for r in uploads.csv_bad_lines(df).collect()}
    assert bad[("a.csv", 3)]["reason"] == "blank"
    assert (bad[("a.csv", 4)]["reason"], bad[("a.csv", 4)]["expected_fields"], bad[("a.csv", 4)]["found_fields"]) == (
        "field_count",
        31,
        3,
    )
    assert bad[("d.csv", 2)]["reason"] == "missing_columns"
    heads = {r["file_name"]: r for r in uploads.upload_headers(df).collect()}
    assert heads["b.csv"]["reordered"] and heads["b.csv"]["usable"]
    assert heads["c.csv"]["extra"] == ["note"]
    assert heads["d.csv"]["missing"] == ["Amount"] and not heads["d.csv"]["usable"]


def test_number_text_rules(spark):
    texts = [" 1.5 ", "1e999", "-inf", "NaN", "n/a", "", "abc", "1,5", "-0.5", ".5", "Infinity", "-nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(uploads.parse_number(F.col("t"))).collect()]
    assert got[0] == 1.5 and got[1] == float("inf") and got[2] == float("-inf")
    assert got[3] != got[3] and got[11] != got[11]  # NaN
    assert got[4:8] == [None, None, None, None]
    assert got[8:11] == [-0.5, 0.5, float("inf")]
    labels = [r[0] for r in df.select(uploads.parse_label(F.col("t"))).collect()]
    assert labels[0] == 1 and labels[1] is None and labels[8] == 0


def test_csv_files_read_by_header_name(spark, scratch):
    rec = {**base_record(V1=2.5, Amount=7.25), "Class": 1}
    order = list(reversed(spec.LABELLED_COLUMNS)) + ["note"]
    path = f"{scratch}/upload.csv"
    with open(path, "w") as fh:
        fh.write(",".join(order) + "\n")
        fh.write(values_line(rec, order[:-1], '"made up, note"') + "\n")
    from kestrel.sources.csv_files import read_labelled_csv

    row = read_labelled_csv(spark, path).first()
    assert (row["V1"], row["Amount"], row["Class"]) == (2.5, 7.25, 1)
    from kestrel.operators.validation import project_features

    assert project_features(read_labelled_csv(spark, path)).columns == spec.LABELLED_COLUMNS
