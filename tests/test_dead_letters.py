"""Recovery of dead letters over a small topic; all messages and the model are made up for the test."""

import json
import math

from kestrel import spec
from kestrel.plans import stream_jobs
from kestrel.streaming import scorer

GOOD = {f: 0.5 for f in spec.FEATURES}
RUN = "run_id string, job_id string, candidate string, started_at timestamp, threshold double"


def message(offset, value):
    raw = json.dumps(value).encode() if isinstance(value, dict) else value
    return "cards", 0, offset, None, None, raw


def tables(spark, folder, messages, mode="append"):
    spark.createDataFrame(messages, scorer.MESSAGE_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/txn_messages.parquet")


def test_letters_are_recovered_once(spark, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/out"
    terms = [("r1", "intercept", None, None, -1.0), *[("r1", f, 0.0, 1.0, 0.1) for f in spec.FEATURES]]
    spark.createDataFrame(terms, "run_id string, term string, center double, scale double, weight double").write.parquet(f"{folder}/model_terms.parquet")
    spark.createDataFrame([("r1", "j", spec.LOGISTIC, None, 0.6)], RUN).write.parquet(f"{folder}/model_runs.parquet")
    letters = {
        1: {**GOOD, "V1": " 2.5 "},
        2: {**GOOD, "V2": True, "Amount": "0"},
        3: {k: v for k, v in GOOD.items() if k not in ("V3", "Time")},
        4: {**GOOD, "V4": "n/a", "V5": None},
        5: {**GOOD, "V6": "inf"},
        6: {**GOOD, "V7": "1", "Amount": -1},
        7: b"",
        8: None,
        # Readable but for one byte in a field that is not needed.
        9: json.dumps({**GOOD, "V8": "1", "channel": "?"}).encode().replace(b"?", b"\xff"),
        # The same character sent as proper text.
        10: json.dumps({**GOOD, "V8": "1", "channel": "�"}, ensure_ascii=False).encode(),
        11: b"[1]",
    }
    sent = [message(0, GOOD), *[message(i, v) for i, v in letters.items()]]
    tables(spark, folder, [*sent, sent[1]])
    got = {r.offset: r for r in stream_jobs.dead_letter_recovery(spark, folder, out=out).collect()}
    faults = {i: (r.reason, r.columns) for i, r in got.items()}
    assert faults == {
        1: (None, []), 2: (None, []), 10: (None, []), 3: ("missing", ["Time", "V3"]), 4: ("non_numeric", ["V4"]),
        5: ("non_finite", ["V6"]), 6: ("negative_amount", ["Amount"]), **{i: ("malformed", []) for i in (7, 8, 9, 11)},
    }
    for i, total in ((1, 29 * 0.5 + 2.5), (2, 28 * 0.5 + 1), (10, 29 * 0.5 + 1)):
        p = 1 / (1 + math.exp(1 - total / 10))
        assert math.isclose(got[i].fraud_probability, p, rel_tol=1e-12)
        assert (got[i].recovered, got[i].predicted_class, got[i].model_version) == (True, int(p >= 0.6), "r1")
    assert all((r.recovered, r.fraud_probability, r.predicted_class, r.model_version) == (False, None, None, None) for i, r in got.items() if faults[i][0])

    # A second run appends nothing; a new letter is the only one that a third run works off.
    assert stream_jobs.dead_letter_recovery(spark, folder, out=out).count() == len(letters)
    tables(spark, folder, [message(12, {**GOOD, "V1": "1"})])
    assert stream_jobs.dead_letter_recovery(spark, folder, out=out).count() == len(letters) + 1
    predictions = stream_jobs.prediction_output(spark, out).select("offset").toPandas()["offset"]
    assert sorted(predictions) == [0, 1, 2, 10, 12]


def test_no_dead_letters(spark, data_root, scratch):
    tables(spark, scratch, [message(0, GOOD)])
    for name in ("model_terms", "model_runs"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert stream_jobs.dead_letter_recovery(spark, scratch).count() == 0
