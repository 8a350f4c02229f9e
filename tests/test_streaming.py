"""Streams equal batch results across micro-batches and restarts."""

import pandas as pd
from pyspark.sql import functions as F

from kestrel import spec
from kestrel.plans import monitoring_jobs, stream_jobs
from kestrel.streaming import scorer


def split_table(spark, source, parts, order, newest_first=False):
    """A table cut into `parts` chunks in `order` (the order messages arrive in)."""
    df = spark.read.parquet(source)
    pdf = df.toPandas().sort_values(order, ascending=not newest_first).reset_index(drop=True)
    size = -(-len(pdf) // parts)
    return [spark.createDataFrame(pdf.iloc[i * size : (i + 1) * size], df.schema) for i in range(parts)]


def land(chunks, target, start=0):
    """Write chunks as new files of a landing folder, as a topic dump grows."""
    for i, chunk in enumerate(chunks, start=start):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{target}/part={i:03d}")


def test_stream_scoring_survives_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    chunks = split_table(spark, f"{folder}/txn_messages.parquet", 4, ["msg_ts", "partition", "offset"], newest_first=True)
    # Every file after the first also repeats messages of the one before it.
    chunks = [chunks[0], *(new.union(old.limit(20)) for old, new in zip(chunks, chunks[1:], strict=False))]
    src, out = f"{scratch}/topic", f"{scratch}/out"
    # The first run sees two files; the restart finds two more and resumes from the checkpoints.
    land(chunks[:2], src)
    stream_jobs.run_scorer(spark, folder, out=out, source_path=f"{src}/part=*", max_files_per_trigger=1)
    land(chunks[2:], src, start=2)
    stream_jobs.run_scorer(spark, folder, out=out, source_path=f"{src}/part=*", max_files_per_trigger=1)
    pred = spark.read.schema(stream_jobs.scorer.PREDICTION_SCHEMA).json(f"{out}/predictions")
    dead = spark.read.schema(stream_jobs.scorer.DEAD_LETTER_SCHEMA).json(f"{out}/dead_letters")
    keys = ["topic", "partition", "offset"]
    distinct = spark.read.parquet(f"{folder}/txn_messages.parquet").select(*keys).distinct().count()
    assert pred.select(*keys).distinct().count() == pred.count()
    assert dead.select(*keys).distinct().count() == dead.count()
    assert pred.count() + dead.count() == distinct
    assert pred.join(dead, keys).count() == 0
    assert set(dead.select("reason").distinct().toPandas()["reason"]) == {spec.SCHEMA_FAILED}


def test_stream_drift_equals_batch_in_one_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    batch = monitoring_jobs.request_drift_monitor(spark, folder).toPandas()
    stream = stream_jobs.stream_request_drift(spark, folder, out=f"{scratch}/drift").toPandas()
    key = ["served_run_id", "checkpoint", "feature"]
    a = batch.sort_values(key).reset_index(drop=True)
    b = stream.sort_values(key).reset_index(drop=True)[a.columns]
    assert len(a) == len(b) and len(a) > 0
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-9)


def test_stream_counts_equal_batch_across_batches(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    src = f"{scratch}/log"
    land(split_table(spark, f"{folder}/api_requests.parquet", 3, ["received_at"], newest_first=True), src)
    streamed = stream_jobs.stream_outcome_counts(
        spark, folder, out=f"{scratch}/counts", source_path=f"{src}/part=*", max_files=1
    ).toPandas()
    batch = monitoring_jobs.outcome_counts(spark, folder).toPandas()
    key = ["endpoint", "status"]
    pd.testing.assert_frame_equal(
        streamed.sort_values(key).reset_index(drop=True), batch.sort_values(key).reset_index(drop=True), check_dtype=False
    )


def test_stream_drift_survives_restart_across_batches(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    chunks = split_table(spark, f"{folder}/api_requests.parquet", 4, ["received_at", "request_id"])
    src, out = f"{scratch}/log", f"{scratch}/drift"
    land(chunks[:2], src)
    stream_jobs.stream_request_drift(spark, folder, out=out, source_path=f"{src}/part=*", max_files=1)
    land(chunks[2:], src, start=2)
    stream = stream_jobs.stream_request_drift(spark, folder, out=out, source_path=f"{src}/part=*", max_files=1).toPandas()
    batch = monitoring_jobs.request_drift_monitor(spark, folder).toPandas()
    key = ["served_run_id", "checkpoint", "feature"]
    a = batch.sort_values(key).reset_index(drop=True)
    b = stream.sort_values(key).reset_index(drop=True)[a.columns]
    assert len(a) == len(b) and len(a) > 0
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-9)


def test_stream_windows_equal_batch(spark, data_root, scratch):
    """Read as one batch nothing is late, and windows that are still open are returned too."""
    folder = f"{data_root}/sf0.01"
    lat = stream_jobs.stream_latency_p95(spark, folder, out=f"{scratch}/lat").toPandas()
    batch = monitoring_jobs.latency_p95(spark, folder).toPandas()
    merged = batch.merge(lat, on=["window_start", "window_end"], suffixes=("", "_s"))
    assert len(merged) == len(lat) == len(batch)
    assert (merged["n"] == merged["n_s"]).all()
    assert (merged["latency_seconds"] - merged["latency_seconds_s"]).abs().max() < 1e-12
    rates = stream_jobs.stream_request_rates(spark, folder, out=f"{scratch}/rates").toPandas()
    req = monitoring_jobs.request_rate(spark, folder).toPandas()
    req["series"] = req["endpoint"] + " " + req["status"]
    m = req.merge(rates[rates["kind"] == "requests"], on=["window_start", "series"])
    assert len(m) == len(req)
    assert (m["requests"] == m["count"]).all()


def test_batch_written_twice_counts_once(spark, scratch):
    counts = spark.createDataFrame([("/predict", "success", 3)], "endpoint string, status string, requests bigint")
    write = stream_jobs._append_each_batch(f"{scratch}/counts")
    write(counts, 0)
    write(counts, 0)
    assert stream_jobs._latest_batch(spark, f"{scratch}/counts").count() == 1


def test_drift_carries_each_models_last_requests(spark, scratch):
    """Windows over several batches, one of them written twice, with a huge value that must not spoil later windows."""
    amounts = [1e18, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 1.75, 2.0]
    requests = [("run", i, f"r{i}", x) for i, x in enumerate(amounts)]
    write = stream_jobs.monitor.drift_batch_writer(scratch, 4, 2, ["Amount"])
    schema = "served_run_id string, t long, request_id string, Amount double"
    for epoch, (low, high) in enumerate([(0, 3), (3, 3), (3, 4), (4, 9)]):
        other = [("other", 0, f"o{epoch}", 7.0)]
        batch = spark.createDataFrame(requests[low:high] + other, schema).withColumn("received_at", F.timestamp_seconds("t"))
        write(batch, epoch)
        if epoch == 2:
            write(batch, epoch)
    rows = stream_jobs.monitor.drift_checkpoints(spark, scratch).collect()
    got = {(r.served_run_id, r.checkpoint): (r.window_rows, r.current_mean) for r in rows}
    expect = {("run", k): (min(k, 4), sum(amounts[max(0, k - 4) : k]) / min(k, 4)) for k in (2, 4, 6, 8)}
    assert len(rows) == 6 and got == expect | {("other", 2): (2, 7.0), ("other", 4): (4, 7.0)}


def test_checked_messages_carry_only_what_their_output_needs(spark):
    # Made-up deliveries: one message that cannot be read, sent twice.
    sent = spark.createDataFrame([("t", 0, 1, None, None, b"{}")] * 2, scorer.MESSAGE_SCHEMA)
    valid, rejected = scorer.checked_messages(sent)
    assert "value" not in valid.columns and "Amount" not in rejected.columns
    assert (valid.count(), rejected.count()) == (0, 1)
