"""Counters, windows and the weekly report against plain pandas readings of the scored log."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators import daily_summaries, monitoring
from kestrel.plans import monitoring_jobs


@pytest.fixture(scope="module")
def scored(spark, data_root):
    return monitoring_jobs.scored_requests(spark, f"{data_root}/sf0.01").cache()


@pytest.fixture(scope="module")
def log(scored):
    log = scored.toPandas()
    return log.assign(at=pd.to_datetime(log.received_at).dt.tz_localize(None))


def test_counters_come_from_one_aggregate(scored, log):
    got = {(r.counter, tuple(sorted((k, v) for k, v in r.labels.items()))): r.value for r in monitoring.request_counters(scored).collect()}
    want = Counter()
    for r in log.itertuples():
        served = r.served_run_id if isinstance(r.served_run_id, str) else None
        want["outcomes", (("endpoint", r.endpoint), ("status", r.status))] += 1
        want["traffic", (("served_run_id", served), ("status", r.status))] += 1
        if r.status == "success":
            want["predictions", (("class", str(int(r.predicted_class))),)] += 1
        else:
            want["errors", (("type", monitoring.ERROR_TYPES[r.status]),)] += 1
    assert got == want


@pytest.mark.parametrize(("length", "slide"), [(60, 15), (50, 20)])
def test_panes_add_up_to_windows(scored, log, length, slide):
    want = Counter()
    for r in log[log.status != "success"].itertuples():
        at = r.at.value // 1000
        start = at - at % (slide * 10**6)
        while start > at - length * 10**6:
            want[start, monitoring.ERROR_TYPES[r.status]] += 1
            start -= slide * 10**6
    got = monitoring.error_rate(scored, length, slide).select(F.unix_micros("window_start").alias("start"), "type", "errors", "rate").collect()
    assert {(r.start, r.type): r.errors for r in got} == want
    assert all(r.rate == pytest.approx(r.errors / length) for r in got)


def test_weekly_report_from_several_loads(spark, scored, log, scratch):
    halves = [scored.filter(F.crc32("request_id") % 3 < n) for n in (1, 2)] + [scored]  # each load has the earlier ones' requests again
    for part in halves:
        daily_summaries.add_load(part, scratch)
    daily_summaries.add_load(scored, scratch)
    daily = daily_summaries.summaries(spark, scratch)
    assert daily.count() == daily.select("day", "served_run_id").distinct().count()
    got = {(r.week, r.served_run_id): r for r in daily_summaries.weekly_report(daily).collect()}
    log = log.assign(week=(log["at"] - pd.to_timedelta(log["at"].dt.dayofweek, unit="D")).dt.date, served=log.served_run_id.fillna(""))
    groups = dict(list(log.groupby(["week", "served"])))
    assert {(week, run or "") for week, run in got} == set(groups)
    for (week, served), part in groups.items():
        r, ok = got[week, served or None], part[part.status == "success"]
        assert (r.requests, r.successes, r.failures, r.alerts) == (len(part), len(ok), len(part) - len(ok), (ok.predicted_class == 1).sum())
        if len(ok):
            assert r.mean_amount == pytest.approx(ok.Amount.mean()) and r.mean_probability == pytest.approx(ok.fraud_probability.mean())
        times = ok.latency_seconds.dropna()
        assert r.timed == len(times)
        for q in (0.5, 0.95, 0.99) if len(times) else ():
            value = r[f"latency_p{round(100 * q)}"]
            low, high = (times < value).sum() + 1, (times <= value).sum()
            slack = max(0.01 * len(times), 1 - 1e-9)
            assert low <= high and low - slack <= q * len(times) <= high + slack
