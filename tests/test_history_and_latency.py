"""The catalog's history and the delay of certificates over any period.  All rows are made up for the tests."""

import datetime as dt
import math
import os
import random
import uuid

import pytest

from curato.plans import history, latency
from curato.sources.schemas import CERTIFICATES

DAY = [dt.date(2026, 1, d) for d in range(1, 9)]


def snapshot(spark, rows):
    return spark.createDataFrame([(*r, "900", "01:00", "true") for r in rows],
                                 "channel_id string, channel_name string, creator_id string, duration string,"
                                 " is_published_to_catalog string")


def states(df):
    return {(r["channel_id"], r["channel_name"], r["valid_from"], r["valid_to"]) for r in df.collect()}


def test_history_keeps_every_state(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    history.add_snapshot(snapshot(spark, [("a", "A"), ("b", None), ("c", "C")]), DAY[0], folder)
    history.add_snapshot(snapshot(spark, [("a", "A"), ("b", "")]), DAY[2], folder)
    found = history.add_snapshot(snapshot(spark, [("a", "A2"), ("b", ""), ("c", "C")]), DAY[4], folder)
    want = {("a", "A", DAY[0], DAY[4]), ("a", "A2", DAY[4], None), ("b", None, DAY[0], DAY[2]), ("b", "", DAY[2], None),
            ("c", "C", DAY[0], DAY[2]), ("c", "C", DAY[4], None)}
    assert states(found) == want
    again = history.add_snapshot(snapshot(spark, [("x", "X")]), DAY[4], folder)
    assert states(again) == want
    with pytest.raises(ValueError):
        history.add_snapshot(snapshot(spark, []), DAY[3], folder)
    past = {day: {(r["channel_id"], r["channel_name"]) for r in history.catalog_on(again, DAY[day]).collect()} for day in (0, 1, 3, 6)}
    assert past[0] == past[1] == {("a", "A"), ("b", None), ("c", "C")}
    assert past[3] == {("a", "A"), ("b", "")} and past[6] == {("a", "A2"), ("b", ""), ("c", "C")}


def certificates(rng, rows, first_day, last_day):
    out = []
    for i in range(rows):
        loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            seconds=rng.uniform(first_day * 86400, last_day * 86400))
        out.append((rng.getrandbits(60), "c", "u", loaded - dt.timedelta(seconds=round(rng.lognormvariate(6, 2), 3)), loaded))
    return sorted(out + out[:rows // 50], key=lambda r: r[4])


def test_quantiles_of_periods_are_within_one_percent(spark, scratch_dir):
    folder, rng = os.path.join(scratch_dir, uuid.uuid4().hex), random.Random(2)
    early, late = certificates(rng, 30000, 0, 3.5), certificates(rng, 20000, 3.5, 6)
    latency.add_days(spark.createDataFrame(early, CERTIFICATES), folder)
    summaries = latency.add_days(spark.createDataFrame(early + late, CERTIFICATES), folder)
    assert summaries.count() == 6
    periods = spark.createDataFrame([(DAY[a], DAY[b]) for a in range(7) for b in range(a, 8)] * 2, "first_day date, last_day date")
    found = latency.latency_of_periods(summaries, periods).collect()
    assert len(found) == 6 * 7 // 2 + 6 * 2
    for r in found:
        once = {c[0]: (c[4] - c[3]).total_seconds() for c in early + late if r["first_day"] <= c[4].date() <= r["last_day"]}
        delays = sorted(once.values())
        assert r["records"] == len(delays)
        for q in (50, 90, 99):
            value = r[f"p{q}_seconds"]
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            wanted = math.ceil(q / 100 * len(delays))
            assert ranks and min(abs(rank - wanted) for rank in ranks) <= max(1, len(delays) / 100)


def test_second_run_reads_only_new_days(spark, scratch_dir):
    folder, rng = os.path.join(scratch_dir, uuid.uuid4().hex), random.Random(3)
    rows = certificates(rng, 500, 0, 4)
    latency.add_days(spark.createDataFrame(rows, CERTIFICATES), folder)
    # Days before the last one are answered from the summaries, even when their records are gone.
    kept = [r for r in rows if r[4].date() >= DAY[3]]
    assert latency.add_days(spark.createDataFrame(kept, CERTIFICATES), folder).agg({"records": "sum"}).first()[0] == 500
