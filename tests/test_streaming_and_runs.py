"""Certificate streams, the resumable report run and the audit merge."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from curato.plans import runner as N
from curato.plans.context import CatalogContext
from curato.sources.reader import CatalogSources, read_table
from curato.sources.schemas import CERTIFICATES
from curato.sources.versions import newest_folder, read_newest
from curato.streaming import certificates as S


@pytest.fixture(scope="module")
def cert_parts(spark, data_dir):
    """The odd certificates split into four files, in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="curato-certs-")
    certs = read_table(spark, os.path.join(data_dir, "odd", "certificates.parquet"), "certificates")
    rows = certs.withColumn("part", F.floor(F.rand(7) * 4).cast("int"))
    paths = []
    for part in range(4):
        path = os.path.join(folder, f"part{part}")
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return certs, paths


def _stage(paths, upto, inbox):
    """Copy the first ``upto`` parts into the watched folder (each part is one file)."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, os.path.basename(p) + f)):
                shutil.copy(os.path.join(p, f), os.path.join(inbox, os.path.basename(p) + f))


def test_daily_counts_resume_and_equal_batch(spark, cert_parts):
    certs, paths = cert_parts
    inbox = tempfile.mkdtemp(prefix="curato-inbox-")
    root = tempfile.mkdtemp(prefix="curato-daily-")
    _stage(paths, 2, inbox)
    S.start_daily_counts(spark, inbox, root).awaitTermination()
    _stage(paths, 4, inbox)  # the stream was stopped; two more files arrive
    S.start_daily_counts(spark, inbox, root).awaitTermination()
    got = oracle.spark_rows(S.read_daily_counts(spark, root))
    want = oracle.spark_rows(S.daily_counts_batch(certs).select("channel_id", "issue_day", "certificates",
                                                                 "learners"))
    assert not oracle.diff(got, want)
    late = S.read_quarantine(spark, root)
    assert late.count() == late.select("certificate_id").distinct().count()
    assert late.where(F.col("lateness_hours") <= 48).count() == 0


def test_totals_do_not_depend_on_batches(spark, cert_parts):
    certs, paths = cert_parts
    inbox = tempfile.mkdtemp(prefix="curato-inbox-")
    root = tempfile.mkdtemp(prefix="curato-totals-")
    _stage(paths, 4, inbox)
    S.start_totals(spark, inbox, root).awaitTermination()
    got = oracle.spark_rows(S.read_totals(spark, root))
    want = oracle.spark_rows(certs.groupBy("channel_id").agg(
        F.count_distinct("certificate_id"), F.count_distinct("user_external_id"), F.min("issued_at"), F.max("issued_at"),
        F.max("loaded_at")))
    assert not oracle.diff(got, want)


# Made-up deliveries: (certificate, channel, learner, issue hour, hours until loaded).
LATE = [(1, "a", "u1", 0, 49), (2, "b", "u1", 5, 500)]
FIRST = [(3, "a", "u1", 1, 1), (4, "a", "u2", 2, 48), (3, "a", "u1", 1, 1), (5, "a", None, 3, 0)]
SECOND = [(4, "a", "u2", 2, 48), (6, "a", "u1", 4, 2), (7, "a", "u1", 30, 0), (8, "", "u3", 0, 0), (1, "a", "u1", 0, 49)]


def _deliver(spark, inbox, rows):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    certificates = [(c, channel, user, start + dt.timedelta(hours=issued), start + dt.timedelta(hours=issued + after))
                    for c, channel, user, issued, after in rows]
    spark.createDataFrame(certificates, CERTIFICATES).coalesce(1).write.mode("append").parquet(inbox)


@pytest.mark.parametrize("deliveries", [[LATE, FIRST, SECOND], [[], FIRST + SECOND, LATE], [LATE + FIRST + SECOND]])
def test_streams_add_up_over_stops_and_any_split(spark, monkeypatch, deliveries):
    monkeypatch.setattr(S, "MERGE_EVERY", 2)
    inbox, daily, totals = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(3))
    for rows in deliveries:  # the streams stop after each delivery
        _deliver(spark, inbox, rows)
        S.start_daily_counts(spark, inbox, daily).awaitTermination()
        S.start_totals(spark, inbox, totals).awaitTermination()
        S.read_daily_counts(spark, daily).collect()
    days = {(r["channel_id"], r["issue_day"].day): (r["certificates"], r["learners"])
            for r in S.read_daily_counts(spark, daily).collect()}
    assert days == {("a", 1): (4, 2), ("a", 2): (1, 1), ("", 1): (1, 1)}
    assert sorted((r["certificate_id"], r["lateness_hours"]) for r in S.read_quarantine(spark, daily).collect()) == [
        (1, 49.0), (2, 500.0)]
    for _ in range(2):  # a second correction changes nothing
        corrected = {tuple(r)[:1] + tuple(r)[2:] for r in S.correct_late(spark, daily).collect()}
        assert corrected == {("a", 4, 5, 2, 2), ("b", 0, 1, 0, 1)}
        after = {(r["channel_id"], r["issue_day"].day): (r["certificates"], r["learners"])
                 for r in read_newest(spark, f"{daily}/corrected_counts").collect()}
        assert after == {**days, ("a", 1): (5, 2), ("b", 1): (1, 1)}
    found = {r["channel_id"]: (r["certificates"], r["learners"], (r["last_issued_at"] - r["first_issued_at"]).total_seconds() / 3600)
             for r in S.read_totals(spark, totals).collect()}
    assert found == {"a": (6, 2, 30.0), "b": (1, 1, 0.0), "": (1, 1, 0.0)}


def test_a_replayed_batch_changes_nothing(spark):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    for rows in (FIRST, SECOND):
        _deliver(spark, inbox, rows)
        S.start_totals(spark, inbox, root).awaitTermination()
    before = sorted(map(tuple, S.read_totals(spark, root).collect()), key=str)
    last = max(map(int, (n for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit())))
    assert before
    for name in (str(last), f".{last}.crc"):  # as if the stream had stopped before it could note the last batch
        os.remove(f"{root}/checkpoint/commits/{name}")
    S.start_totals(spark, inbox, root).awaitTermination()
    assert sorted(map(tuple, S.read_totals(spark, root).collect()), key=str) == before


def test_merged_increments_are_not_read_again(spark, monkeypatch):
    monkeypatch.setattr(S, "MERGE_EVERY", 1)
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    for rows in (FIRST, SECOND, LATE):
        _deliver(spark, inbox, rows)
        S.start_totals(spark, inbox, root).awaitTermination()
    epochs = spark.read.schema(S.TOTALS).parquet(f"{root}/totals").select("epoch").distinct().count()
    assert epochs == 3
    assert read_newest(spark, f"{root}/totals_merged").agg({"epoch": "max"}).first()[0] == 1
    assert {r["channel_id"]: r["certificates"] for r in S.read_totals(spark, root).collect()} == {"a": 6, "b": 1, "": 1}


def test_small_files_share_a_batch_and_months_a_file(spark):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    for part in range(3):  # made up: a certificate a month for three years
        _deliver(spark, inbox, [(m, "a", f"u{m}", m * 730, 1) for m in range(part * 12, part * 12 + 12)])
    S.start_daily_counts(spark, inbox, root).awaitTermination()
    accepted = spark.read.schema(S.ACCEPTED).parquet(f"{root}/accepted")
    assert accepted.select("epoch").distinct().count() == 1
    assert len(accepted.inputFiles()) <= 8
    assert S.read_daily_counts(spark, root).agg({"certificates": "sum"}).first()[0] == 36


def test_late_records_of_small_files_are_quarantined_together(spark):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    for rows in (LATE, SECOND, FIRST):
        _deliver(spark, inbox, rows)
    S.start_daily_counts(spark, inbox, root).awaitTermination()
    assert os.listdir(f"{root}/quarantine") == ["epoch=0"]
    assert {r["certificate_id"] for r in S.read_quarantine(spark, root).collect()} == {1, 2}


def test_increments_shuffle_records_once(spark):
    day = "channel_id string, issue_day date, certificate_id long, user_external_id string"
    new_year = dt.date(2026, 1, 1)
    # Made-up records: certificate 1 and learner u1 are stored already, certificate 3 comes twice and without a learner.
    stored = spark.createDataFrame([("a", new_year, 1, "u1"), ("b", new_year, 9, "u2")], day)
    fresh = spark.createDataFrame([("a", new_year, 1, "u1"), ("a", new_year, 2, "u1"), ("a", new_year, 3, None),
                                   ("a", new_year, 3, None), ("b", new_year, 4, "u1"), ("b", new_year, 9, "u2")], day)
    added = S._increments(fresh, stored, ["channel_id", "issue_day"])
    assert added._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r["channel_id"], r["certificates"], r["learners"]) for r in added.collect()} == {("a", 2, 0), ("b", 1, 1)}


def test_late_increments_are_worked_out_once(spark):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    _deliver(spark, inbox, LATE + FIRST)
    S.start_daily_counts(spark, inbox, root).awaitTermination()
    corrected = S.correct_late(spark, root)
    assert not any("accepted" in file for file in corrected.inputFiles())
    assert {tuple(r)[:1] + tuple(r)[2:] for r in corrected.collect()} == {("a", 3, 4, 2, 2), ("b", 0, 1, 0, 1)}


@pytest.mark.parametrize("start", [S.start_totals, S.start_hourly_counts])
def test_streams_keep_their_state_on_disk_in_any_session(spark, start):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    _deliver(spark, inbox, FIRST)
    setting, in_memory = "spark.sql.streaming.stateStore.providerClass", \
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(setting)
    spark.conf.set(setting, in_memory)
    try:
        start(spark, inbox, root).awaitTermination()
        assert spark.conf.get(setting) == in_memory
    finally:
        spark.conf.set(setting, before)
    with open(f"{root}/checkpoint/offsets/0") as file:
        assert "RocksDBStateStoreProvider" in file.read()


# Made up: the last record completes all hours that end 48 hours before it.
HOURS = [(1, "a", "u1", 0, 1), (2, "a", "u1", 0.5, 48), (1, "a", "u1", 0, 1), (3, "", "u1", 0.9, 48.5), (4, "b", "u2", 1, 48),
         (5, "a", "u2", 2, 47.9), (2, "a", "u1", 0.5, 48), (6, "a", "u3", 50, 0)]


@pytest.mark.parametrize("cuts", [[8], [1, 3, 8], [5, 7, 8], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_hours_are_published_once_and_complete(spark, cuts):
    inbox, root = (tempfile.mkdtemp(prefix="curato-stream-") for _ in range(2))
    published, order = [], sorted(HOURS, key=lambda r: r[3] + r[4])
    for begin, end in zip([0, *cuts], cuts):  # the stream stops after each delivery
        _deliver(spark, inbox, order[begin:end])
        S.start_hourly_counts(spark, inbox, root).awaitTermination()
        now = {(r["channel_id"], r["hour_start"].hour, r["certificates"]) for r in S.read_hourly_counts(spark, root).collect()}
        assert now >= set(published)  # nothing is revised
        published = list(now)
    assert sorted(published) == [("a", 0, 2), ("b", 1, 1)]


def test_unreadable_audit_log_is_an_error(spark):
    target = tempfile.mkdtemp(prefix="curato-audit-")
    os.makedirs(f"{target}/_log")
    with open(f"{target}/_log/part-0.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        newest_folder(spark, target)
    assert newest_folder(spark, f"{target}/none") is None


def test_report_run_resumes_after_a_stop(spark, data_dir, monkeypatch):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "sf0.001"))
    whole = tempfile.mkdtemp(prefix="curato-reports-")
    expected = {r["report"]: r["row_count"] for r in N.run_catalog_reports(ctx, whole).collect()}
    assert set(expected) == set(N.REPORTS)

    stopped = tempfile.mkdtemp(prefix="curato-reports-")
    first_two = dict(list(N.REPORTS.items())[:2])
    monkeypatch.setattr(N, "REPORTS", first_two)
    N.run_catalog_reports(ctx, stopped)
    monkeypatch.undo()
    written = os.path.getmtime(os.path.join(stopped, "trail_catalog"))
    resumed = {r["report"]: r["row_count"] for r in N.run_catalog_reports(ctx, stopped).collect()}
    assert resumed == expected
    assert os.path.getmtime(os.path.join(stopped, "trail_catalog")) == written


def test_audit_merge_is_idempotent_and_deletes(spark, data_dir):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "sf0.001"))
    target = tempfile.mkdtemp(prefix="curato-audit-")
    first = oracle.spark_rows(N.merge_audit(ctx, target))
    second = oracle.spark_rows(N.merge_audit(ctx, target))
    assert not oracle.diff(first, second)
    assert len(first) == len({r[0] for r in first})

    # A course that leaves the scope leaves the table with the next run.
    left = first[0][0]
    assignments = ctx.sources.assignments.where(F.col("channel_id") != left)
    changed = CatalogSources(spark, lambda name: assignments if name == "assignments" else getattr(ctx.sources, name))
    third = {r[0] for r in oracle.spark_rows(N.merge_audit(CatalogContext(changed), target))}
    assert third == {r[0] for r in first} - {left}


def test_ingest_stores_a_readable_snapshot(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    ctx = CatalogContext.load(spark, source)
    out = tempfile.mkdtemp(prefix="curato-snapshot-")
    profile = {r["table_name"]: r.asDict() for r in N.ingest_sources(ctx, out).collect()}
    with pytest.raises(Exception, match="ALREADY_EXISTS"):  # a snapshot is never overwritten
        N.ingest_sources(ctx, out)
    again = CatalogContext.load(spark, out)
    for name, df in ctx.sources.as_dict().items():
        stored = again.sources.as_dict()[name]
        assert profile[name]["row_count"] == df.count() == stored.count()
        assert not oracle.diff(oracle.spark_rows(df), oracle.spark_rows(stored))
    assert profile["assignments"]["repeated_rows"] > 0
