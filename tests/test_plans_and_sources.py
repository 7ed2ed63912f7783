"""Plan shape of the reports, checked reads, and the approximate queries' error bounds."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curato.plans import analytics as A
from curato.plans import reports as R
from curato.plans.context import CatalogContext
from curato.sources.reader import SchemaMismatch, read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    return CatalogContext.load(spark, os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("report", ["trail_catalog", "trail_assessments", "course_content_listing",
                                    "curation_audit"])
def test_report_plans_have_no_pair_joins_or_python(ctx, report):
    plan = getattr(R, report)(ctx)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{report} plans {op}"


def test_filters_and_columns_reach_the_scan(ctx, spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 3000)  # else the list of filters is cut short
    plan = R.trail_catalog(ctx)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(master_course_external_id,NULL)" in plan
    assert "ReadSchema: struct<channel_id:string,channel_number:string" in plan


def test_read_table_fails_on_missing_or_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="curato-bad-")
    spark.createDataFrame([("a", "b")], "external_id string, username string") \
        .write.parquet(os.path.join(folder, "missing"))
    with pytest.raises(SchemaMismatch, match="missing column first_name"):
        read_table(spark, os.path.join(folder, "missing"), "users")
    spark.createDataFrame([("a", 1)], "channel_id string, profile_ids int") \
        .write.parquet(os.path.join(folder, "typed"))
    with pytest.raises(SchemaMismatch, match="profile_ids is int"):
        read_table(spark, os.path.join(folder, "typed"), "catalog_entries")


def test_sentinels_survive_the_read(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "odd", "channels.parquet"), "channels")
    kinds = df.select(F.count(F.when(F.col("creator_id").isNull(), 1)),
                      F.count(F.when(F.col("creator_id") == "", 1))).first()
    assert kinds[0] > 0 and kinds[1] > 0


def test_approx_learners_within_bounds(ctx):
    certs = ctx.sources.certificates
    est = A.approx_course_learners(certs)
    exact = certs.groupBy("channel_id").agg(F.count_distinct("user_external_id").alias("exact"))
    rows = est.join(exact, "channel_id", "full").collect()
    assert len(rows) == certs.select("channel_id").distinct().count()
    within = 0
    for r in rows:
        err = abs(r["learners_estimate"] - r["exact"])
        assert r["learners_estimate"] >= 0
        assert err <= max(5, 0.15 * r["exact"])
        within += err <= max(2, 0.05 * r["exact"])
    assert within >= 0.99 * len(rows)


def test_latency_quantiles_rank_error(ctx):
    certs = ctx.sources.certificates.dropDuplicates(["certificate_id"])
    got = {r["load_month"]: r for r in A.certificate_latency_quantiles(ctx.sources.certificates).collect()}
    delays = certs.select(
        F.trunc(F.to_date("loaded_at"), "month").alias("m"),
        ((F.unix_micros("loaded_at") - F.unix_micros("issued_at")) / 1e6).alias("d")).collect()
    by_month = {}
    for r in delays:
        by_month.setdefault(r["m"], []).append(r["d"])
    assert set(by_month) == set(got)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month]["records"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            target = math.ceil(q * n)
            est = got[month][col]
            lo = sum(v < est for v in values) + 1
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("report", ["trail_catalog", "trail_assessments", "course_content_listing",
                                    "curation_audit"])
def test_report_plans_stay_equi_joins_without_broadcasts(spark, data_dir, report):
    """As on large inputs, where no side is small enough to broadcast automatically."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        ctx = CatalogContext.load(spark, os.path.join(data_dir, "sf0.001"))
        df = getattr(R, report)(ctx)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    for op in FORBIDDEN:
        assert op not in plan, f"{report} plans {op}"
    assert "SortMergeJoin" in plan
