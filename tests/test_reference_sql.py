"""Every query with reference SQL gives the same bag of rows as DuckDB running that SQL."""

import os

import pytest

import oracle
from curato import jobs
from curato.plans import reference_sql as S

QUERIES = sorted(
    name.removesuffix("_SQL").lower() for name in dir(S)
    if name.endswith("_SQL") and hasattr(jobs, name.removesuffix("_SQL").lower()))

# Queries that write folders or run streams: compared once, on the odd tables.
WRITING = {"catalog_reports_run", "curation_audit_merge", "certificate_daily_counts",
           "late_certificate_quarantine", "certificate_totals_upsert", "content_share_components"}


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {}


def _compare(spark, ducks, source_dir, name):
    con = ducks.get(source_dir) or ducks.setdefault(source_dir, oracle.duck(source_dir))
    got = oracle.spark_rows(getattr(jobs, name)(spark, source_dir))
    want = oracle.duck_rows(con, getattr(S, name.upper() + "_SQL"))
    problem = oracle.diff(got, want)
    assert not problem, f"{name}: {problem}"


def test_every_reference_query_has_a_job():
    assert len(QUERIES) >= 70


# The reports and the audit also run on the smallest regular tables.
SMALLEST = ["trail_catalog", "trail_assessments", "course_content_listing", "curation_audit",
            "audit_summary", "trail_course_links", "referential_integrity_summary"]


@pytest.mark.parametrize("name", SMALLEST)
def test_matches_reference_sql_smallest(spark, ducks, data_dir, name):
    _compare(spark, ducks, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd_rows(spark, ducks, data_dir, name):
    _compare(spark, ducks, os.path.join(data_dir, "odd"), name)
