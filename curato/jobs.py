"""One function per query: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the seven source tables as ``<name>.parquet``.  Each job
reads them with their declared schemas, takes the team's settings from
``scope_lists`` and returns the query's result as a lazy DataFrame; nothing
is collected.

Jobs whose result depends on the date take ``as_of``.  Jobs that write (report
runs, merges, streams) take ``run_dir``, the folder that holds their output and
state: called again with the same folder they go on from there.  Without one
they start afresh in a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from curato.config import DEFAULT_AS_OF, DEFAULT_PREVIOUS
from curato.plans import analytics as A
from curato.plans import curation as C
from curato.plans import datasets as D
from curato.plans import integrity as I
from curato.plans import latency as Q
from curato.plans import learners as L
from curato.plans import reports as R
from curato.plans import rules as K
from curato.plans import runner as N
from curato.plans.context import CatalogContext
from curato.session import scratch_path
from curato.streaming import certificates as S


def _ctx(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> CatalogContext:
    return CatalogContext.load(spark, source_dir, as_of)


# ---- reports ----

def trail_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.trail_catalog(_ctx(spark, source_dir))


def trail_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.trail_assessments(_ctx(spark, source_dir))


def course_content_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.course_content_listing(_ctx(spark, source_dir))


def curation_audit(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.curation_audit(_ctx(spark, source_dir, as_of))


# ---- datasets ----

def assessment_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.assessment_items(_ctx(spark, source_dir))


def scoped_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.scoped_courses(_ctx(spark, source_dir))


def scoped_trails(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.scoped_trails(_ctx(spark, source_dir))


def course_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.course_assessments(_ctx(spark, source_dir))


def teaching_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.teaching_contents(_ctx(spark, source_dir))


def course_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.course_surveys(_ctx(spark, source_dir))


def library_placements(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.library_placements(_ctx(spark, source_dir))


def course_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.course_profiles(_ctx(spark, source_dir))


def content_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.content_reuse(_ctx(spark, source_dir))


def course_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.course_name_pairs(_ctx(spark, source_dir))


def first_content_per_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.first_content_per_channel(_ctx(spark, source_dir).sources.assignments)


# ---- curation checks ----

def _check(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return K.check(_ctx(spark, source_dir), name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` check for every owned course."
    return job


has_certificate = _check("has_certificate")
has_survey = _check("has_survey")
uses_template_survey = _check("uses_template_survey")
has_unpublished_content = _check("has_unpublished_content")
last_publisher_name = _check("last_publisher_name")
shares_content = _check("shares_content")
no_library_content = _check("no_library_content")
bad_description = _check("bad_description")
bad_duration = _check("bad_duration")
bad_audience = _check("bad_audience")
bad_audience_intended = _check("bad_audience_intended")
missing_cover = _check("missing_cover")
duplicate_name = _check("duplicate_name")
has_blank_content_id = _check("has_blank_content_id")


def stale_test_course(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ``stale_test_course`` check for every owned course."""
    return K.check(_ctx(spark, source_dir, as_of), "stale_test_course")


def last_publisher_name_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.last_publisher_name_literal(_ctx(spark, source_dir))


# ---- column views ----

def clean_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.clean_descriptions(_ctx(spark, source_dir).sources.channels)


def trail_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.trail_categories(_ctx(spark, source_dir).sources.assignments)


def course_audiences(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.course_audiences(_ctx(spark, source_dir).sources.catalog_entries)


def user_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.user_full_names(_ctx(spark, source_dir).sources.users)


def channel_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.channel_dates(_ctx(spark, source_dir).sources.channels)


def content_version_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.content_version_dates(_ctx(spark, source_dir).sources.contents)


def numeric_channel_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.numeric_channel_ids(_ctx(spark, source_dir).sources.channels)


def description_pipe_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.description_pipe_counts(_ctx(spark, source_dir).sources.channels)


def content_editors(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.content_editors(src.contents, src.users)


def duration_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.duration_format_profile(_ctx(spark, source_dir).sources.channels)


# ---- integrity findings ----

def dangling_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.dangling_assignments(_ctx(spark, source_dir).sources)


def referential_integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.referential_integrity_summary(_ctx(spark, source_dir).sources)


def duplicate_assignment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.duplicate_assignment_rows(_ctx(spark, source_dir).sources.assignments)


def channel_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.channel_name_drift(src.assignments, src.channels)


def catalog_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.catalog_fanout(src.channels, src.catalog_entries)


def classes_per_master(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.classes_per_master(src.assignments, src.channels)


def orphan_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.orphan_contents(src.contents, src.channels)


def unknown_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ctx(spark, source_dir).sources
    return I.unknown_creators(src.channels, src.users)


def orphan_audience_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.orphan_audience_channels(_ctx(spark, source_dir))


def duplicate_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.duplicate_name_groups(_ctx(spark, source_dir))


def source_ingest(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store a checked snapshot of the sources and profile it; other jobs can read it as their ``source_dir``."""
    return N.ingest_sources(_ctx(spark, source_dir), run_dir or scratch_path(spark, "sources"))


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.missing_value_profile(_ctx(spark, source_dir).sources)


# ---- analytics ----

def course_age_days(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.course_age_days(_ctx(spark, source_dir, as_of))


def audit_summary(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.audit_summary(_ctx(spark, source_dir, as_of))


def audit_by_creator(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.audit_by_creator(_ctx(spark, source_dir, as_of))


def trail_course_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.trail_course_links(_ctx(spark, source_dir))


def trail_assessment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.trail_assessment_coverage(_ctx(spark, source_dir))


def assessment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.assessment_usage(_ctx(spark, source_dir))


def library_item_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.library_item_usage(_ctx(spark, source_dir))


def unused_library_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unused_library_items(_ctx(spark, source_dir))


def top_library_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_library_items(_ctx(spark, source_dir))


def content_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.content_channel_counts(_ctx(spark, source_dir).sources.assignments)


def audience_profile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.audience_profile_counts(_ctx(spark, source_dir))


def course_learner_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.course_learner_counts(_ctx(spark, source_dir))


def approx_course_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_course_learners(_ctx(spark, source_dir).sources.certificates)


def certificate_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.certificate_latency_quantiles(_ctx(spark, source_dir).sources.certificates)


def content_share_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.content_share_components(_ctx(spark, source_dir))


def near_duplicate_course_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.near_duplicate_course_names(_ctx(spark, source_dir))


def similar_course_names_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.similar_course_names_approx(_ctx(spark, source_dir))


def audience_mismatch_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.audience_mismatch_detail(_ctx(spark, source_dir))


def trail_without_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.trail_without_assessment(_ctx(spark, source_dir))


def stale_unpublished_items(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.stale_unpublished_items(_ctx(spark, source_dir, as_of))


def trail_learner_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.trail_learner_progress(_ctx(spark, source_dir))


def certificates_while_unpublished(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.certificates_while_unpublished(_ctx(spark, source_dir))


def course_offline_time(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.course_offline_time(_ctx(spark, source_dir, as_of))


def audit_cube(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.audit_cube(_ctx(spark, source_dir, as_of))


def class_item_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.class_item_differences(_ctx(spark, source_dir).sources.assignments)


def repair_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.repair_plan(_ctx(spark, source_dir))


def content_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.content_influence(_ctx(spark, source_dir))


# ---- learners ----

def trail_completion_curve(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return L.trail_completion_curve(_ctx(spark, source_dir, as_of))


def course_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.course_order(_ctx(spark, source_dir))


def shared_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.shared_learners(_ctx(spark, source_dir))


def learner_training_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.learner_training_time(_ctx(spark, source_dir))


def latency_any_period(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                       periods: DataFrame | None = None) -> DataFrame:
    """Add new days to the summaries in ``run_dir``; return the delays of the periods, by default the rolling last 28 days."""
    summaries = Q.add_days(_ctx(spark, source_dir).sources.certificates, run_dir or scratch_path(spark, "latency"))
    return Q.latency_of_periods(summaries, Q.rolling_periods(summaries) if periods is None else periods)


# ---- runs that write ----

def catalog_reports_run(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        run_dir: str | None = None) -> DataFrame:
    """Write the four reports and return their sizes; finished ones in ``run_dir`` are kept."""
    return N.run_catalog_reports(_ctx(spark, source_dir, as_of), run_dir or scratch_path(spark, "catalog-reports"))


def curation_audit_merge(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         run_dir: str | None = None) -> DataFrame:
    """Merge one audit run into the audit table in ``run_dir``; return the table."""
    return N.merge_audit(_ctx(spark, source_dir, as_of), run_dir or scratch_path(spark, "audit-table"))


def audit_run_changes(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      previous: dt.date = DEFAULT_PREVIOUS, run_dir: str | None = None) -> DataFrame:
    """Add an audit to the history in ``run_dir``; return the checks that changed since the ``previous`` date."""
    return N.audit_changes(_ctx(spark, source_dir, as_of), previous, run_dir or scratch_path(spark, "audit-history"))


def course_merge(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store placements and certificates with courses of one name merged in ``run_dir``; return what each merge brings."""
    return C.merge_courses(_ctx(spark, source_dir), run_dir or scratch_path(spark, "merged-courses"))


# ---- certificate streams ----

def _certificates(source_dir: str) -> str:
    return os.path.join(source_dir, "certificates.parquet")


def certificate_daily_counts(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    root = run_dir or scratch_path(spark, "certificate-daily")
    S.start_daily_counts(spark, _certificates(source_dir), root).awaitTermination()
    return S.read_daily_counts(spark, root)


def certificate_hourly_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    root = run_dir or scratch_path(spark, "certificate-hourly")
    S.start_hourly_counts(spark, _certificates(source_dir), root).awaitTermination()
    return S.read_hourly_counts(spark, root)


def late_certificate_quarantine(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    root = run_dir or scratch_path(spark, "certificate-daily")
    S.start_daily_counts(spark, _certificates(source_dir), root).awaitTermination()
    return S.read_quarantine(spark, root)


def late_certificate_corrections(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Correct the daily counts by the quarantined records; return the corrected days."""
    root = run_dir or scratch_path(spark, "certificate-daily")
    S.start_daily_counts(spark, _certificates(source_dir), root).awaitTermination()
    return S.correct_late(spark, root)


def certificate_totals_upsert(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    root = run_dir or scratch_path(spark, "certificate-totals")
    S.start_totals(spark, _certificates(source_dir), root).awaitTermination()
    return S.read_totals(spark, root)


def course_certificate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.course_certificate_trend(_ctx(spark, source_dir))


def unpublished_items_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unpublished_items_in_use(_ctx(spark, source_dir))
