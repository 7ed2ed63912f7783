"""Batch entry points that write: the source snapshot, the four catalog reports, the audit tables.

``ingest_sources`` stores the checked source tables as one snapshot that
later report jobs can read, and profiles it.

``run_catalog_reports`` stores the sources once, builds the reports from that
snapshot and stores each.  A rerun after a stop skips complete reports and
rebuilds the rest.  The scoped assignment rows, course profiles and library
placements feed several reports, so they are persisted for the run and released
after it.

``merge_audit`` keeps a persistent audit table keyed by course: rows of
courses in the run are inserted or replaced, courses no longer in scope are
deleted.  ``audit_changes`` keeps one such table for each audit date, and lists
the checks that differ between two dates.

Reports and audit tables are stored as ``sources.versions`` describes: nothing is
overwritten, and a failed write leaves the previous version in force.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.plans import datasets as D
from curato.plans import integrity as I
from curato.plans import reports as R
from curato.plans import rules as K
from curato.plans.context import CatalogContext
from curato.sources.reader import read_sources, table_location
from curato.sources.versions import add_version, newest_folder, read_newest, replace_table

# Report name -> builder, in the order they are written.
REPORTS: dict[str, Callable[[CatalogContext], DataFrame]] = {
    "trail_catalog": R.trail_catalog,
    "trail_assessments": R.trail_assessments,
    "course_content_listing": R.course_content_listing,
    "curation_audit": R.curation_audit,
}

# Flag columns kept in the persistent audit table.
MERGE_FLAGS = [c for c in K.AUDIT_CHECKS if c != "last_publisher_name"]


def _write_sources(ctx: CatalogContext, folder: str) -> None:
    for name, df in ctx.sources.as_dict().items():
        df.write.parquet(table_location(folder, name))


def source_snapshot(ctx: CatalogContext, out_dir: str) -> CatalogContext:
    """The sources as first stored under ``out_dir``; stored now if they aren't yet.

    A run that is resumed after its sources have changed still builds its
    reports from one state of them.
    """
    snapshots = os.path.join(out_dir, "sources")
    folder = newest_folder(ctx.spark, snapshots) or add_version(
        ctx.spark, snapshots, lambda new: _write_sources(ctx, new))
    return CatalogContext.load(ctx.spark, folder, ctx.as_of)


def run_catalog_reports(ctx: CatalogContext, out_dir: str) -> DataFrame:
    """Store the four reports under ``out_dir``; return (report, row_count) for each."""
    ctx = source_snapshot(ctx, out_dir)
    stored = {name: read_newest(ctx.spark, os.path.join(out_dir, name)) for name in REPORTS}
    pending = [name for name, report in stored.items() if report is None]
    # Frames that several pending reports read: the scoped assignment rows
    # (profiles, assessments, duplicate names), the course profiles and the
    # library placements.  Persisted (spilling to disk) for the run only.
    shared = [D.scoped_course_rows(ctx), D.scoped_trail_rows(ctx), D.course_profiles(ctx),
              D.library_placements(ctx)] if len(pending) > 1 else []
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in pending:
            stored[name] = replace_table(REPORTS[name](ctx), os.path.join(out_dir, name))
    finally:
        for df in shared:
            df.unpersist()
    return reduce(DataFrame.unionByName, [
        report.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")) for name, report in stored.items()])


def audit_run(ctx: CatalogContext) -> DataFrame:
    """The audit's flags with the audit date, the shape of the persistent audit table."""
    audit = R.curation_audit(ctx)
    return audit.select("channel_id", F.lit(ctx.scope.as_of).alias("audited_on"), *MERGE_FLAGS)


def merge_audit(ctx: CatalogContext, target_dir: str) -> DataFrame:
    """Bring the table at ``target_dir`` to the state of this run's audit and return it."""
    return replace_table(audit_run(ctx), target_dir)


def audit_changes(ctx: CatalogContext, previous: dt.date, history_dir: str) -> DataFrame:
    """Add this run's audit to the history at ``history_dir``; return what changed since that of ``previous``.

    An older run of the same date is replaced.  If the history lacks the
    ``previous`` date, its audit is made now from the same sources and added too.
    One row per course and check whose value differs; a course that only one of
    the audits holds has a row for each check, with null on the other side.
    """
    def folder(day: dt.date) -> str:
        return os.path.join(history_dir, f"audited_on={day}")

    before = read_newest(ctx.spark, folder(previous))
    if before is None:
        before = merge_audit(CatalogContext(ctx.sources, previous), folder(previous))
    after = merge_audit(ctx, folder(ctx.as_of))
    sides = [run.select("channel_id", F.struct(*MERGE_FLAGS).alias(name))
             for run, name in ((before, "before"), (after, "after"))]
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(f"before.{c}").alias("value_before"),
                                F.col(f"after.{c}").alias("value_after")) for c in MERGE_FLAGS])
    return sides[0].join(sides[1], "channel_id", "full").select("channel_id", F.inline(checks)) \
        .where(~F.col("value_before").eqNullSafe(F.col("value_after")))


def ingest_sources(ctx: CatalogContext, out_dir: str) -> DataFrame:
    """Store the checked source tables under ``out_dir`` and profile what was stored.

    Each table is written as ``<out_dir>/<name>.parquet`` with its declared
    schema, the layout report jobs read, so later jobs run on exactly this
    snapshot.  Tables that are there already are never overwritten, but an error.
    The returned profile (rows, distinct keys, repeated rows, null
    keys per table) is computed from the stored copies.
    """
    _write_sources(ctx, out_dir)
    return I.source_ingest(read_sources(ctx.spark, out_dir))
