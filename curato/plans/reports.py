"""The four catalog reports.

* ``trail_catalog``          - one cleaned row per owned trail, newest first.
* ``trail_assessments``      - trail item x shared course item x assessment of that course.
* ``course_content_listing`` - each owned course with the library items placed in it.
* ``curation_audit``         - one row per owned course: attributes and thirteen checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.functions.text import (
    clean_html,
    reformat_categories,
    safe_date,
    to_int,
)
from curato.operators.joins import join_in_parts
from curato.operators.ranking import first_per_key
from curato.plans import datasets as D
from curato.plans import rules as R
from curato.plans.context import CatalogContext

TRAIL_CATALOG_COLUMNS = [
    "channel_id", "trail_id", "created_on", "last_edited_on", "categories", "trail_name",
    "description", "duration", "creator_id", "creator_name", "editor_id", "editor_name",
]

CURATION_AUDIT_COLUMNS = [
    "created_on", "channel_id", "channel_external_id", "channel_type", "channel_name",
    "description", "duration", "is_published_to_catalog", "audience", "creator_id",
    "has_instructor_notification", "creator_name",
] + R.AUDIT_CHECKS


def trail_editors(ctx: CatalogContext, trail_ids: DataFrame) -> DataFrame:
    """Per trail, the last edit among contents created in it: date, editor id and name.

    Latest parsed ``last_version_date`` first (unparseable last), then the
    lowest editor id (nulls first), then the lowest publisher username.
    """
    c = ctx.sources.contents.select("origin_channel_id", "last_version_date", "publisher_username")
    c = c.join(trail_ids.select(F.col("channel_id").alias("origin_channel_id")), "origin_channel_id",
               "left_semi")
    c = c.withColumn("edited_on", safe_date("last_version_date")) \
        .withColumn("editor_id", to_int("publisher_username"))
    order = [F.col("edited_on").isNull(), -F.unix_date("edited_on"), "editor_id", "publisher_username"]
    best = first_per_key(c, ["origin_channel_id"], order, payload=["edited_on"])
    users = D.users_by_external_id(ctx)
    best = best.join(users, best["publisher_username"] == users["external_id"], "left")
    return best.select(
        F.col("origin_channel_id").alias("channel_id"),
        F.col("edited_on").alias("last_edited_on"),
        "editor_id",
        F.col("full_name").alias("editor_name"))


def trail_catalog_unsorted(ctx: CatalogContext) -> DataFrame:
    """``trail_catalog`` before the final sort."""
    def build():
        rows = D.scoped_trail_rows(ctx)
        first = first_per_key(rows, ["channel_id"], ["content_id", "channel_categories"])
        trails = first.select("channel_id",
                              reformat_categories("channel_categories").alias("categories"))
        v = ctx.sources.channels.select(
            "channel_id", "channel_number", "channel_name", "creator_id", "description",
            "duration", "creation_date")
        users = D.users_by_external_id(ctx)
        out = (trails.join(v, "channel_id", "inner")
               .join(users, F.col("creator_id") == users["external_id"], "left")
               .drop("external_id")
               .withColumnRenamed("full_name", "creator_full_name")
               .join(trail_editors(ctx, trails), "channel_id", "left"))
        return out.select(
            "channel_id",
            to_int("channel_number").alias("trail_id"),
            safe_date("creation_date").alias("created_on"),
            "last_edited_on",
            "categories",
            F.col("channel_name").alias("trail_name"),
            clean_html("description").alias("description"),
            "duration",
            to_int("creator_id").alias("creator_id"),
            F.coalesce("creator_full_name", F.lit(" ")).alias("creator_name"),
            "editor_id",
            F.coalesce("editor_name", F.lit(" ")).alias("editor_name"),
        )
    return ctx.memo("trail_catalog_unsorted", build)


def trail_catalog(ctx: CatalogContext) -> DataFrame:
    """One cleaned row per owned trail with creator and last editor, newest first."""
    return trail_catalog_unsorted(ctx).orderBy(F.col("created_on").desc_nulls_last())


def trail_assessments(ctx: CatalogContext) -> DataFrame:
    """Assessments each owned trail reaches through content shared with assessed courses.

    A bag join: multiplicities of every input multiply and are kept.
    """
    def build():
        t = D.scoped_trails(ctx).select(
            F.col("content_id"), F.col("channel_external_id").alias("trail_external_id"),
            F.col("channel_name").alias("trail_name"), F.col("content_name").alias("trail_content"))
        c = D.teaching_contents(ctx).select(
            "content_id", F.col("content_name").alias("course_content"),
            F.col("channel_name").alias("course_name"), F.col("channel_external_id").alias("course_ext"))
        a = D.course_assessments(ctx).where(F.col("channel_external_id").isNotNull()).select(
            F.col("content_id").alias("assessment_id"), F.col("channel_external_id").alias("course_ext"))
        q = D.assessment_items(ctx).select(F.col("content_id").alias("assessment_id"), "assessment_name")
        # Course side first: each course's teaching rows times its assessments.
        course_side = c.join(a, "course_ext", "inner").join(q, "assessment_id", "inner")
        # An item in many trails and courses makes rows by the product of both.
        placed = t.groupBy("content_id").agg(F.count(F.lit(1)).alias("in_trails")).join(
            D.scoped_courses(ctx).groupBy("content_id").agg(F.count(F.lit(1)).alias("in_courses")), "content_id")
        out = join_in_parts(t, course_side, "content_id",
                            placed.select("content_id", (F.col("in_trails") * F.col("in_courses")).alias("pairs")))
        return out.select("trail_external_id", "trail_name", "trail_content", "course_content",
                          "course_name", "assessment_id", "assessment_name")
    return ctx.memo("trail_assessments", build)


def course_content_listing(ctx: CatalogContext) -> DataFrame:
    """Each owned course with every library item placed in it; none gives one row of nulls."""
    def build():
        p = R.with_check(ctx, D.course_profiles(ctx).select("channel_id", "channel_name"),
                         "has_blank_content_id")
        l = D.course_placements(ctx).select(
            F.col("channel_id").alias("placement_channel_id"), "content_id")
        out = p.join(l, p["channel_id"] == l["placement_channel_id"], "left")
        return out.select("channel_name", "channel_id", "content_id", "placement_channel_id",
                          "has_blank_content_id")
    return ctx.memo("course_content_listing", build)


def curation_audit(ctx: CatalogContext) -> DataFrame:
    """One row per owned course: twelve attributes and thirteen checks, literal audience mode."""
    return ctx.memo("curation_audit",
                    lambda: R.audit_columns(ctx).select(*CURATION_AUDIT_COLUMNS))
