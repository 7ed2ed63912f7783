"""Derived datasets the reports and audit rules are made of.

Scope: a channel is *owned* when its creator is on the team, or has no creator
(``''``) and, for courses only, an audience row matching the orphan pattern.
Classes (channels pointing at a master course) are never in scope.  A *trail*
is a channel whose name, without single quotes, starts with ``TR ``; every
other channel is a *course*.

Assignment-grain joins shuffle on ``channel_id``; the hot keys of this data
(a welcome item in a tenth of all rows, template surveys) are content ids, so
joins on ``content_id`` either broadcast a size-checked side or pre-aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.config import ASSESSMENT_MARKER, SURVEY_MARKER, TRAIL_PREFIX
from curato.functions.text import (
    audience_text,
    contains_ci,
    equals_sentinel,
    full_name,
    safe_date,
    starts_with_ci,
    strip_double_quotes,
    strip_single_quotes,
)
from curato.operators.joins import distinct_keys, left_join_small_left
from curato.operators.ranking import common_prefix, first_per_key, rank_desc
from curato.plans.context import CatalogContext

ASSIGNMENT_COLUMNS = [
    "channel_id", "channel_external_id", "channel_name", "channel_type",
    "channel_categories", "master_course_external_id", "content_id", "content_name",
]


def _standalone(assignments: DataFrame) -> DataFrame:
    """Assignment rows of channels that are not classes; the prefix test is one that the Parquet scan can apply."""
    master = F.col("master_course_external_id")
    return assignments.where(master.startswith("NULL") & equals_sentinel(master, "NULL"))


def _is_trail(name_col: Column) -> Column:
    return starts_with_ci(strip_single_quotes(name_col), TRAIL_PREFIX)


def _owned_or_blank_creator(ctx: CatalogContext) -> DataFrame:
    """Channels whose creator is on the team or blank: the only ones either scope can keep."""
    team = ctx.scope.ids("team_ids").select(F.rtrim("item_id").alias("member")).distinct()
    channels = ctx.sources.channels.select("channel_id", "creator_id")
    return channels.join(team, F.rtrim("creator_id") == F.col("member"), "left") \
        .where(F.col("member").isNotNull() | equals_sentinel("creator_id", "")) \
        .select("channel_id", "creator_id", F.col("member").isNotNull().alias("on_team"))


def scoped_course_rows(ctx: CatalogContext) -> DataFrame:
    """Owned course rows with every assignments column, the creator and the audience row."""
    def build():
        scope = ctx.scope
        a = _standalone(ctx.sources.assignments).where(~_is_trail(F.col("channel_name")))
        v = _owned_or_blank_creator(ctx)
        e = ctx.sources.catalog_entries.select("channel_id", "profile_ids")
        rows = a.join(v, "channel_id", "inner").join(e, "channel_id", "left")
        keep = F.col("on_team") | (
            equals_sentinel("creator_id", "") & F.col("profile_ids").ilike(scope.orphan_audience_pattern))
        return rows.where(keep).select(*ASSIGNMENT_COLUMNS, "creator_id", "profile_ids")
    return ctx.memo("scoped_course_rows", build)


def scoped_courses(ctx: CatalogContext) -> DataFrame:
    """Assignment rows of the team's standalone courses, one per (row, audience row) pair."""
    return scoped_course_rows(ctx).select(
        "channel_id", "channel_external_id", "channel_name", "content_id", "content_name",
        "creator_id", "profile_ids")


def scoped_trail_rows(ctx: CatalogContext) -> DataFrame:
    """Owned trail rows with every assignments column (raw) and the creator."""
    def build():
        a = _standalone(ctx.sources.assignments).where(_is_trail(F.col("channel_name")))
        v = _owned_or_blank_creator(ctx)
        return a.join(v, "channel_id", "inner").select(*ASSIGNMENT_COLUMNS, "creator_id")
    return ctx.memo("scoped_trail_rows", build)


def scoped_trails(ctx: CatalogContext) -> DataFrame:
    """Assignment rows of the team's trails; external id and names without single quotes."""
    return scoped_trail_rows(ctx).select(
        "channel_id",
        strip_single_quotes("channel_external_id").alias("channel_external_id"),
        strip_single_quotes("channel_name").alias("channel_name"),
        "content_id",
        strip_single_quotes("content_name").alias("content_name"),
        "creator_id")


def created_in(ctx: CatalogContext, *workspace_lists: str) -> DataFrame:
    """Contents created in the workspaces of the named scope lists."""
    workspaces = ctx.scope.ids(*workspace_lists).withColumnRenamed("item_id", "origin_channel_id")
    return ctx.sources.contents.join(workspaces, "origin_channel_id", "left_semi")


def owned_course_ids(ctx: CatalogContext) -> DataFrame:
    """``channel_id`` of every course that has a profile."""
    return ctx.memo("owned_course_ids", lambda: scoped_course_rows(ctx).select("channel_id").distinct())


def assessment_items(ctx: CatalogContext) -> DataFrame:
    """Contents of the assessment workspaces whose unquoted name carries the assessment marker."""
    def build():
        c = created_in(ctx, "assessment_workspaces")
        name = strip_double_quotes("name")
        return c.where(contains_ci(name, ASSESSMENT_MARKER)).select(
            "content_id", name.alias("assessment_name"))
    return ctx.memo("assessment_items", build)


def course_assessments(ctx: CatalogContext) -> DataFrame:
    """Each assessment with every owned course row holding it; unused ones with a null course."""
    def build():
        q = assessment_items(ctx).select("content_id")
        c = scoped_courses(ctx).select(
            "content_id", strip_single_quotes("channel_external_id").alias("channel_external_id"))
        return left_join_small_left(q, c, "content_id").select("content_id", "channel_external_id")
    return ctx.memo("course_assessments", build)


def teaching_contents(ctx: CatalogContext) -> DataFrame:
    """Rows of owned courses that hold an assessment, minus assessment and survey items."""
    def build():
        rows = scoped_courses(ctx).select(
            "content_id",
            strip_single_quotes("channel_name").alias("channel_name"),
            strip_single_quotes("content_name").alias("content_name"),
            strip_single_quotes("channel_external_id").alias("channel_external_id"))
        rows = rows.where(~contains_ci("content_name", ASSESSMENT_MARKER)
                          & ~contains_ci("content_name", SURVEY_MARKER))
        assessed = distinct_keys(course_assessments(ctx), ["channel_external_id"])
        return rows.join(assessed, "channel_external_id", "left_semi").select(
            "content_id", "channel_name", "content_name", "channel_external_id")
    return ctx.memo("teaching_contents", build)


def course_surveys(ctx: CatalogContext) -> DataFrame:
    """Every placement of a survey item (name starting with the survey marker) in any channel."""
    def build():
        name = strip_single_quotes("content_name")
        return ctx.sources.assignments.where(starts_with_ci(name, SURVEY_MARKER)).select(
            "content_id", name.alias("content_name"), "channel_id")
    return ctx.memo("course_surveys", build)


def library_items(ctx: CatalogContext) -> DataFrame:
    """Contents created in the library workspaces."""
    return created_in(ctx, "library_workspaces")


def library_placements(ctx: CatalogContext) -> DataFrame:
    """Library items with every channel using them; an unused item once, with a null channel."""
    def build():
        items = library_items(ctx).select(
            "content_id", "is_published", "publisher_username", "last_version_date")
        uses = ctx.sources.assignments.select("content_id", "channel_id", "channel_name")
        return left_join_small_left(items, uses, "content_id").select(
            "content_id", "channel_id", "channel_name", "is_published",
            "publisher_username", "last_version_date")
    return ctx.memo("library_placements", build)


def course_placements(ctx: CatalogContext) -> DataFrame:
    """Library placements in a channel (unused items left out)."""
    return library_placements(ctx).where(F.col("channel_id").isNotNull())


def users_by_external_id(ctx: CatalogContext) -> DataFrame:
    """External id -> display name (external ids are unique)."""
    u = ctx.sources.users
    return u.select("external_id", full_name("first_name", "last_name").alias("full_name"))


def course_profiles(ctx: CatalogContext) -> DataFrame:
    """One row per owned course, enriched from its channel and creator.

    Among the course's scoped rows (one per assignment row and audience row)
    the profile takes the row with the lowest content id, then the lowest
    readable audience, then the lowest remaining assignment columns in table
    order; every comparison is ascending with nulls first and binary text
    order.  The creation date is parsed strictly (``safe_date``); the creator
    name is ``first last`` with missing parts empty, a single space when the
    creator is unknown.
    """
    def build():
        rows = scoped_course_rows(ctx).withColumn("audience", audience_text("profile_ids"))
        order = ["content_id", "audience", "channel_external_id", "channel_name", "channel_type",
                 "channel_categories", "master_course_external_id", "content_name"]
        best = first_per_key(rows, ["channel_id"], order)
        v = ctx.sources.channels.select(
            "channel_id", "creator_id", "description", "duration", "creation_date",
            "has_instructor_notification", "is_published_to_catalog", "icon_href")
        users = users_by_external_id(ctx)
        prof = best.join(v, "channel_id", "inner").join(
            users, F.col("creator_id") == users["external_id"], "left")
        return prof.select(
            "channel_id",
            safe_date("creation_date").alias("created_on"),
            "channel_external_id",
            "channel_type",
            strip_single_quotes("channel_name").alias("channel_name"),
            "description",
            "duration",
            "has_instructor_notification",
            "audience",
            "creator_id",
            F.coalesce("full_name", F.lit(" ")).alias("creator_name"),
            "is_published_to_catalog",
            "icon_href",
        )
    return ctx.memo("course_profiles", build)


def content_reuse(ctx: CatalogContext) -> DataFrame:
    """Library placements in owned courses, ranked per item from the highest channel id down.

    Rows of one item with the same channel id take consecutive ranks, so a
    course holding an item twice has a rank above 1.  The rank is assembled
    from aggregates (``rank_desc``), so an item used by many courses never
    lands in a single task.
    """
    def build():
        p = course_profiles(ctx).select("channel_id", F.col("channel_name").alias("course_name"))
        placed = course_placements(ctx).select("content_id", "channel_id").join(p, "channel_id", "inner")
        bucket_chars = len(common_prefix(ctx.sources.channels, "channel_id")) + 2
        return rank_desc(placed, "content_id", "channel_id", "reuse_rank", bucket_chars).select(
            "content_id", "channel_id", "course_name", "reuse_rank")
    return ctx.memo("content_reuse", build)


def course_name_pairs(ctx: CatalogContext) -> DataFrame:
    """Distinct pairs of owned course rows with equal trimmed, case-folded names; id1 < id2.

    External ids compare as text (``'10' < '9'``); accents and Unicode form
    still distinguish names.  This is an equi-join on the name key: only
    courses sharing a name meet.
    """
    def build():
        rows = scoped_courses(ctx).select(
            F.col("channel_external_id").alias("id"),
            strip_single_quotes("channel_name").alias("name")).distinct()
        rows = rows.withColumn("key", F.lower(F.trim("name"))).where(F.col("key").isNotNull())
        left = rows.select(F.col("id").alias("id1"), F.col("name").alias("name1"), "key")
        right = rows.select(F.col("id").alias("id2"), F.col("name").alias("name2"), "key")
        pairs = left.join(right, "key", "inner").where(F.col("id1") < F.col("id2"))
        return pairs.select("id1", "id2", "name1", "name2", F.lit(1).alias("distance")).distinct()
    return ctx.memo("course_name_pairs", build)


def first_content_per_channel(assignments: DataFrame) -> DataFrame:
    """One assignments row per channel: the lowest content id, then the other columns in order."""
    order = [c for c in ASSIGNMENT_COLUMNS if c not in ("channel_id",)]
    order = ["content_id"] + [c for c in order if c != "content_id"]
    best = first_per_key(assignments, ["channel_id"], order)
    return best.select(*ASSIGNMENT_COLUMNS)


def channel_label(rows: DataFrame) -> DataFrame:
    """Per channel, the unquoted name of its row with the lowest content id (then lowest name)."""
    best = first_per_key(rows, ["channel_id"], ["content_id", "channel_name"])
    return best.select("channel_id", strip_single_quotes("channel_name").alias("label"))
