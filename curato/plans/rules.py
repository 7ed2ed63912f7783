"""Curation checks of owned courses.

Each check returns ``(channel_id, <check>)`` with one row per course profile
and a value that is 0 or 1 (``last_publisher_name`` is a name).  Checks that
probe another table build the set of course ids that hit, from a per-course
aggregate of that table, and left-join it to the profiles; row-level checks
are plain column expressions.  ``audit_columns`` evaluates them all on one
frame for the audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.config import DESCRIPTION_SEPARATORS, STALE_DAYS, TEST_MARKER
from curato.functions.text import (
    age_days,
    contains_ci,
    count_token,
    duration_ok,
    equals_sentinel,
    flag,
    full_name,
    is_missing,
    safe_date,
    strip_single_quotes,
)
from curato.operators.joins import distinct_keys
from curato.plans import datasets as D
from curato.plans.context import CatalogContext

# Checks of the audit, in report order (last_publisher_name is a name, not a flag).
AUDIT_CHECKS = [
    "has_certificate", "has_survey", "uses_template_survey", "has_unpublished_content",
    "last_publisher_name", "shares_content", "no_library_content", "bad_description",
    "bad_duration", "bad_audience", "missing_cover", "duplicate_name", "stale_test_course",
]

# Flags counted on the dashboard.
SUMMARY_CHECKS = [
    "has_certificate", "has_survey", "uses_template_survey", "has_unpublished_content",
    "shares_content", "no_library_content", "bad_description", "bad_duration", "bad_audience",
    "bad_audience_intended", "missing_cover", "duplicate_name", "stale_test_course",
    "has_blank_content_id",
]


# ---- hit sets: channel ids of courses for which a probing check is 1 ----

def certificate_hits(ctx: CatalogContext) -> DataFrame:
    """Channel ids (trailing spaces removed) holding at least one certificate."""
    return ctx.memo("certificate_hits", lambda: ctx.sources.certificates
                    .select(F.rtrim("channel_id").alias("cert_channel")).distinct())


def survey_hits(ctx: CatalogContext) -> DataFrame:
    """Per channel with a survey: whether one of its surveys is a template item itself."""
    def build():
        templates = ctx.scope.ids("template_survey_ids").select(F.col("item_id").alias("template"))
        surveys = D.course_surveys(ctx).where(F.col("channel_id").isNotNull()).select("channel_id", "content_id").distinct()
        return surveys.join(templates, F.col("content_id") == F.col("template"), "left").groupBy("channel_id").agg(
            F.max(flag(F.col("template").isNotNull())).alias("uses_template_survey"))
    return ctx.memo("survey_hits", build)


def placement_features(ctx: CatalogContext) -> DataFrame:
    """Per channel with a library placement: unpublished and blank-id indicators, latest publisher.

    One pass over the placements: each row is left-joined to the users whose
    username is its publisher, and one aggregate per channel keeps the two
    indicators and the best publisher candidate (latest parsed version date,
    unparseable last, then lowest username, then lowest external id) among
    unpublished rows with a non-empty publisher.
    """
    def build():
        placed = D.course_placements(ctx)
        candidate = (equals_sentinel("is_published", "false")
                     & F.col("publisher_username").isNotNull()
                     & ~equals_sentinel("publisher_username", ""))
        users = ctx.sources.users.select(
            "username", "external_id", full_name("first_name", "last_name").alias("full_name"))
        rows = placed.join(users, placed["publisher_username"] == users["username"], "left") \
            .withColumn("version_on", safe_date("last_version_date"))
        best = F.struct(F.col("version_on").isNull().alias("o0"), (-F.unix_date("version_on")).alias("o1"),
                        F.col("username").alias("o2"), F.col("external_id").alias("o3"),
                        F.col("full_name").alias("name"))
        return rows.groupBy("channel_id").agg(
            F.max(flag(equals_sentinel("is_published", "false"))).alias("has_unpublished_content"),
            F.max(flag(equals_sentinel("content_id", ""))).alias("has_blank_content_id"),
            F.min(F.when(candidate & F.col("username").isNotNull(), best)).alias("__publisher"),
        ).select("channel_id", "has_unpublished_content", "has_blank_content_id",
                 F.col("__publisher.name").alias("last_publisher_name"))
    return ctx.memo("placement_features", build)


def placement_hits(ctx: CatalogContext) -> DataFrame:
    """Per channel with a library placement: unpublished and blank-id indicators."""
    return placement_features(ctx).select("channel_id", "has_unpublished_content", "has_blank_content_id")


def shares_content_hits(ctx: CatalogContext) -> DataFrame:
    """Courses holding an item that a course with a greater channel id holds too, or holding it twice.

    Equal to "some row of the course ranks above 1" in ``content_reuse``, but
    computed from two aggregates, so a widely reused item never needs a sort
    of all its placements in one task.
    """
    def build():
        # Owned course ids: every scoped row's channel has a channels row, so
        # these are exactly the course profiles' ids.
        p = distinct_keys(D.scoped_course_rows(ctx), ["channel_id"])
        placed = D.course_placements(ctx).select("content_id", "channel_id").join(p, "channel_id")
        per_pair = placed.groupBy("content_id", "channel_id").agg(F.count(F.lit(1)).alias("n"))
        top = placed.groupBy("content_id").agg(F.max("channel_id").alias("top_channel"))
        hit = per_pair.join(top, "content_id").where(
            (F.col("n") > 1) | (F.col("channel_id") < F.col("top_channel")))
        return hit.select("channel_id").distinct()
    return ctx.memo("shares_content_hits", build)


def duplicate_name_max(ctx: CatalogContext) -> DataFrame:
    """Per name key of owned course rows, the greatest external id."""
    def build():
        rows = D.scoped_courses(ctx).select(
            F.lower(F.trim(strip_single_quotes("channel_name"))).alias("dup_key"),
            "channel_external_id")
        return rows.where(F.col("dup_key").isNotNull()).groupBy("dup_key").agg(
            F.max("channel_external_id").alias("dup_max_id"))
    return ctx.memo("duplicate_name_max", build)


def last_publisher_names(ctx: CatalogContext) -> DataFrame:
    """Per course, the name of the latest publisher of an unpublished library item it holds."""
    return placement_features(ctx).where(F.col("last_publisher_name").isNotNull()) \
        .select("channel_id", "last_publisher_name")


def last_publisher_name_literal(ctx: CatalogContext) -> DataFrame:
    """The uncorrelated form: one global lookup of publisher names under a per-course guard.

    The guard of a course is "it holds an unpublished library item with a
    non-empty publisher".  The name is looked up over *all* such placements,
    not the course's own; when they resolve to exactly one distinct user name,
    every guarded course shows it.  A lookup that resolves to several names
    has no single answer: those courses get null, and ``lookup_names``
    reports how many names competed.  The correlated form is
    ``last_publisher_names``.
    """
    p = D.course_profiles(ctx).select("channel_id")
    cand = D.course_placements(ctx).where(
        equals_sentinel("is_published", "false")
        & F.col("publisher_username").isNotNull()
        & ~equals_sentinel("publisher_username", ""))
    users = ctx.sources.users.select("username", full_name("first_name", "last_name").alias("full_name"))
    names = cand.join(users, cand["publisher_username"] == users["username"], "inner") \
        .agg(F.count_distinct("full_name").alias("lookup_names"), F.min("full_name").alias("name"))
    lookup_names = names.select("lookup_names").scalar()
    only_name = names.select(F.when(F.col("lookup_names") == 1, F.col("name"))).scalar()
    guarded = p.join(distinct_keys(cand, ["channel_id"]).withColumn("guard", F.lit(True)),
                     "channel_id", "left")
    return guarded.select(
        "channel_id",
        F.when(F.col("guard"), only_name).alias("last_publisher_name"),
        F.when(F.col("guard"), lookup_names).otherwise(F.lit(0)).cast("long").alias("lookup_names"))


# ---- row-level checks on a course profile ----

def bad_description_col(description: Column) -> Column:
    return flag(description.isNotNull()
                & (count_token(description, "|") != F.lit(DESCRIPTION_SEPARATORS)))


def bad_duration_col(duration: Column) -> Column:
    return flag(~duration_ok(duration))


def bad_audience_col(audience: Column) -> Column:
    """The audience check in its literal mode: any recorded audience is flagged.

    The check's length arithmetic sums four lengths that are all zero only for
    blank text, so every non-null audience gives 1, even a correct one, and
    null gives 0.  ``bad_audience_intended_col`` is the strict comparison.
    """
    return flag(audience.isNotNull())


def bad_audience_intended_col(audience: Column, required: tuple[str, ...]) -> Column:
    """0 only when the audience holds exactly the required profiles, each once, in any order."""
    pieces = F.array_sort(F.transform(F.split(audience, ","), lambda x: F.trim(x)))
    wanted = F.array_sort(F.array(*[F.lit(r) for r in required]))
    return flag(~F.coalesce(pieces == wanted, F.lit(False)))


def missing_cover_col(icon: Column) -> Column:
    return flag(is_missing(icon))


def stale_test_course_col(name: Column, created_on: Column, as_of) -> Column:
    return flag(contains_ci(name, TEST_MARKER) & created_on.isNotNull()
                & (age_days(created_on, as_of) > F.lit(STALE_DAYS)))


# ---- the audit frame ----

def _hit_flag(p: DataFrame, hits: DataFrame, name: str) -> DataFrame:
    """Left-join a set of channel ids and turn membership into a 0/1 column."""
    marker = f"__{name}"
    hits = hits.select(F.col("channel_id").alias(marker + "_id")).withColumn(marker, F.lit(1))
    out = p.join(hits, p["channel_id"] == hits[marker + "_id"], "left")
    return out.withColumn(name, F.coalesce(marker, F.lit(0))).drop(marker, marker + "_id")


def with_check(ctx: CatalogContext, p: DataFrame, name: str) -> DataFrame:
    """Add one check column to a frame of course profiles."""
    scope = ctx.scope
    if name == "has_certificate":
        certs = certificate_hits(ctx).withColumn("__cert", F.lit(1))
        out = p.join(certs, F.rtrim(p["channel_id"]) == certs["cert_channel"], "left")
        return out.withColumn(name, F.coalesce("__cert", F.lit(0))).drop("__cert", "cert_channel")
    if name == "has_survey":
        return _hit_flag(p, survey_hits(ctx), name)
    if name == "uses_template_survey":
        return _hit_flag(p, survey_hits(ctx).where(F.col(name) == 1), name)
    if name == "has_unpublished_content":
        return _hit_flag(p, placement_hits(ctx).where(F.col(name) == 1), name)
    if name == "has_blank_content_id":
        return _hit_flag(p, placement_hits(ctx).where(F.col(name) == 1), name)
    if name == "no_library_content":
        out = _hit_flag(p, placement_hits(ctx), "__placed_any")
        return out.withColumn(name, F.lit(1) - F.col("__placed_any")).drop("__placed_any")
    if name == "shares_content":
        return _hit_flag(p, shares_content_hits(ctx), name)
    if name == "last_publisher_name":
        return p.join(last_publisher_names(ctx), "channel_id", "left")
    if name == "duplicate_name":
        out = p.withColumn("dup_key", F.lower(F.trim("channel_name"))).join(
            duplicate_name_max(ctx), "dup_key", "left")
        return out.withColumn(name, flag(F.col("channel_external_id") < F.col("dup_max_id"))) \
            .drop("dup_key", "dup_max_id")
    if name == "bad_description":
        return p.withColumn(name, bad_description_col(F.col("description")))
    if name == "bad_duration":
        return p.withColumn(name, bad_duration_col(F.col("duration")))
    if name == "bad_audience":
        return p.withColumn(name, bad_audience_col(F.col("audience")))
    if name == "bad_audience_intended":
        return p.withColumn(name, bad_audience_intended_col(F.col("audience"), scope.required_audiences))
    if name == "missing_cover":
        return p.withColumn(name, missing_cover_col(F.col("icon_href")))
    if name == "stale_test_course":
        return p.withColumn(name, stale_test_course_col(F.col("channel_name"), F.col("created_on"),
                                                        scope.as_of))
    raise KeyError(f"unknown check {name}")


ALL_CHECKS = AUDIT_CHECKS + ["bad_audience_intended", "has_blank_content_id"]


def audit_columns(ctx: CatalogContext) -> DataFrame:
    """Course profiles with every check as a column (all flags, both audience modes).

    Five left joins on small per-course aggregates: certificates, surveys,
    placements (unpublished, blank id, publisher), shared items, and the
    per-name maximum external id.
    """
    def build():
        scope = ctx.scope
        p = D.course_profiles(ctx)
        certs = certificate_hits(ctx).withColumn("__cert", F.lit(1))
        surveys = survey_hits(ctx).withColumn("__survey", F.lit(1))
        places = placement_features(ctx).withColumn("__placed", F.lit(1))
        shares = shares_content_hits(ctx).withColumn("__shares", F.lit(1))
        out = (p.join(certs, F.rtrim(p["channel_id"]) == certs["cert_channel"], "left").drop("cert_channel")
               .join(surveys, "channel_id", "left")
               .join(places, "channel_id", "left")
               .join(shares, "channel_id", "left")
               .withColumn("dup_key", F.lower(F.trim("channel_name")))
               .join(duplicate_name_max(ctx), "dup_key", "left"))
        return out.select(
            *p.columns,
            F.coalesce("__cert", F.lit(0)).alias("has_certificate"),
            F.coalesce("__survey", F.lit(0)).alias("has_survey"),
            F.coalesce("uses_template_survey", F.lit(0)).alias("uses_template_survey"),
            F.coalesce("has_unpublished_content", F.lit(0)).alias("has_unpublished_content"),
            "last_publisher_name",
            F.coalesce("__shares", F.lit(0)).alias("shares_content"),
            flag(F.col("__placed").isNull()).alias("no_library_content"),
            bad_description_col(F.col("description")).alias("bad_description"),
            bad_duration_col(F.col("duration")).alias("bad_duration"),
            bad_audience_col(F.col("audience")).alias("bad_audience"),
            bad_audience_intended_col(F.col("audience"), scope.required_audiences)
            .alias("bad_audience_intended"),
            missing_cover_col(F.col("icon_href")).alias("missing_cover"),
            flag(F.col("channel_external_id") < F.col("dup_max_id")).alias("duplicate_name"),
            stale_test_course_col(F.col("channel_name"), F.col("created_on"), scope.as_of)
            .alias("stale_test_course"),
            F.coalesce("has_blank_content_id", F.lit(0)).alias("has_blank_content_id"),
        )
    return ctx.memo("audit_columns", build)


def check(ctx: CatalogContext, name: str) -> DataFrame:
    """One check as ``(channel_id, name)`` for every owned course."""
    return with_check(ctx, D.course_profiles(ctx), name).select("channel_id", name)
