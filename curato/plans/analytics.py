"""Per-item and per-group analytics of the catalog: usage, coverage, dashboards.

Counts of distinct values per item are planned by Spark as a two-level
aggregate (first by item and value, then by item), so an item placed in a
tenth of all channels is spread over many tasks in the first level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.config import ASSESSMENT_MARKER, STALE_DAYS, SURVEY_MARKER
from curato.functions.text import (
    age_days,
    audience_profiles,
    contains_ci,
    equals_sentinel,
    is_missing,
    name_key,
    strip_single_quotes,
    utc_date,
)
from curato.operators.graph import connected_components
from curato.operators.intervals import merged_intervals
from curato.operators.joins import count_reached, distinct_keys, left_join_small_left
from curato.operators.similarity import edit_distance_pairs, jaccard_pairs
from curato.plans import datasets as D
from curato.plans import rules as K
from curato.plans.context import CatalogContext
from curato.session import stored

# Checks counted as curation issues per creator.
CREATOR_ISSUE_CHECKS = [
    "bad_description", "bad_duration", "missing_cover", "duplicate_name", "stale_test_course",
    "no_library_content", "has_unpublished_content",
]


def course_age_days(ctx: CatalogContext) -> DataFrame:
    p = D.course_profiles(ctx)
    return p.select("channel_id", age_days("created_on", ctx.scope.as_of).alias("age_days"))


def audit_summary(ctx: CatalogContext) -> DataFrame:
    """How many owned courses each check flags (one row per check)."""
    a = K.audit_columns(ctx)
    sums = a.agg(F.count(F.lit(1)).alias("courses"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in K.SUMMARY_CHECKS])
    stack = ", ".join(f"'{c}', `{c}`" for c in K.SUMMARY_CHECKS)
    return sums.selectExpr(f"stack({len(K.SUMMARY_CHECKS)}, {stack}) AS (check_name, flagged)",
                           "courses")


def audit_by_creator(ctx: CatalogContext) -> DataFrame:
    """Curation issues of owned courses grouped by the course creator."""
    a = K.audit_columns(ctx)
    issues = sum((F.col(c) for c in CREATOR_ISSUE_CHECKS[1:]), F.col(CREATOR_ISSUE_CHECKS[0]))
    per = a.select("creator_id", "creator_name", issues.alias("issues"))
    return per.groupBy("creator_id").agg(
        F.min("creator_name").alias("creator_name"),
        F.count(F.lit(1)).alias("courses"),
        F.count(F.when(F.col("issues") > 0, 1)).alias("courses_with_issue"),
        F.sum("issues").cast("long").alias("issue_count"))


def _shared_items(ctx: CatalogContext, rows: DataFrame) -> DataFrame:
    """(channel_id, content_id) of teaching content: not blank, not from a workspace."""
    workspace_items = D.created_in(ctx, "assessment_workspaces", "library_workspaces").select("content_id").distinct()
    pairs = rows.select("channel_id", "content_id").where(F.col("content_id") != "").distinct()
    return pairs.join(workspace_items, "content_id", "left_anti")


def trail_courses(ctx: CatalogContext) -> DataFrame:
    """(trail_id, course_id, shared_items) of owned trails and courses that share teaching content."""
    trails = _shared_items(ctx, D.scoped_trail_rows(ctx)).withColumnRenamed("channel_id", "trail_id")
    courses = _shared_items(ctx, D.scoped_course_rows(ctx)).withColumnRenamed("channel_id", "course_id")
    return trails.join(courses, "content_id", "inner").groupBy("trail_id", "course_id").agg(
        F.count(F.lit(1)).alias("shared_items"))


def trail_course_links(ctx: CatalogContext) -> DataFrame:
    """Owned trail x owned course pairs sharing teaching content, with the number of shared items."""
    links = trail_courses(ctx)
    linked = links.select(F.col("trail_id").alias("channel_id")).unionByName(
        links.select(F.col("course_id").alias("channel_id"))).distinct()
    labels = D.channel_label(ctx.sources.assignments.join(linked, "channel_id", "left_semi"))
    t = labels.select(F.col("channel_id").alias("trail_id"), F.col("label").alias("trail_name"))
    c = labels.select(F.col("channel_id").alias("course_id"), F.col("label").alias("course_name"))
    return links.join(t, "trail_id", "left").join(c, "course_id", "left").select(
        "trail_id", "course_id", "trail_name", "course_name", "shared_items")


def _reachable(ctx: CatalogContext) -> tuple[DataFrame, DataFrame]:
    """What the trail assessment report reaches through each content item, without building its rows.

    The first frame has (content_id, course_name, rows): how many report rows a
    trail's placement of the item yields through the course.  The second has
    the distinct (content_id, assessment_id).
    """
    items = D.assessment_items(ctx).groupBy("content_id").agg(F.count(F.lit(1)).alias("items"))
    used = D.course_assessments(ctx).where(F.col("channel_external_id").isNotNull()) \
        .groupBy("content_id", "channel_external_id").agg(F.count(F.lit(1)).alias("uses")).join(items, "content_id")
    used = stored(used, "assessments-in-courses")
    per_course = used.groupBy("channel_external_id").agg(F.sum(F.col("items") * F.col("uses")).alias("assessments"))
    taught = stored(D.teaching_contents(ctx).groupBy("content_id", "channel_external_id", "channel_name").agg(
        F.count(F.lit(1)).alias("placements")), "taught-items")
    courses = taught.join(per_course, "channel_external_id").groupBy(
        "content_id", F.col("channel_name").alias("course_name")).agg(
        F.sum(F.col("placements") * F.col("assessments")).alias("rows"))
    assessments = taught.select("content_id", "channel_external_id").distinct().join(
        used.select(F.col("content_id").alias("assessment_id"), "channel_external_id"), "channel_external_id") \
        .select("content_id", "assessment_id").distinct()
    return courses, assessments


def trail_assessment_coverage(ctx: CatalogContext) -> DataFrame:
    """Per owned trail: distinct assessments and assessed courses it reaches, and rows of the assessment report."""
    courses, assessments = _reachable(ctx)
    courses = stored(courses, "reached-courses")
    trail = F.struct(F.col("channel_external_id").alias("trail_external_id"), F.col("channel_name").alias("trail_name"))
    placed = stored(D.scoped_trails(ctx).groupBy("content_id", trail.alias("trail")).agg(F.count(F.lit(1)).alias("placements")), "trail-items")
    rows = placed.join(courses.groupBy("content_id").agg(F.sum("rows").alias("rows")), "content_id")
    none = F.lit(0).cast("long")
    counts = rows.select("trail", none.alias("assessments"), none.alias("courses"), (F.col("placements") * F.col("rows")).alias("rows")) \
        .unionByName(count_reached(placed, assessments, "trail", "content_id", "assessment_id").select(
            "trail", F.col("reached").alias("assessments"), none.alias("courses"), none.alias("rows"))) \
        .unionByName(count_reached(placed, courses, "trail", "content_id", "course_name").select(
            "trail", none.alias("assessments"), F.col("reached").alias("courses"), none.alias("rows")))
    return counts.groupBy("trail").agg(*[F.sum(c).alias(c) for c in ("assessments", "courses", "rows")]).select(
        "trail.*", "assessments", "courses", "rows")


def assessment_usage(ctx: CatalogContext) -> DataFrame:
    """Per assessment item: how many owned courses hold it and how many owned trails reach it."""
    q = D.assessment_items(ctx)
    courses = D.course_assessments(ctx).groupBy("content_id").agg(
        F.count_distinct("channel_external_id").alias("courses"))
    held = D.scoped_trails(ctx).select("content_id", F.col("channel_external_id").alias("trail"))
    trails = count_reached(_reachable(ctx)[1], held, "assessment_id", "content_id", "trail").select(
        F.col("assessment_id").alias("content_id"), F.col("reached").alias("trails"))
    out = q.join(courses, "content_id", "left").join(trails, "content_id", "left")
    return out.select("content_id", "assessment_name",
                      F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
                      F.coalesce("trails", F.lit(0)).cast("long").alias("trails"))


def library_item_usage(ctx: CatalogContext) -> DataFrame:
    items = D.library_items(ctx).select("content_id", "name", "origin_channel_id")
    placed = D.course_placements(ctx).select("content_id", "channel_id")
    owned = D.owned_course_ids(ctx).withColumn("__owned", F.lit(True))
    per = placed.join(owned, "channel_id", "left").groupBy("content_id").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_distinct("channel_id").alias("channels"),
        F.count_distinct(F.when(F.col("__owned"), F.col("channel_id"))).alias("courses"))
    out = items.join(per, "content_id", "left")
    return out.select("content_id", "name", "origin_channel_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("placements", "channels", "courses")])


def unused_library_items(ctx: CatalogContext) -> DataFrame:
    used = distinct_keys(ctx.sources.assignments, ["content_id"])
    return D.library_items(ctx).join(used, "content_id", "left_anti").select(
        "content_id", "name", "origin_channel_id", "is_published")


def top_library_items(ctx: CatalogContext, top: int = 20) -> DataFrame:
    """The ``top`` library items held by the most owned courses (ties by content id)."""
    usage = library_item_usage(ctx).select("content_id", "name", "courses")
    best = usage.orderBy(F.col("courses").desc(), F.col("content_id").asc()).limit(top)
    w = Window.orderBy(F.col("courses").desc(), F.col("content_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "content_id", "name", "courses")


def content_channel_counts(assignments: DataFrame) -> DataFrame:
    out = assignments.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("channel_id").alias("channels"))
    return out.withColumn("repeated_placements", F.col("placements") - F.col("channels"))


def audience_profile_counts(ctx: CatalogContext) -> DataFrame:
    p = D.course_profiles(ctx).select("channel_id", F.explode(audience_profiles("audience")).alias("profile"))
    counts = p.groupBy("profile").agg(F.count_distinct("channel_id").alias("courses"))
    return counts.withColumn("is_required", F.col("profile").isin(list(ctx.scope.required_audiences)))


def course_learner_counts(ctx: CatalogContext) -> DataFrame:
    """Exact distinct learners and certificates of each owned course.

    Certificates are counted before the join, so the mandatory course's many records never meet in one task.
    """
    p = D.owned_course_ids(ctx)
    per = ctx.sources.certificates.groupBy("channel_id").agg(
        F.count_distinct("user_external_id").alias("learners"),
        F.count_distinct("certificate_id").alias("certificates"))
    out = p.join(per, "channel_id", "left")
    return out.select("channel_id", F.coalesce("learners", F.lit(0)).cast("long").alias("learners"),
                      F.coalesce("certificates", F.lit(0)).cast("long").alias("certificates"))


def approx_course_learners(certificates: DataFrame, log_buckets: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct learners per channel, off by about 1% for large ones.

    The sketch of a channel with few learners lists them, so it stays small and exact.
    """
    sketch = F.hll_sketch_agg("user_external_id", log_buckets)
    return certificates.groupBy("channel_id").agg(F.hll_sketch_estimate(sketch).alias("learners_estimate"))


def certificate_latency_quantiles(certificates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 delivery delay per load month (one record per certificate id)."""
    once = certificates.select("certificate_id", "issued_at", "loaded_at").dropDuplicates(["certificate_id"])
    delay = (F.unix_micros("loaded_at") - F.unix_micros("issued_at")) / F.lit(1_000_000.0)
    rows = once.select(F.trunc(utc_date("loaded_at"), "month").alias("load_month"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("load_month").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return out.select("load_month", "records",
                      F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
                      F.col("q")[2].alias("p99_seconds"))


def teaching_memberships(ctx: CatalogContext) -> DataFrame:
    """(channel_id, content_id) of owned courses holding non-blank, non-workspace content."""
    courses = D.owned_course_ids(ctx)
    held = ctx.sources.assignments.select("channel_id", "content_id").join(courses, "channel_id", "left_semi")
    return _shared_items(ctx, held)


def content_share_components(ctx: CatalogContext) -> DataFrame:
    """Clusters of owned courses connected through teaching content they share."""
    nodes = D.owned_course_ids(ctx).select(F.col("channel_id").alias("node"))
    links = teaching_memberships(ctx).select(F.col("channel_id").alias("node"),
                                               F.col("content_id").alias("item"))
    comp = connected_components(nodes, links)
    return comp.select(F.col("node").alias("channel_id"), "component_id",
                       F.col("component_size").cast("long").alias("component_size"))


def _course_keys(ctx: CatalogContext) -> DataFrame:
    p = D.course_profiles(ctx)
    return p.select("channel_id", "channel_name", name_key("channel_name").alias("key")) \
        .where(F.col("key").isNotNull())


def _expand_key_pairs(keys: DataFrame, key_pairs: DataFrame, extra: list[str]) -> DataFrame:
    """Turn pairs of keys into pairs of courses ordered by channel id."""
    a = keys.select(F.col("channel_id").alias("ca"), F.col("channel_name").alias("na"), F.col("key").alias("text1"))
    b = keys.select(F.col("channel_id").alias("cb"), F.col("channel_name").alias("nb"), F.col("key").alias("text2"))
    pairs = key_pairs.join(a, "text1").join(b, "text2")
    first = F.col("ca") < F.col("cb")
    return pairs.select(
        F.when(first, F.col("ca")).otherwise(F.col("cb")).alias("channel_id1"),
        F.when(first, F.col("cb")).otherwise(F.col("ca")).alias("channel_id2"),
        F.when(first, F.col("na")).otherwise(F.col("nb")).alias("name1"),
        F.when(first, F.col("nb")).otherwise(F.col("na")).alias("name2"),
        *extra)


def near_duplicate_course_names(ctx: CatalogContext, max_edits: int = 2) -> DataFrame:
    """Owned course pairs whose name keys differ by 1 to ``max_edits`` character edits."""
    keys = _course_keys(ctx)
    key_pairs = edit_distance_pairs(keys.select(F.col("key").alias("text")), "text", max_edits)
    return _expand_key_pairs(keys, key_pairs, ["distance"])


def similar_course_names_approx(ctx: CatalogContext, threshold: float = 0.7) -> DataFrame:
    """Owned course pairs whose name trigram sets overlap with Jaccard index >= ``threshold``.

    Courses sharing one name key pair with similarity 1.0; distinct keys are
    found by MinHash banding and scored exactly.
    """
    keys = _course_keys(ctx).where(F.length("key") >= 3)
    key_pairs = jaccard_pairs(keys.select(F.col("key").alias("text")), "text", threshold)
    different = _expand_key_pairs(keys, key_pairs, ["similarity"])
    a = keys.select(F.col("channel_id").alias("channel_id1"), "key")
    b = keys.select(F.col("channel_id").alias("channel_id2"), "key")
    same = a.join(b, "key").where(F.col("channel_id1") < F.col("channel_id2")).select(
        "channel_id1", "channel_id2", F.lit(1.0).alias("similarity"))
    return different.select("channel_id1", "channel_id2", "similarity").unionByName(same)


def course_certificate_trend(ctx: CatalogContext) -> DataFrame:
    """Certificates and learners per owned course and UTC issue month (repeated deliveries once).

    Shows which courses are still taken; courses without certificates are absent.
    """
    p = D.course_profiles(ctx).select("channel_id", "channel_name")
    per = ctx.sources.certificates.groupBy("channel_id", F.trunc(utc_date("issued_at"), "month").alias("issue_month")).agg(
        F.count_distinct("certificate_id").alias("certificates"),
        F.count_distinct("user_external_id").alias("learners"))
    return per.join(p, "channel_id").select("channel_id", "channel_name", "issue_month", "certificates",
                                            "learners")


def unpublished_items_in_use(ctx: CatalogContext) -> DataFrame:
    """Unpublished library items still placed in owned courses, with how many such courses hold each."""
    placed = D.course_placements(ctx).where(F.rtrim("is_published") == "false") \
        .select("content_id", "channel_id", "publisher_username", "last_version_date")
    owned = D.owned_course_ids(ctx)
    used = placed.join(owned, "channel_id", "left_semi")
    per = used.groupBy("content_id").agg(
        F.count_distinct("channel_id").alias("courses"),
        F.min("publisher_username").alias("publisher_username"),
        F.min("last_version_date").alias("last_version_date"))
    names = D.library_items(ctx).select("content_id", "name")
    return per.join(names, "content_id", "left").select(
        "content_id", "name", "publisher_username", "last_version_date", "courses")


def audience_mismatch_detail(ctx: CatalogContext) -> DataFrame:
    """Per owned course, required profiles that its audience lacks, and extra and repeated ones in it."""
    profiles = F.when(is_missing("audience"), F.array().cast("array<string>")).otherwise(
        F.filter(F.transform(F.split("audience", ","), lambda p: F.trim(p)), lambda p: p != ""))
    required = F.lit(list(ctx.scope.required_audiences)).cast("array<string>")
    p = D.course_profiles(ctx).select("channel_id", profiles.alias("profiles"))
    repeated = F.filter(F.array_distinct("profiles"),
                        lambda p: F.size(F.filter("profiles", lambda other: other == p)) > 1)
    return p.select("channel_id", F.array_sort(F.array_except(required, "profiles")).alias("missing"),
                    F.array_sort(F.array_except("profiles", required)).alias("extra"),
                    F.array_sort(repeated).alias("repeated"))


def trail_without_assessment(ctx: CatalogContext) -> DataFrame:
    """Owned trails none of whose content is taught in an assessed course.

    ``unassessed_courses`` counts the owned courses that do share teaching content with the trail.
    """
    trails = D.scoped_trails(ctx).select("channel_id", "channel_name", "content_id")
    held = trails.select("channel_id", "content_id").distinct()
    assessed = held.join(D.teaching_contents(ctx).select("content_id").distinct(), "content_id", "left_semi")
    per_trail = trails.groupBy("channel_id").agg(
        F.min("channel_name").alias("trail_name"), F.count_distinct("content_id").alias("items")) \
        .join(assessed.select("channel_id").distinct(), "channel_id", "left_anti")
    name = strip_single_quotes("content_name")
    taught = D.scoped_courses(ctx).where(~contains_ci(name, ASSESSMENT_MARKER) & ~contains_ci(name, SURVEY_MARKER)) \
        .select("content_id", F.col("channel_id").alias("course_id")).distinct()
    shared = held.join(per_trail.select("channel_id"), "channel_id", "left_semi").join(taught, "content_id") \
        .groupBy("channel_id").agg(F.count_distinct("course_id").alias("unassessed_courses"))
    return per_trail.join(shared, "channel_id", "left").select(
        "channel_id", "trail_name", "items", F.coalesce("unassessed_courses", F.lit(0)).alias("unassessed_courses"))


def stale_unpublished_items(ctx: CatalogContext, min_days: int = STALE_DAYS) -> DataFrame:
    """Library items offline for more than ``min_days`` days, with the owned courses that still hold them.

    An item is offline since the first of the unbroken run of ``false`` changes
    that ends its history; items without such a run are left out.  An item that
    no owned course holds has one row without a course.
    """
    changes = ctx.sources.publication_changes.select(
        "content_id", F.struct("changed_at", "change_id").alias("at"), (F.rtrim("is_published") == "false").alias("off"))
    online = changes.where(~F.col("off")).groupBy("content_id").agg(F.max("at").alias("last_on"))
    since = changes.where("off").join(online, "content_id", "left") \
        .where(F.col("last_on").isNull() | (F.col("at") > F.col("last_on"))) \
        .groupBy("content_id").agg(F.min("at.changed_at").alias("since"))
    items = D.library_items(ctx).where(F.rtrim("is_published") == "false").select("content_id", "name") \
        .join(since, "content_id").withColumn("unpublished_on", utc_date("since")) \
        .withColumn("days_unpublished", F.date_diff(F.lit(ctx.as_of), "unpublished_on")) \
        .where(F.col("days_unpublished") > min_days)
    courses = D.course_profiles(ctx).select("channel_id", "channel_name")
    holding = D.course_placements(ctx).select("content_id", "channel_id").distinct().join(courses, "channel_id")
    return left_join_small_left(items, holding, "content_id").select(
        "content_id", "name", "unpublished_on", "days_unpublished", "channel_id", "channel_name")


def trail_learner_progress(ctx: CatalogContext) -> DataFrame:
    """How many courses of each owned trail a learner holds a certificate for, and when they had them all.

    Learners without a certificate for any of a trail's courses are left out.
    """
    return trail_progress(ctx, ctx.sources.certificates).select(
        "trail_id", "user_external_id", "courses", "courses_certified", utc_date("completed_at").alias("completed_on"))


def trail_progress(ctx: CatalogContext, certificates: DataFrame) -> DataFrame:
    """Per owned trail and learner: courses, those certified, and when the first and the last one were."""
    links = trail_courses(ctx).select("trail_id", "course_id")
    sizes = links.groupBy("trail_id").agg(F.count(F.lit(1)).alias("courses"))
    earned = certificates.where(F.col("user_external_id").isNotNull()) \
        .groupBy(F.col("channel_id").alias("course_id"), "user_external_id").agg(F.min("issued_at").alias("earned_at"))
    progress = earned.join(links.join(sizes, "trail_id"), "course_id").groupBy("trail_id", "user_external_id").agg(
        F.max("courses").alias("courses"), F.count(F.lit(1)).alias("courses_certified"),
        F.min("earned_at").alias("started_at"), F.max("earned_at").alias("last_earned_at"))
    complete = F.col("courses_certified") == F.col("courses")
    return progress.withColumn("completed_at", F.when(complete, F.col("last_earned_at"))).drop("last_earned_at")


def _midnight(day: str | Column) -> Column:
    """The start of a date in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * 86_400_000_000)


def _offline_times(changes: DataFrame, last_month: Column) -> DataFrame:
    """When items were offline, up to ``last_month``: (content_id, month, since, until).

    Times are cut at the ends of months, where ``until`` is null.  So neither an
    item with very many changes nor a course with very many certificates has to
    be matched in one task.
    """
    changes = changes.select("content_id", "changed_at", "change_id", equals_sentinel("is_published", "false").alias("off"),
                             F.trunc(utc_date("changed_at"), "month").alias("month"))
    at_end = changes.groupBy("content_id", "month").agg(
        F.max_by("off", F.struct("changed_at", "change_id")).alias("off"))
    # An item that ends a month offline starts the next ones so, up to that of its next change.
    by_month = Window.partitionBy("content_id").orderBy("month")
    first, last = F.add_months("month", 1), F.coalesce("next_month", last_month)
    carried = at_end.withColumn("next_month", F.lead("month").over(by_month)).where("off").select(
        "content_id", F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias("month"))
    states = changes.unionByName(carried.select(
        "content_id", _midnight("month").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("off"), "month"))
    in_order = Window.partitionBy("content_id", "month").orderBy("changed_at", "change_id")
    return states.withColumn("until", F.lead("changed_at").over(in_order)).where("off").select(
        "content_id", "month", F.col("changed_at").alias("since"), "until")


def course_items(ctx: CatalogContext) -> DataFrame:
    """(channel_id, content_id) of everything that owned courses hold today."""
    return ctx.sources.assignments.select("channel_id", "content_id") \
        .join(D.owned_course_ids(ctx), "channel_id", "left_semi").distinct()


def certificates_while_unpublished(ctx: CatalogContext) -> DataFrame:
    """Certificates that owned courses issued while one of their items was offline, per course and item.

    Today's placements stand for all times.  An item is online until its first
    change; of changes at one time the greatest ``change_id`` decides.
    """
    issued = ctx.sources.certificates.select(
        "channel_id", "certificate_id", "user_external_id", "issued_at",
        F.trunc(utc_date("issued_at"), "month").alias("month"))
    held = course_items(ctx)
    offline = _offline_times(ctx.sources.publication_changes, issued.agg(F.max("month")).scalar())
    meanwhile = (F.col("issued_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("issued_at") < F.col("until")))
    return issued.join(held.join(offline, "content_id"), ["channel_id", "month"]).where(meanwhile) \
        .groupBy("channel_id", "content_id").agg(
            F.count_distinct("certificate_id").alias("certificates"),
            F.count_distinct("user_external_id").alias("learners"),
            F.min("issued_at").alias("first_issued_at"), F.max("issued_at").alias("last_issued_at"))


def course_offline_time(ctx: CatalogContext) -> DataFrame:
    """Per owned course: how often and how long at least one of its items was offline, up to the audit date.

    Time with several items offline counts once.  Stretches are merged within
    months first, so a course with very many changes is spread over tasks.
    """
    end, last_day = _midnight(F.lit(ctx.as_of)), ctx.as_of - dt.timedelta(days=1)
    changes = ctx.sources.publication_changes.where(F.col("changed_at") < end)
    month_end = F.least(_midnight(F.add_months("month", 1)), end)
    offline = _offline_times(changes, F.lit(last_day.replace(day=1))) \
        .select("content_id", "month", "since", F.coalesce("until", month_end).alias("until")).where("since < until")
    of_courses = course_items(ctx).join(offline, "content_id").select("channel_id", "month", "since", "until").distinct()
    stretches = merged_intervals(merged_intervals(of_courses, ["channel_id", "month"]), ["channel_id"])
    micros, hour = F.unix_micros("until") - F.unix_micros("since"), 3_600_000_000.0
    totals = stretches.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("periods"), (F.sum(micros) / hour).alias("offline_hours"),
        (F.max(micros) / hour).alias("longest_hours"), F.bool_or(F.col("until") == end).alias("offline_now"))
    return D.owned_course_ids(ctx).join(totals, "channel_id", "left").na.fill(0).na.fill(False)


def audit_cube(ctx: CatalogContext) -> DataFrame:
    """Owned courses, and those with a curation issue, by creator, type and month of creation with every subtotal."""
    issue = F.greatest(*CREATOR_ISSUE_CHECKS) > 0
    courses = K.audit_columns(ctx).select("creator_id", "channel_type", F.trunc("created_on", "month").alias("created_month"),
                                          issue.alias("issue"))
    levels = {"by_creator": "creator_id", "by_type": "channel_type", "by_month": "created_month"}
    cube = courses.cube(*levels.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in levels.items()],
        F.count(F.lit(1)).alias("courses"), F.count_if("issue").alias("courses_with_issue"))
    return cube.select(*levels, *levels.values(), "courses", "courses_with_issue")
