"""What to mend first in the catalog, and the merging of courses that exist twice."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.text import equals_sentinel, name_key
from curato.operators.graph import connected_components
from curato.operators.ranking import first_per_key, running_totals
from curato.plans import analytics as A
from curato.plans import datasets as D
from curato.plans.context import CatalogContext
from curato.session import stored
from curato.sources.reader import table_location

# Share of a course's weight that comes from its items; the rest is the same for all courses.
FROM_ITEMS = 0.85
# Influences are final when a step changes none by more than this share, and steps between two looks at that.
SMALLEST_CHANGE, STEPS_AT_ONCE = 2e-5, 4


def repair_plan(ctx: CatalogContext) -> DataFrame:
    """In which order to publish offline library items so that the most courses are soon free of them.

    Next comes the item that clears the most courses, then the one open in the most,
    then the lowest id.  Items that no chain of courses links don't affect each other, so
    each round takes the next item of every linked group at once.  A group's item has
    its turn as soon as nothing better is left elsewhere, which is when the least urgent
    of the group's items up to it has.
    """
    unpublished = D.course_placements(ctx).where(equals_sentinel("is_published", "false")).select("content_id", "channel_id")
    pairs = stored(unpublished.join(D.owned_course_ids(ctx), "channel_id", "left_semi").distinct(), "open-items")
    groups = connected_components(pairs.select("content_id").distinct(), pairs, "content_id", "channel_id")
    spread = pairs.groupBy("content_id").agg(F.count(F.lit(1)).alias("courses"))
    left = stored(pairs.join(groups.select("content_id", "component_id").join(spread, "content_id"), "content_id"), "open-items")
    rounds = []
    while not left.isEmpty():
        items = left.groupBy("channel_id").agg(F.count(F.lit(1)).alias("items"))
        urgency = left.join(items, "channel_id").groupBy("component_id", "content_id").agg(
            (-F.count_if(F.col("items") == 1)).alias("cleared"), (-F.first("courses")).alias("courses"))
        rounds.append(stored(urgency.groupBy("component_id").agg(
            F.min(F.struct("cleared", "courses", "content_id")).alias("item"), F.lit(len(rounds)).alias("round")), "next-items"))
        done = rounds[-1].select("item.content_id")
        left = stored(left.join(done, "content_id", "left_anti"), "open-items")
    if not rounds:
        return ctx.spark.createDataFrame([], "step long, content_id string, courses_cleared long, courses_left long")
    so_far = Window.partitionBy("component_id").orderBy("round")
    steps = reduce(DataFrame.unionByName, rounds).select(
        "round", "item.content_id", (-F.col("item.cleared")).alias("courses_cleared"), F.max("item").over(so_far).alias("turn"))
    courses = pairs.select("channel_id").distinct().count()
    plan = running_totals(steps, ["turn", "round"], {"step": F.lit(1).cast("long"), "free": F.col("courses_cleared")})
    return plan.select("step", "content_id", "courses_cleared", (F.lit(courses) - F.col("free")).alias("courses_left"))


def content_influence(ctx: CatalogContext) -> DataFrame:
    """How much of the owned catalog rests on each item.

    A course passes its weight to its items in equal parts, and items pass most of
    theirs back to their courses, until nothing changes any more (power iteration).
    What an item of a single course passes back is a fixed share of that course's own
    weight, so only the items that several courses hold take part in the steps.
    """
    held = stored(A.course_items(ctx).where("content_id != ''"), "held-items")
    spread = held.groupBy("content_id").agg(F.count(F.lit(1)).alias("courses"))
    placed = held.join(spread, "content_id")
    sizes = placed.groupBy("channel_id").agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("courses") == 1).alias("alone"))
    edges = stored(placed.join(sizes, "channel_id"), "weighted-items")
    courses, placements = held.select("channel_id").distinct().count(), edges.count()
    # Without the equal share for all courses, an item's influence would be its share of all placements.
    influence = spread.select("content_id", "courses", (F.col("courses") / placements).alias("influence"))
    if not placements:
        return influence

    def passed_on(edges: DataFrame, influence: DataFrame) -> DataFrame:
        """Influence of the items of ``edges``, given that of the items that several courses hold."""
        before = influence.select("content_id", F.col("influence").alias("before"))
        from_shared = F.coalesce(F.sum(F.col("before") / F.col("courses")), F.lit(0.0))
        weights = edges.join(before, "content_id", "left").groupBy("channel_id", "items", "alone").agg(
            ((1 - FROM_ITEMS) / courses + FROM_ITEMS * from_shared).alias("weight")).select(
            "channel_id", (F.col("weight") / (1 - FROM_ITEMS * F.col("alone") / F.col("items"))).alias("weight"))
        return edges.join(weights, "channel_id").groupBy("content_id", "courses").agg(
            F.sum(F.col("weight") / F.col("items")).alias("influence"))

    shared = stored(edges.where("courses > 1"), "shared-items")
    influence = influence.where("courses > 1")
    change = 1.0
    while change > SMALLEST_CHANGE:
        for _ in range(STEPS_AT_ONCE):
            before, influence = influence, passed_on(shared, influence)
        before = before.select("content_id", F.col("influence").alias("before"))
        influence = stored(influence.join(before, "content_id"), "influence")
        change = influence.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0] or 0.0
        influence = influence.drop("before")
    return passed_on(edges, influence)


def merge_courses(ctx: CatalogContext, out_dir: str) -> DataFrame:
    """Merge owned courses whose trimmed names are equal but for case; return one row per merged course.

    The course with the greatest external id stays, then with the greatest channel id.
    ``out_dir`` gets the ``assignments`` and ``certificates`` that result, in the layout that
    jobs read; tables already there are an error.  The survivor gets each item of a merged
    course once, if it lacks it, and all certificates.
    The returned figures compare each course with its survivor as they were before.
    """
    named = D.course_profiles(ctx).select("channel_id", "channel_external_id", name_key("channel_name").alias("name")) \
        .where(F.col("name").isNotNull())
    survivors = named.groupBy("name").agg(F.max(F.struct("channel_external_id", "channel_id")).alias("stays"))
    merged = stored(named.join(survivors, "name").select("channel_id", F.col("stays.channel_id").alias("survivor_id"))
                    .where("channel_id != survivor_id"), "merged-courses")
    certificates, assignments = ctx.sources.certificates, ctx.sources.assignments

    moved = F.coalesce("survivor_id", "channel_id").alias("channel_id")
    certificates.join(merged, "channel_id", "left").select(moved, *[c for c in certificates.columns if c != "channel_id"]) \
        .select(*certificates.columns).write.parquet(table_location(out_dir, "certificates"))

    def gained(rows: DataFrame, value: str) -> DataFrame:
        """Distinct values of merged courses that their survivors lack."""
        own = rows.select(F.col("channel_id").alias("survivor_id"), value).distinct()
        return rows.join(merged, "channel_id").select("channel_id", "survivor_id", value).dropna().distinct() \
            .join(own, ["survivor_id", value], "left_anti")

    items = stored(gained(assignments, "content_id"), "gained-items")
    of_item = ["content_id", "content_name"]
    of_channel = [c for c in assignments.columns if c not in of_item]
    survivor = first_per_key(assignments.join(merged.select(F.col("survivor_id").alias("channel_id")).distinct(), "channel_id", "left_semi"),
                             ["channel_id"], ["content_id", *[c for c in of_channel if c != "channel_id"]]).select(*of_channel)
    placed = assignments.select("channel_id", *of_item).join(items, ["channel_id", "content_id"]) \
        .groupBy(F.col("survivor_id").alias("channel_id"), "content_id").agg(F.min("content_name").alias("content_name"))
    assignments.join(merged, "channel_id", "left_anti").select(*assignments.columns) \
        .unionByName(placed.join(survivor, "channel_id").select(*assignments.columns)) \
        .write.parquet(table_location(out_dir, "assignments"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias(name))

    deliveries = certificates.select("channel_id", "certificate_id").join(merged, "channel_id", "left_semi").distinct()
    figures = [counted(items, "items_added"), counted(deliveries, "certificates_moved"),
               counted(gained(certificates, "user_external_id"), "learners_added")]
    return reduce(lambda df, figure: df.join(figure, "channel_id", "left"), figures, merged).na.fill(0)
