"""What learners do with courses and trails: completion over time, order, overlap and training time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.text import utc_date
from curato.operators.joins import checked_broadcast
from curato.plans import analytics as A
from curato.plans.context import CatalogContext
from curato.session import stored

# Sketches hold up to two to this power of learners exactly; larger ones are off by about 1%.
SKETCH_BITS = 14

# Courses of one item that meet as many others in one place when pairs are made.
COURSES_PER_BLOCK = 2000


def trail_completion_curve(ctx: CatalogContext) -> DataFrame:
    """Share of each trail's learners who are done after so many days, by the product-limit estimate.

    Learners who aren't done yet count as long as they have been under way.
    """
    progress = A.trail_progress(ctx, ctx.sources.certificates.where(utc_date("issued_at") < F.lit(ctx.as_of)))
    done = utc_date("completed_at")
    days = F.date_diff(F.coalesce(done, F.lit(ctx.as_of)), utc_date("started_at"))
    by_days = progress.groupBy("trail_id", days.alias("days")).agg(
        F.count("completed_at").alias("completed"), F.count(F.lit(1)).alias("learners"))
    # One row for each trail and number of days, however many learners there are.
    longest_first = Window.partitionBy("trail_id").orderBy(F.col("days").desc())
    so_far = Window.partitionBy("trail_id").orderBy("days")
    steps = by_days.withColumn("at_risk", F.sum("learners").over(longest_first)).where("completed > 0")
    left = F.product(1 - F.col("completed") / F.col("at_risk")).over(so_far)
    return steps.select("trail_id", "days", "completed", "at_risk", (1 - left).alias("share_done"))


def course_order(ctx: CatalogContext) -> DataFrame:
    """The order in which learners take each trail's courses.

    A course goes before another when more learners took it first.  Courses are
    placed by how many others they go before, less those that go before them, so
    circles share a position.
    """
    links = A.trail_courses(ctx).select("trail_id", "course_id")
    taken = ctx.sources.certificates.where(F.col("user_external_id").isNotNull()) \
        .groupBy(F.col("channel_id").alias("course_id"), "user_external_id").agg(F.min("issued_at").alias("at")) \
        .join(links, "course_id")
    learners = taken.groupBy("trail_id", "course_id").agg(F.count(F.lit(1)).alias("learners"))
    other = taken.select("trail_id", "user_external_id", F.col("course_id").alias("other_id"), F.col("at").alias("other_at"))
    lead = F.sign(F.unix_micros("other_at") - F.unix_micros("at"))
    pairs = taken.join(other, ["trail_id", "user_external_id"]).where(F.col("course_id") < F.col("other_id")) \
        .groupBy("trail_id", "course_id", "other_id").agg(F.sum(lead).alias("lead")).where(F.col("lead") != 0)
    sides = pairs.select("trail_id", F.inline(F.array(
        F.struct(F.col("course_id"), (F.col("lead") > 0).alias("before")),
        F.struct(F.col("other_id").alias("course_id"), (F.col("lead") < 0).alias("before")))))
    places = sides.groupBy("trail_id", "course_id").agg(
        F.count_if("before").alias("goes_before"), F.count_if(~F.col("before")).alias("goes_after"))
    found = links.join(learners, ["trail_id", "course_id"], "left").join(places, ["trail_id", "course_id"], "left").na.fill(0)
    order = Window.partitionBy("trail_id").orderBy((F.col("goes_before") - F.col("goes_after")).desc())
    return found.select("trail_id", "course_id", "learners", "goes_before", "goes_after",
                        F.rank().over(order).cast("long").alias("position"))


def shared_learners(ctx: CatalogContext, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """For owned courses that share teaching content: how many learners have either, and how many both.

    Each course's learners are sketched once; pairs then only combine two sketches.  An
    item in many courses makes far more pairs than there are courses, so pairs are never
    shuffled: an item's courses are dealt into blocks, every two blocks meet in one
    place, and a pair counts where the first of its shared items is.
    """
    held = A.teaching_memberships(ctx)
    blocks = held.groupBy("content_id").agg(F.count(F.lit(1)).alias("courses")).where("courses > 1") \
        .select("content_id", F.ceil(F.col("courses") / COURSES_PER_BLOCK).alias("blocks"))
    items = held.join(blocks, "content_id").groupBy("channel_id").agg(
        F.sort_array(F.collect_list(F.struct("content_id", "blocks"))).alias("items"))
    sketches = ctx.sources.certificates.where(F.col("user_external_id").isNotNull()).groupBy("channel_id").agg(
        F.theta_sketch_agg("user_external_id", sketch_bits).alias("learners"))
    courses = stored(items.join(sketches, "channel_id", "left"), "courses-sharing-items")

    place = ["content_id", "block1", "block2"]
    tasks = int(ctx.spark.conf.get("spark.sql.shuffle.partitions"))

    def side(i: int) -> DataFrame:
        """The courses of each item as first or second of a pair, once for every block of the others."""
        rows = courses.select(F.col("channel_id").alias(f"channel_id{i}"), F.col("learners").alias(f"of{i}"),
                              F.col("items.content_id").alias(f"items{i}"), F.inline("items"))
        # A fixed number of tasks, since the work of each is in its pairs and not in the size of its rows.
        return rows.withColumn(f"block{i}", F.pmod(F.xxhash64(f"channel_id{i}"), "blocks")) \
            .withColumn(f"block{3 - i}", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
            .drop("blocks").repartition(tasks, *place)

    only_one = (F.size("items1") == 1) | (F.size("items2") == 1)
    shared = F.when(only_one, F.array("content_id")).otherwise(F.array_intersect("items1", "items2"))
    pairs = side(1).join(side(2).hint("merge"), place).where(
        (F.col("channel_id1") < F.col("channel_id2")) & (only_one | (shared[0] == F.col("content_id"))))
    either = F.coalesce(F.theta_union("of1", "of2", sketch_bits), "of1", "of2")
    return pairs.select("channel_id1", "channel_id2", F.size(shared).cast("long").alias("shared_items"), *[
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).alias(name)
        for name, sketch in (("learners_either", either), ("learners_both", F.theta_intersection("of1", "of2")))])


def learner_training_time(ctx: CatalogContext) -> DataFrame:
    """Courses that each learner was certified for in a UTC year, and the sum of their durations.

    A course counts once a year.  Durations that don't read as two-digit hours and minutes add nothing.
    """
    taken = ctx.sources.certificates.where(F.col("user_external_id").isNotNull()) \
        .select("user_external_id", F.year(utc_date("issued_at")).alias("year"), "channel_id").distinct()
    text = F.trim("duration")
    minutes = F.when(text.rlike(r"\A[0-9]{2}:[0-5][0-9]\z"),
                     F.substring(text, 1, 2).cast("long") * 60 + F.substring(text, 4, 2).cast("long"))
    durations = ctx.sources.channels.select("channel_id", minutes.alias("minutes")).where(F.col("minutes").isNotNull())
    return taken.join(checked_broadcast(durations), "channel_id", "left").groupBy("user_external_id", "year").agg(
        F.count(F.lit(1)).alias("courses"), F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"),
        F.count_if(F.col("minutes").isNull()).alias("courses_without_duration"))
