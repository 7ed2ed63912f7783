"""Join building blocks: size-checked broadcast, distinct keys, outer joins on hot keys.

Existence tests (``EXISTS``, ``NOT IN``) join the *distinct* keys of the probed
table.  The distinct runs as a partial (map-side)
aggregate, so a key held by a third of all rows collapses to one row per task
before anything is shuffled, and the join cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.session import stored

# Default row bound under which a side may be broadcast to every executor.  The
# sides this library broadcasts are narrow (a key and up to four short text
# columns), so half a million rows stay in the tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

# Joined rows of one key that one task makes.
ROWS_PER_TASK = 4_000_000

# An item is common when it joins more rows than so many for each of its own.
PAIRS_PER_ROW = 10


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows, else ``df``.

    The count reads at most ``max_rows + 1`` rows.  Beyond the bound the caller's
    join stays a shuffle join, where adaptive execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def distinct_keys(df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct non-null key tuples of ``df`` (optionally filtered)."""
    if where is not None:
        df = df.where(where)
    out = df.select(*keys)
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    return out.distinct()


def left_join_small_left(small: DataFrame, big: DataFrame, key: str,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small LEFT JOIN big ON key`` that keeps a hot key of ``big`` off a single task.

    Written as ``big INNER JOIN small`` (``small`` broadcast when its size is
    proven small, otherwise a shuffle join whose skewed partitions adaptive
    execution splits) plus the rows of ``small`` whose key ``big`` lacks, found
    against the distinct keys of ``big``.  Columns of ``big`` are null on those.
    Null keys of ``small`` never match, as in an outer equi-join.
    """
    big_cols = [c for c in big.columns if c != key]
    matched = big.join(checked_broadcast(small, max_rows), key, "inner")
    used = distinct_keys(big, [key])
    unmatched = small.join(used, small[key] == used[key], "left_anti")
    for c in big_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(big.schema[c].dataType))
    cols = small.columns + big_cols
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def join_in_parts(left: DataFrame, right: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """``left INNER JOIN right ON key`` for keys with many rows on both sides.

    Such a key yields far more rows than it has on either side, so splitting
    partitions by their size doesn't help.  Here both sides of the key are dealt into
    parts, and every two parts meet in one task.  ``pairs`` has the ``key`` and
    about how many joined ``pairs`` it makes; keys without a row there stay whole.
    """
    # A key with so many pairs has thousands of rows, so there are few of them.
    parts = F.broadcast(pairs.where(F.col("pairs") > ROWS_PER_TASK).select(
        key, F.ceil(F.sqrt(F.col("pairs") / ROWS_PER_TASK)).alias("parts_")))
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [key, "part1_", "part2_"]

    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        count = F.coalesce("parts_", F.lit(1).cast("long"))
        # A fixed number of tasks, since the work of each is in the rows it makes and not in those it reads.
        return df.join(parts, key, "left").withColumn(own, F.pmod(F.xxhash64(*df.columns), count)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), count - 1))).drop("parts_").repartition(tasks, *place)

    return side(left, "part1_", "part2_").join(side(right, "part2_", "part1_"), place).drop("part1_", "part2_")


def count_reached(holders: DataFrame, reached: DataFrame, key: str, item: str, value: str) -> DataFrame:
    """(``key``, ``reached``): how many distinct values each key of ``holders`` reaches through its items.

    ``holders`` has ``key`` and ``item``, ``reached`` has ``item`` and ``value``; nulls don't count, and
    keys that reach nothing are left out.  An item with many keys and many values would join into their
    product.  Such common items are few, and so are the sets of them that keys hold.  So these sets are
    joined with those that lead to a value, as counts; only what other items add is joined one by one.
    """
    holders = stored(distinct_keys(holders, [key, item]), "item-holders")
    reached = stored(distinct_keys(reached, [item, value]), "item-values")
    sizes = holders.groupBy(item).agg(F.count(F.lit(1)).alias("keys_")).join(
        reached.groupBy(item).agg(F.count(F.lit(1)).alias("values_")), item)
    common = F.broadcast(stored(
        sizes.where(F.col("keys_") * F.col("values_") > PAIRS_PER_ROW * (F.col("keys_") + F.col("values_")))
        .select(item, F.row_number().over(Window.orderBy(item)).alias("common_")), "common-items"))

    def common_sets(df: DataFrame, of: str, name: str) -> DataFrame:
        return df.join(common, item).groupBy(of).agg(F.sort_array(F.collect_list("common_")).alias(name))

    held, leading = common_sets(holders, key, "held_"), common_sets(reached, value, "leading_")
    # Two sets may share several items; they meet at the first.
    first = F.array_min(F.array_intersect("held_", "leading_"))
    met = held.select("held_").distinct().withColumn("common_", F.explode("held_")).join(
        leading.groupBy("leading_").agg(F.count(F.lit(1)).alias("values_")).withColumn("common_", F.explode("leading_")),
        "common_").where(F.col("common_") == first).groupBy("held_").agg(F.sum("values_").alias("reached"))
    by_common = held.join(met, "held_").select(key, "reached")

    others = holders.join(common, item, "left_anti").join(held, key, "left").join(
        reached.join(common, item, "left_anti").join(leading, value, "left"), item)
    by_others = others.where(~F.coalesce(F.arrays_overlap("held_", "leading_"), F.lit(False))) \
        .groupBy(key).agg(F.count_distinct(value).alias("reached"))
    return by_common.unionByName(by_others).groupBy(key).agg(F.sum("reached").alias("reached"))
