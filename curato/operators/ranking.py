"""Top-1 per key and per-key descending ranks without putting a hot key in one task.

``first_per_key`` picks one row per key with a ``min`` over a struct: a hash
aggregate with a map-side partial step, so no sort of whole partitions and no
single task for a key with many rows.  Struct ordering is ascending with nulls
first in each field, the order the reports specify for ties.

``rank_desc`` numbers the rows of each group by a text column, descending.  A
plain ``row_number`` window would put every row of a group in one task; a
content item placed in a tenth of all channels would then sit on one executor.
Instead the rank is assembled from aggregates:

    rank = rows of the group in buckets above the row's bucket
         + rows of the group in the same bucket with a greater value
         + position among rows with the same value

where a bucket is a leading prefix of the value.  A prefix of a text never
orders differently from the text itself, so the result is exact; with ids of
uniform spread (GUIDs) a hot group's rows spread over many buckets.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.session import stored


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ascending, nulls first).

    ``order`` lists the columns to compare, in priority order; ``payload`` adds
    columns that are carried along (they should be functionally dependent on
    the order columns or only break remaining ties).  The output holds the key
    columns, then the order columns, then the payload.
    """
    order_strs = [c for c in order if isinstance(c, str)]
    payload = [c for c in (payload or []) if c not in keys and c not in order_strs]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"__o{i}" for i in range(len(order_cols))]
    fields = [c.alias(n) for c, n in zip(order_cols, order_names)]
    fields += [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__best"))
    out_cols = [F.col(k) for k in keys]
    for c, n in zip(order, order_names):
        if isinstance(c, str):
            out_cols.append(F.col(f"__best.{n}").alias(c))
    out_cols += [F.col(f"__best.{p}").alias(p) for p in payload]
    return best.select(*out_cols)


def common_prefix(df: DataFrame, value: str) -> str:
    """What all values begin with: it tells no two apart, so a prefix that spreads them has to be longer."""
    return os.path.commonprefix([v or "" for v in df.agg(F.min(value), F.max(value)).first()])


def rank_desc(df: DataFrame, group: str, value: str, name: str, bucket_chars: int = 2) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group``, by ``value`` descending.

    Rows with an equal value take consecutive positions in an arbitrary order.
    ``bucket_chars`` is the length of the value prefix used to spread a large
    group (see ``common_prefix``); rows with a null value come last.
    """
    bucket = F.substring(F.col(value), 1, bucket_chars)
    with_bucket = df.withColumn("__bucket", bucket)

    # Rows per (group, value): the grain at which ordering is decided.
    per_value = with_bucket.groupBy(group, "__bucket", value).agg(F.count(F.lit(1)).alias("__n"))

    # Rows per (group, bucket), and rows of the group in buckets above each bucket.
    # Window over a group's buckets: at most (alphabet ** bucket_chars) rows.
    per_bucket = per_value.groupBy(group, "__bucket").agg(F.sum("__n").alias("__bn"))
    wb = Window.partitionBy(group).orderBy(F.col("__bucket").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__above_bucket", F.coalesce(F.sum("__bn").over(wb), F.lit(0)))

    # Within one (group, bucket): rows with a greater value.
    wv = Window.partitionBy(group, "__bucket").orderBy(F.col(value).desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("__above_value", F.coalesce(F.sum("__n").over(wv), F.lit(0)))

    offsets = per_value.join(per_bucket.select(group, "__bucket", "__above_bucket"),
                             [group, "__bucket"], "inner") \
        .select(group, value, (F.col("__above_bucket") + F.col("__above_value")).alias("__offset"))

    # Position among rows sharing (group, value); such a set is one course's
    # copies of one item, so it is small.
    wpos = Window.partitionBy(group, value).orderBy(F.lit(1))
    joined = df.join(offsets, on=_null_safe_on(df, offsets, [group, value]), how="inner")
    joined = _drop_right_cols(joined, offsets, [group, value])
    return joined.withColumn(name, (F.col("__offset") + F.row_number().over(wpos)).cast("int")) \
        .drop("__offset")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _drop_right_cols(joined: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    for c in cols:
        joined = joined.drop(right[c])
    return joined


def running_totals(df: DataFrame, order: Sequence[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Add running totals over the whole table in ``order``, without bringing it to one task.

    The rows are sorted into ranges.  Each range adds up its own, and the totals of the
    ranges before it, one row for each range, are added to that.
    """
    names = list(sums)
    rows = stored(df.withColumns(sums).orderBy(*order).withColumn("place_", F.monotonically_increasing_id()), "sorted-rows") \
        .withColumn("range_", F.shiftright("place_", 33))
    ranges = rows.groupBy("range_").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("range_", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names])
    within = Window.partitionBy("range_").orderBy("place_").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumns({n: F.sum(n).over(within) for n in names}).join(F.broadcast(before), "range_")
    return totals.withColumns({n: F.col(n) + F.col(f"{n}_before") for n in names}) \
        .drop("place_", "range_", *[f"{n}_before" for n in names])
