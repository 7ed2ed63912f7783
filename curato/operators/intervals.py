"""Unions of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(intervals: DataFrame, keys: Sequence[str], since: str = "since", until: str = "until") -> DataFrame:
    """The unbroken stretches that the intervals of each key cover.

    Intervals that overlap, lie within one another or touch are one.  They are swept by
    their start: a stretch begins where every earlier interval has ended.  Merging
    within finer keys first and then within coarser ones gives the same stretches.
    """
    swept = Window.partitionBy(*keys).orderBy(since)
    before = F.max(until).over(swept.rowsBetween(Window.unboundedPreceding, -1))
    begins = (before.isNull() | (F.col(since) > before)).cast("int")
    return intervals.select(*keys, since, until).withColumn("begins", begins) \
        .withColumn("stretch", F.sum("begins").over(swept.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "stretch").agg(F.min(since).alias(since), F.max(until).alias(until)).drop("stretch")
