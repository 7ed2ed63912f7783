"""The catalog's past: channels' attributes with the dates between which they held.

The history grows by snapshots.  Each addition stores the rows that it closed and the
rows that hold from then on; rows closed earlier are never read or written again.  An
addition that fails leaves the history as it was (see ``sources.versions``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.sources.versions import add_version, complete_folders

ATTRIBUTES = ["channel_name", "creator_id", "duration", "is_published_to_catalog"]
HISTORY = "channel_id string, " + ", ".join(f"{a} string" for a in ATTRIBUTES) + ", valid_from date, valid_to date"


def add_snapshot(snapshot: DataFrame, day: dt.date, history_dir: str) -> DataFrame:
    """Add the catalog of ``day``, with one row for each channel, and return the whole history.

    A day that was added last changes nothing; one before it is an error.
    """
    spark = snapshot.sparkSession
    folders = complete_folders(spark, history_dir)
    if folders:
        last = spark.read.parquet(f"{folders[-1]}/taken").first()["taken_on"]
        if day == last:
            return read_history(spark, history_dir)
        if day < last:
            raise ValueError(f"the history already holds the catalog of {last}")
        held = spark.read.schema(HISTORY).parquet(f"{folders[-1]}/open")
    else:
        held = spark.createDataFrame([], HISTORY)

    now = F.lit(day)
    old = held.select("channel_id", F.struct(*ATTRIBUTES).alias("old"), "valid_from")
    new = snapshot.select("channel_id", F.struct(*ATTRIBUTES).alias("new"))
    both = old.join(new, "channel_id", "full").withColumn("same", F.col("old").eqNullSafe(F.col("new"))).persist()

    def rows(state: str, valid_from, valid_to) -> DataFrame:
        return both.select("channel_id", f"{state}.*", valid_from.alias("valid_from"), valid_to.cast("date").alias("valid_to"))

    def write(folder: str) -> None:
        still_open = rows("new", F.when(F.col("same"), F.col("valid_from")).otherwise(now), F.lit(None))
        still_open.where(both["new"].isNotNull()).write.parquet(f"{folder}/open")
        rows("old", F.col("valid_from"), now).where(both["old"].isNotNull() & ~both["same"]).write.parquet(f"{folder}/closed")
        spark.createDataFrame([(day,)], "taken_on date").write.parquet(f"{folder}/taken")

    try:
        add_version(spark, history_dir, write)
    finally:
        both.unpersist()
    return read_history(spark, history_dir)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every state that a channel had, with ``valid_to`` null for the present one."""
    folders = complete_folders(spark, history_dir)
    return spark.read.schema(HISTORY).parquet(*[f"{folder}/closed" for folder in folders], f"{folders[-1]}/open")


def catalog_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The catalog as it was on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(held).drop("valid_from", "valid_to")
