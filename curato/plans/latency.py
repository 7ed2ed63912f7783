"""Delivery delay of certificates for any period, answered from stored daily summaries.

A day's summary is its number of records and a quantile sketch of their delays.
Sketches merge, so a period costs one small row for each of its days, however many
records these had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.functions.text import utc_date
from curato.sources.versions import add_version, complete_folders

# Size of the sketches; ranks are then off by a few thousandths at most.
SKETCH_SIZE = 2048
ROLLING_DAYS = 28
SUMMARY = "day date, records long, delays binary"


def add_days(certificates: DataFrame, summary_dir: str) -> DataFrame:
    """Summarise the days since the last stored one and return the summaries of all days.

    Records arrive in the order in which they were loaded, so only the last stored day
    can have grown.  It is summarised again, and the summary with more records counts.
    """
    spark = certificates.sparkSession
    folders = complete_folders(spark, summary_dir)
    last = spark.read.schema(SUMMARY).parquet(*folders).agg(F.max("day")).first()[0] if folders else None
    new = certificates if last is None else certificates.where(F.col("loaded_at") >= F.lit(last).cast("timestamp"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("issued_at")
    days = new.select("certificate_id", utc_date("loaded_at").alias("day"), delay.alias("delay")) \
        .dropDuplicates(["certificate_id"]).groupBy("day").agg(
            F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_bigint("delay", F.lit(SKETCH_SIZE)).alias("delays"))
    add_version(spark, summary_dir, days.write.parquet)
    stored = spark.read.schema(SUMMARY).parquet(*complete_folders(spark, summary_dir))
    return stored.groupBy("day").agg(F.max("records").alias("records"), F.max_by("delays", "records").alias("delays"))


def rolling_periods(summaries: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """For every day with records, the period of ``days`` days that ends with it."""
    return summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))


def latency_of_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Records and estimated p50, p90 and p99 delay in seconds of each distinct (``first_day``, ``last_day``).

    Periods without a record are left out.
    """
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    return merged.select("first_day", "last_day", "records", *[
        (F.kll_sketch_get_quantile_bigint("delays", F.lit(q / 100)) / 1_000_000.0).alias(f"p{q}_seconds") for q in (50, 90, 99)])
