"""Incremental certificate pipelines on Structured Streaming.

Certificate records arrive in files, in arrival order; about 3% arrive days
after they were issued and about 1% are delivered twice.  Two pipelines keep
derived tables current:

* ``start_daily_counts``: drops records more than ``late_after`` late, sends
  them to a quarantine table, and keeps per (channel, UTC issue day) counts of
  distinct certificates and learners.
* ``start_totals``: keeps per-channel totals (distinct certificates and
  learners, first/last issue, last load), late records included.

A batch adds to the tables only what is new: its own counts of certificates and
learners not seen before are stored as its increments, and readers add these up.  So
a repeated delivery - in the same batch or any later one - counts once, and the
result does not depend on how records are split into batches.  What was seen before
the daily counts know from the stored records of the months that a batch spans, and
the totals from the stream's state store, where a batch looks up its own keys only.
A batch takes as many files as fit ``BATCH_BYTES``, so the fixed cost of a batch
doesn't recur with every small file.
Every ``MERGE_EVERY`` batches earlier increments are merged, so that reads don't grow
with the number of batches.

Exactly-once without a transactional table format: every batch writes to
folders named after its epoch (``epoch=<id>``) and compares itself only with
earlier epochs, so a batch replayed after a failure adds the same rows to the
same folders again.  Readers take each row of an epoch once.  The checkpoint
folder lets a stopped query resume where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curato.functions.text import utc_date
from curato.session import RECOMMENDED_CONF
from curato.sources.schemas import CERTIFICATES
from curato.sources.versions import read_newest, replace_table

# A record is late when it was loaded more than this many hours after issue.
LATE_AFTER_HOURS = 48

# Stored tables.  Readers declare these schemas, so a table whose batches were all empty reads as empty.
ACCEPTED = T.StructType([*CERTIFICATES.fields, T.StructField("issue_day", T.DateType()), T.StructField("epoch", T.LongType())])
DAILY_COUNTS = "channel_id string, issue_day date, certificates long, learners long, epoch long"
HOURLY_COUNTS = "channel_id string, hour_start timestamp, certificates long"
TOTALS = ("channel_id string, certificates long, learners long, first_issued_at timestamp,"
          " last_issued_at timestamp, last_loaded_at timestamp, epoch long")

# Batches between two merges of increments.
MERGE_EVERY = 20

# Size of the files that a batch reads; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20

MICROS_PER_HOUR = 3_600_000_000


def stream_location(path: str) -> str:
    """Path the file stream source can watch: a directory, or a one-file glob for a single file."""
    if path.endswith(os.sep) or os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def lateness_hours(issued: Column, loaded: Column) -> Column:
    return ((F.unix_micros(loaded) - F.unix_micros(issued)) / F.lit(float(MICROS_PER_HOUR))).cast("double")


def is_late(issued: Column, loaded: Column, late_after_hours: float = LATE_AFTER_HOURS) -> Column:
    return (F.unix_micros(loaded) - F.unix_micros(issued)) > F.lit(int(late_after_hours * MICROS_PER_HOUR))


def read_certificate_stream(spark: SparkSession, location: str, files_per_trigger: int | None = None) -> DataFrame:
    """Certificates in file order, in batches of ``BATCH_BYTES`` or else of so many files."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(CERTIFICATES).option(*limit).parquet(stream_location(location))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on the executors' disks, also if the session's setting is another."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, RECOMMENDED_CONF[provider])
    try:
        yield
    finally:
        spark.conf.set(provider, before)


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("append").parquet(os.path.join(folder, f"epoch={epoch}"))


def _increments(fresh: DataFrame, stored: DataFrame, group: list[str]) -> DataFrame:
    """How many certificates and learners of each group are in the fresh records, but not in the stored ones."""
    keys = [*group, "certificate_id", "user_external_id"]
    records = fresh.select(*keys, F.lit(True).alias("fresh")).unionByName(stored.select(*keys, F.lit(False).alias("fresh")))
    # A record stands for its certificate and for its learner, which are counted apart.
    certificate = F.struct("certificate_id", F.lit(None).cast("string").alias("user_external_id"))
    learner = F.struct(F.lit(None).cast("long").alias("certificate_id"), "user_external_id")
    return records.repartition(*group).select(*group, "fresh", F.inline(F.array(certificate, learner))) \
        .groupBy(*keys).agg(F.min("fresh").alias("fresh")).where("fresh") \
        .groupBy(*group).agg(F.count("certificate_id").alias("certificates"), F.count("user_external_id").alias("learners"))


def _stored_increments(spark: SparkSession, root: str, table: str, schema: str, keys: list[str]) -> DataFrame:
    """Merged increments and those of later epochs, each row of an epoch once."""
    increments = spark.read.schema(schema).parquet(os.path.join(root, table)).dropDuplicates(["epoch", *keys])
    merged = read_newest(spark, os.path.join(root, f"{table}_merged"))
    if merged is None:
        return increments
    through = merged.agg(F.max("epoch")).first()[0]
    return merged if through is None else increments.where(F.col("epoch") > through).unionByName(merged)


def _merge_increments(spark: SparkSession, root: str, table: str, epoch: int,
                      read: Callable[[SparkSession, str], DataFrame]) -> None:
    """Now and then, store what readers get from all epochs before ``epoch``, which no replay can change any more."""
    if epoch and epoch % MERGE_EVERY == 0:
        replace_table(read(spark, root).withColumn("epoch", F.lit(epoch - 1).cast("long")), os.path.join(root, f"{table}_merged"))


def daily_counts_of(records: DataFrame) -> DataFrame:
    """Per (channel, issue day): distinct certificates and distinct non-null learners."""
    return records.groupBy("channel_id", "issue_day").agg(
        F.count_distinct("certificate_id").alias("certificates"),
        F.count_distinct("user_external_id").alias("learners"))


def start_daily_counts(spark: SparkSession, location: str, root: str,
                       late_after_hours: float = LATE_AFTER_HOURS, files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the daily-count pipeline; its tables live under ``root``.

    ``root/accepted`` holds on-time records by epoch, repeated deliveries too, in ranges of issue days,
    ``root/quarantine`` the late ones, ``root/daily_counts`` each epoch's
    increments, ``root/checkpoint`` the stream's progress.
    """
    accepted = os.path.join(root, "accepted")
    quarantine = os.path.join(root, "quarantine")
    counts = os.path.join(root, "daily_counts")

    def sink(batch: DataFrame, epoch: int) -> None:
        _merge_increments(spark, root, "daily_counts", epoch, read_daily_counts)
        late = is_late(F.col("issued_at"), F.col("loaded_at"), late_after_hours)
        _write_epoch(batch.where(late).dropDuplicates(["certificate_id"]), quarantine, epoch)
        _write_epoch(batch.where(~late).withColumn("issue_day", utc_date(F.col("issued_at"))).repartitionByRange("issue_day"),
                     accepted, epoch)
        records = spark.read.schema(ACCEPTED).parquet(accepted)
        on_time = records.where(F.col("epoch") == epoch)
        # Records arrive in order, so the months of a batch are few and hold little of earlier batches.
        first, last = on_time.agg(F.trunc(F.min("issue_day"), "month"), F.last_day(F.max("issue_day"))).first()
        stored = records.where((F.col("epoch") < epoch) & F.col("issue_day").between(F.lit(first), F.lit(last)))
        _write_epoch(_increments(on_time, stored, ["channel_id", "issue_day"]), counts, epoch)

    writer = read_certificate_stream(spark, location, files_per_trigger).writeStream \
        .foreachBatch(sink).option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_totals(spark: SparkSession, location: str, root: str, files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the per-channel totals pipeline; its tables live under ``root``.

    ``root/totals`` holds each epoch's increments for the channels it touched.  The
    state store keeps the keys of all certificates and learners, as late as their
    copies may come.
    """
    def sink(fresh: DataFrame, epoch: int) -> None:
        _merge_increments(spark, root, "totals", epoch, read_totals)
        _write_epoch(fresh.groupBy("channel_id").agg(
            F.count_if(F.col("kind") == "certificate").alias("certificates"),
            F.count_if(F.col("kind") == "learner").alias("learners"),
            F.min("issued_at").alias("first_issued_at"), F.max("issued_at").alias("last_issued_at"),
            F.max("loaded_at").alias("last_loaded_at")), os.path.join(root, "totals"), epoch)

    keys = F.array(F.struct(F.lit("certificate").alias("kind"), F.col("certificate_id").cast("string").alias("key")),
                   F.struct(F.lit("learner").alias("kind"), F.col("user_external_id").alias("key")))
    fresh = read_certificate_stream(spark, location, files_per_trigger) \
        .select("channel_id", "issued_at", "loaded_at", F.inline(keys)).where(F.col("key").isNotNull()) \
        .dropDuplicates(["channel_id", "kind", "key"])
    writer = fresh.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(spark):
        return writer.start()


def start_hourly_counts(spark: SparkSession, location: str, root: str, late_after_hours: int = LATE_AFTER_HOURS,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish each channel's certificates per UTC hour of issue, once the hour can't change any more.

    Records arrive in the order in which they were loaded and count up to
    ``late_after_hours`` after issue.  So when the latest issue is that long after an
    hour's end, the hour is complete: the watermark passes it, its counts are added to
    ``root/hourly`` for good, and the state of the hour and of its certificates is dropped.
    """
    records = read_certificate_stream(spark, location, files_per_trigger) \
        .withWatermark("issued_at", f"{late_after_hours} hours")
    once = records.where(~is_late(F.col("issued_at"), F.col("loaded_at"), late_after_hours)) \
        .dropDuplicatesWithinWatermark(["certificate_id"])
    hours = once.groupBy("channel_id", F.window("issued_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("certificates"))
    writer = hours.select("channel_id", F.col("hour.start").alias("hour_start"), "certificates").writeStream \
        .format("parquet").outputMode("append").option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(spark):
        return writer.start(os.path.join(root, "hourly"))


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(HOURLY_COUNTS).parquet(os.path.join(root, "hourly"))


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Certificates and learners per channel and issue day: the sum of all increments."""
    increments = _stored_increments(spark, root, "daily_counts", DAILY_COUNTS, ["channel_id", "issue_day"])
    return increments.groupBy("channel_id", "issue_day").agg(
        F.sum("certificates").alias("certificates"), F.sum("learners").alias("learners"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Late records, one per certificate id, with their lateness in hours."""
    late = spark.read.schema(CERTIFICATES).parquet(os.path.join(root, "quarantine"))
    return late.select(*CERTIFICATES.fieldNames()).dropDuplicates(["certificate_id"]) \
        .withColumn("lateness_hours", lateness_hours(F.col("issued_at"), F.col("loaded_at")))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: summed increments, first and last issue, last load."""
    increments = _stored_increments(spark, root, "totals", TOTALS, ["channel_id"])
    return increments.groupBy("channel_id").agg(
        F.sum("certificates").alias("certificates"), F.sum("learners").alias("learners"),
        F.min("first_issued_at").alias("first_issued_at"), F.max("last_issued_at").alias("last_issued_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))


def correct_late(spark: SparkSession, root: str) -> DataFrame:
    """Bring quarantined records back into the daily counts; return every day that this corrects.

    The corrected counts go to the table ``root/corrected_counts`` (see ``sources.versions``).  They are always
    worked out from the stream's own tables, which stay as they are, so a
    second run corrects nothing twice.
    """
    day = ["channel_id", "issue_day"]
    late = read_quarantine(spark, root).withColumn("issue_day", utc_date(F.col("issued_at")))
    accepted = spark.read.schema(ACCEPTED).parquet(os.path.join(root, "accepted"))
    counts = read_daily_counts(spark, root)
    # Stored, as both the corrected counts and the result need it.
    added = replace_table(_increments(late, accepted, day), os.path.join(root, "late_increments"))
    replace_table(counts.unionByName(added).groupBy(*day).agg(
        F.sum("certificates").alias("certificates"), F.sum("learners").alias("learners")),
        os.path.join(root, "corrected_counts"))
    before = counts.select(*day, F.col("certificates").alias("certificates_before"),
                           F.col("learners").alias("learners_before"))
    return added.join(before, day, "left").na.fill(0).select(
        *day, "certificates_before", (F.col("certificates_before") + F.col("certificates")).alias("certificates_after"),
        "learners_before", (F.col("learners_before") + F.col("learners")).alias("learners_after"))


def daily_counts_batch(certificates: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """The same counts computed over a whole table at once (the pipeline's reference)."""
    on_time = certificates.where(~is_late(F.col("issued_at"), F.col("loaded_at"), late_after_hours)) \
        .withColumn("issue_day", utc_date(F.col("issued_at")))
    return daily_counts_of(on_time)
