"""Tables that are replaced as a whole, without deleting or overwriting a file.

Every write goes to a new folder, which a small log names once it is complete.
Readers take the newest folder of the log, so a write that fails leaves the
previous version in force, and trying again is safe.  Old versions stay until
the owner of the table removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version int, folder string, committed_at timestamp"


def _newest(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Number and folder of the newest version; an unreadable log is an error."""
    try:
        log = spark.read.schema(LOG).parquet(os.path.join(table_dir, "_log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = log.agg(F.max(F.struct("version", "folder")).alias("newest")).first()["newest"]
    return None if newest is None else tuple(newest)


def complete_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of all complete versions, oldest first, for tables whose versions add to each other."""
    if _newest(spark, table_dir) is None:
        return []
    log = spark.read.schema(LOG).parquet(os.path.join(table_dir, "_log")).orderBy("version")
    return [os.path.join(table_dir, row["folder"]) for row in log.collect()]


def newest_folder(spark: SparkSession, table_dir: str) -> str | None:
    """Where the newest complete version is, if there is one."""
    newest = _newest(spark, table_dir)
    return None if newest is None else os.path.join(table_dir, newest[1])


def add_version(spark: SparkSession, table_dir: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder and make it the newest version."""
    newest = _newest(spark, table_dir)
    version = 0 if newest is None else newest[0] + 1
    folder = f"{version}-{uuid.uuid4().hex}"
    write(os.path.join(table_dir, folder))
    spark.createDataFrame([(version, folder, dt.datetime.now(dt.timezone.utc))], LOG) \
        .write.mode("append").parquet(os.path.join(table_dir, "_log"))
    return os.path.join(table_dir, folder)


def read_newest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    folder = newest_folder(spark, table_dir)
    return None if folder is None else spark.read.parquet(folder)


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Store ``df`` as the newest version of the table and read it back."""
    return df.sparkSession.read.parquet(add_version(df.sparkSession, table_dir, df.write.parquet))
