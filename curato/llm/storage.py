"""Intermediate tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.session import stored


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a different number in ``column`` for every row, stored so that each use sees the same ones."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")


def hashed_sample(df: DataFrame, rows: int, *keys: str, by: Column | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (of each value of ``by``), chosen by a hash of ``keys``.

    The choice depends on the keys alone, so it is the same however the rows
    are partitioned; where a key is null, it depends on all columns.  Smaller
    tables (or classes) are returned whole.
    """
    by = F.lit(0) if by is None else by
    sizes = {r["k"]: r["n"] for r in df.groupBy(by.alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    hashable = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    chosen_by = F.when(known, F.xxhash64(F.lit("sample"), *keys)).otherwise(F.xxhash64(F.lit("sample"), *hashable))
    draw = F.pmod(chosen_by, F.lit(1 << 20)) / float(1 << 20)
    keep = F.lit(False)
    for value, size in sizes.items():
        keep = keep | (by.eqNullSafe(F.lit(value)) & (draw < F.lit(min(1.0, rows / size))))
    return df.where(keep)
