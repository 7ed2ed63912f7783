"""Checked reads of the source tables.

``read_table`` compares the stored schema (a footer-only read) with the
declared one and fails on a missing or mistyped column, instead of letting the
reader fill a missing column with nulls.  Reads are lazy, so filters and column
pruning of every query still reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curato.sources.schemas import HISTORY_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table does not carry a declared column with its declared type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, T.TimestampType)
    return found == declared


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _same_type(by_name[field.name], field.dataType):
            problems.append(f"column {field.name} is {by_name[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema, after checking it."""
    declared = schema or (SOURCE_SCHEMAS | HISTORY_SCHEMAS)[name]
    found = spark.read.parquet(location).schema
    check_schema(name, found, declared)
    return spark.read.schema(declared).parquet(location).select(*declared.fieldNames())


def table_location(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


class CatalogSources:
    """The source tables as attributes, each opened when first used."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS and name not in HISTORY_SCHEMAS:
            raise AttributeError(name)
        table = self._open_table(name)
        setattr(self, name, table)
        return table

    def as_dict(self) -> dict[str, DataFrame]:
        """The seven tables of the catalog export."""
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


def read_sources(spark: SparkSession, source_dir: str,
                 locations: dict[str, str] | None = None) -> CatalogSources:
    """The tables in ``source_dir`` (``<name>.parquet`` each).

    ``locations`` overrides the path of individual tables.
    """
    locations = locations or {}
    return CatalogSources(
        spark, lambda name: read_table(spark, locations.get(name, table_location(source_dir, name)), name))
