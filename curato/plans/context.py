"""One consistent read of the sources plus the team's scope, shared by every plan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curato.config import DEFAULT_AS_OF, ScopeConfig
from curato.sources.reader import CatalogSources, read_sources


@dataclass
class CatalogContext:
    """Sources, scope settings and a memo of derived datasets.

    Source tables and settings are opened when a plan first uses them.  Derived
    datasets are memoised as DataFrame *plans*; nothing is cached in memory
    unless a caller persists it (see ``plans.runner``).
    """

    sources: CatalogSources
    as_of: dt.date = DEFAULT_AS_OF
    _memo: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @staticmethod
    def load(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
             locations: dict[str, str] | None = None) -> "CatalogContext":
        return CatalogContext(read_sources(spark, source_dir, locations), as_of)

    @cached_property
    def scope(self) -> ScopeConfig:
        return ScopeConfig(self.sources.scope_lists, self.as_of)

    def memo(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark
