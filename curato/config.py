"""Scope settings of the owning team and the fixed markers of the reports.

The owning team keeps its settings in the ``scope_lists`` table: who is on the
team, which workspaces hold assessments and library content, which survey items
are shelf templates, which audience profiles a course must carry and the ``LIKE``
pattern that adopts courses without a creator.  Lists of ids are joined, so they
may have any length; only the pattern and the required profiles are read as values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed markers of the reports: the trail name prefix, the prefix removed from
# category names, and the words that mark assessments, surveys and test courses.
TRAIL_PREFIX = "TR "
CATEGORY_PREFIX = "CRIAR: "
ASSESSMENT_MARKER = "Avalia"
SURVEY_MARKER = "Treinômetro"
TEST_MARKER = "teste"
# The audit's description holds four fields, so exactly three separators.
DESCRIPTION_SEPARATORS = 3
# Test courses older than this many days are stale.
STALE_DAYS = 15
# Audit date used when a caller gives none.
DEFAULT_AS_OF = dt.date(2026, 12, 1)
# Earlier audit date that it is compared with.
DEFAULT_PREVIOUS = dt.date(2026, 11, 1)


@dataclass(frozen=True)
class ScopeConfig:
    scope_lists: DataFrame
    as_of: dt.date = DEFAULT_AS_OF

    def ids(self, *list_names: str) -> DataFrame:
        """Distinct ``item_id`` values of the named lists."""
        return self.scope_lists.where(F.col("list_name").isin(*list_names) & F.col("item_id").isNotNull()) \
            .select("item_id").distinct()

    @cached_property
    def required_audiences(self) -> tuple[str, ...]:
        return tuple(sorted(r["item_id"] for r in self.ids("required_audiences").collect()))

    @cached_property
    def orphan_audience_pattern(self) -> str:
        patterns = self.ids("orphan_audience_pattern").take(2)
        if len(patterns) != 1:
            raise ValueError("scope_lists must hold exactly one orphan_audience_pattern")
        return patterns[0]["item_id"]
