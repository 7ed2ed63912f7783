"""Small hand-built catalogs for unit tests.

Every id, name and person below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from curato.plans.context import CatalogContext
from curato.sources.reader import CatalogSources
from curato.sources.schemas import HISTORY_SCHEMAS, SOURCE_SCHEMAS

TEAM = ["900"]
ASSESSMENT_WS = ["wsA"]
LIBRARY_WS = ["wsA", "wsL"]
TEMPLATES = ["tpl1"]
REQUIRED = ["P1", "P2", "P3", "P4"]
PATTERN = "%OWN__SUP"


def scope_rows() -> list[tuple]:
    rows = [("team_ids", t, "member") for t in TEAM]
    rows += [("assessment_workspaces", w, "ws") for w in ASSESSMENT_WS]
    rows += [("library_workspaces", w, "ws") for w in LIBRARY_WS]
    rows += [("template_survey_ids", t, "tpl") for t in TEMPLATES]
    rows += [("required_audiences", r, "req") for r in REQUIRED]
    rows += [("orphan_audience_pattern", PATTERN, "pattern")]
    return rows


def channel(cid, number, name, creator="900", description="a|b|c|d", duration="01:30",
            created="2026-01-01 00:00:00.000", notify="false", published="true", icon="x.png"):
    return (cid, number, name, creator, description, duration, created, notify, published, icon)


def assignment(cid, ext, name, content, content_name, master="NULL", ctype="online", cats="CRIAR: A"):
    return (cid, ext, name, ctype, cats, master, content, content_name)


def content(cid, name, origin, version="2025-01-01 00:00:00.000", publisher="900", published="true"):
    return (cid, name, origin, version, publisher, published)


def build(spark: SparkSession, *, channels=(), assignments=(), catalog=(), contents=(), users=(),
          certificates=(), changes=(), scope=None, **options) -> CatalogContext:
    frames = {
        "channels": list(channels), "assignments": list(assignments), "catalog_entries": list(catalog),
        "contents": list(contents), "users": list(users), "certificates": list(certificates),
        "scope_lists": list(scope if scope is not None else scope_rows()), "publication_changes": list(changes),
    }
    schemas = SOURCE_SCHEMAS | HISTORY_SCHEMAS
    dfs = {n: spark.createDataFrame(rows, schemas[n]) for n, rows in frames.items()}
    return CatalogContext(CatalogSources(spark, dfs.__getitem__), **options)
