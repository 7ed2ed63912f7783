"""Source tables: declared schemas, checked reads and ingest profiles."""

from curato.sources.reader import CatalogSources, SchemaMismatch, read_sources, read_table
from curato.sources.schemas import SOURCE_SCHEMAS

__all__ = ["CatalogSources", "SchemaMismatch", "SOURCE_SCHEMAS", "read_sources", "read_table"]
