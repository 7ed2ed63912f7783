"""curato: catalog reporting and curation audits for a learning platform, on PySpark.

The library turns the platform's raw export (channels, contents, assignments,
catalog entries, users, certificates and the owning team's scope lists) into
reports a curation team reads: a cleaned catalog of learning trails, the
assessments each trail reaches, a per-course listing of library content and a
per-course audit of curation problems.  Everything is built from DataFrame
operations so Catalyst and adaptive execution plan the work.

Layout:

* ``sources``   - declared schemas, checked reads, ingest profiles.
* ``functions`` - column expressions (text cleaning, safe casts, checks).
* ``operators`` - reusable relational building blocks (flags, top-1 per key,
  skew-safe ranks, connected components, similarity joins).
* ``plans``     - the datasets, audit rules, reports and analytics.
* ``streaming`` - incremental certificate pipelines on Structured Streaming.
* ``jobs``      - one function per query, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
