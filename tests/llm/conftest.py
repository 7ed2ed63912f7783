"""Helpers for tests of the corpus operators."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts or (id, text) pairs, with further columns of clashing names."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", None, "x", "y", 7, "z") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, id string, fp string,"
                                     " key long, form string").repartition(3)
    return build
