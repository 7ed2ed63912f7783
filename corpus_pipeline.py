"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept and has written, so a run that stops
can go on from the last complete stage, and a lost executor repeats one stage's tasks
at most.  ``docs`` has doc_id, text and lang; all its other columns are kept, but
``row_key_`` and ``row_number_`` are dropped, and the mix sets ``copy`` anew.  Each
row is judged by itself, also when others have the same doc_id or it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import queries
from curato.llm.decontamination import benchmark_passages
from curato.llm.exact_dedup import exact_duplicates
from curato.llm.language_id import UNKNOWN, learn_and_identify
from curato.llm.simhash import near_duplicates
from curato.llm.storage import numbered, stored
from curato.operators.joins import checked_broadcast
from curato.session import scratch_path
from curato.sources.versions import read_newest, replace_table

# Documents whose likeliest language is less likely than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5
# Columns that rows are told apart by within a stage.
KEY, NUMBER = "row_key_", "row_number_"


def by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that rows share only if id and text are equal, and so is what a stage finds in the text."""
    return docs.withColumn(KEY, F.struct("doc_id", F.sha1("text").alias("sha1")))


def by_row(docs: DataFrame, nulls_last: bool = False) -> DataFrame:
    """``docs`` with a key for every single row, in the order of doc_id."""
    order = [F.col("doc_id").isNull().alias("unnamed")] if nulls_last else []
    return numbered(docs, NUMBER).withColumn(KEY, F.struct(*order, "doc_id", NUMBER))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key ``rejected`` has; their texts move only if these are very many."""
    keys = stored(rejected.select(KEY).distinct(), "rejected-rows")
    return docs.join(checked_broadcast(keys), KEY, "left_anti").drop(KEY, NUMBER)


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents without a letter and those whose language is unclear."""
    docs = by_text(docs)
    found = learn_and_identify(docs, docs, KEY)
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = by_row(docs)
    return without(docs, exact_duplicates(docs, KEY).where(~F.col("kept")))


def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    docs = by_row(docs, nulls_last=True)
    groups = near_duplicates(docs, KEY, shingle=queries.SHINGLE_WORDS, max_bits=queries.MAX_BITS)
    return without(docs, groups.where(F.col(KEY) != F.col("component_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark."""
    docs = by_text(docs)
    return without(docs, benchmark_passages(docs, queries.table(spark, source_dir, "benchmark"), KEY))


def language_shares(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix: each document as often as its rate says, numbered by ``copy`` from 1."""
    keyed = by_text(docs)
    rates = queries.mix_languages(keyed, queries.table(spark, source_dir, "labels"), KEY)
    mix = rates.groupBy(KEY).agg(F.max("copies").alias("copies_")).where("copies_ > 0")
    return keyed.join(mix, KEY).select(
        *[c for c in docs.columns if c != "copy"],
        F.explode(F.sequence(F.lit(1), F.col("copies_").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", distinct_texts),
    ("near-duplicates", distinct_contents),
    ("benchmark decontamination", without_benchmarks),
    ("language mix", language_shares),
]


def run(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, each written to ``run_dir`` and read again.

    Called again with the same folder, it goes on after the last complete stage.
    Without one it starts afresh in a new folder under the shared checkpoint folder.
    """
    docs = queries.table(spark, source_dir, "documents")
    folder = run_dir or scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = read_newest(spark, f"{folder}/{number}")
        docs = replace_table(stage(spark, docs, source_dir), f"{folder}/{number}") if written is None else written
    return docs
