"""Corpus jobs over a folder of Parquet tables: ``(spark, source_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).  Jobs
that learn from labels leave out every fifth document, by a checksum of its id, so
that their results can be measured on documents they haven't learnt from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.decontamination import benchmark_passages
from curato.llm.exact_dedup import exact_duplicates
from curato.llm.language_id import learn_and_identify
from curato.llm.mixing import SAMPLE_DOCUMENTS, mix_to_targets
from curato.llm.packing import pack_documents
from curato.llm.page_text import extract_main_text
from curato.llm.quality import SAMPLE_TEXTS, score_quality
from curato.llm.simhash import near_duplicates
from curato.llm.source_divergence import source_divergence
from curato.llm.storage import hashed_sample, stored
from curato.llm.substring_dedup import remove_repeats
from curato.llm.url_rules import judge_urls

# Host, start of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Share of tokens of each language in the mix.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
SHINGLE_WORDS, MAX_BITS = 3, 2


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept for measuring, not for learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def judged_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The allow or block verdict for the URL of every page, and the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, source_dir, "pages"), rules)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without boilerplate, and its length."""
    texts = extract_main_text(table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = table(spark, source_dir, "documents")
    found = learn_and_identify(docs, docs.where(~held_out()))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def trusted_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The documents of about ``rows`` labels that mark good quality; few enough to send their ids to all tasks."""
    good = hashed_sample(labels.where("quality = 1"), rows, "doc_id").select("doc_id").distinct()
    return docs.join(F.broadcast(good), "doc_id", "left_semi")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learnt from good examples and unlabelled text."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(~held_out())
    prior = labels.agg(F.avg("quality")).first()[0]
    scores = score_quality(docs, trusted_texts(docs, labels, SAMPLE_TEXTS), docs.where(~held_out()),
                           0.5 if prior is None else prior)
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def mix_languages(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rates at which documents enter a mix with the target shares of languages.

    Letter frequencies are learnt from good documents whose language is known,
    drawn from each language by itself, so that a rare one is not missed.
    """
    good = docs.where(F.col("lang").isin(list(LANGUAGE_TARGETS)) & F.col("text").isNotNull()).select("doc_id", "lang") \
        .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    drawn = hashed_sample(stored(good, "good-documents"), SAMPLE_DOCUMENTS, "doc_id", by=F.col("lang")).distinct()
    known = docs.join(F.broadcast(drawn), ["doc_id", "lang"], "left_semi").withColumn("domain", F.col("lang"))
    return mix_to_targets(docs, known, LANGUAGE_TARGETS, id_column)


def language_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a training mix with fixed shares of languages."""
    return mix_languages(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur earlier, as a digest."""
    cut = remove_repeats(table(spark, source_dir, "documents"), min_words=20)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and group of near-duplicates of every document."""
    return near_duplicates(table(spark, source_dir, "documents"), shingle=SHINGLE_WORDS, max_bits=MAX_BITS)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a verbatim or edited copy of a benchmark item, with the passage."""
    return benchmark_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequences that every document gives, each with a checksum of its tokens."""
    return pack_documents(table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(table(spark, source_dir, "documents"))
