"""How far the sources of each language differ in the words they use.

Only terms that enough documents of a language hold are compared.  They are found
by refining prefixes like an iceberg query: count the documents that hold a term
with each short prefix, drop the prefixes below the threshold, double the length
and go on with terms whose shorter prefix is left.  A term can't be in more
documents than its prefixes, so none is lost, and the long tail of rare terms is
never shuffled.  Terms shorter than the prefix length are complete.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.bloom import BloomFilter
from curato.llm.storage import stored
from curato.operators.joins import checked_broadcast

MIN_DOCUMENTS = 30
# Added to every count, so that terms a source lacks have a share as well.
SMOOTHING = 5
# Shares are whole numbers of billionths, which sums leave exact.
UNIT = 1_000_000_000
TOP_TERMS = 50
# Bytes of the first prefixes.
FIRST_PREFIX = 8
# Text that a task takes apart at once, and counted prefixes or terms that it holds before it hands them on.
TEXT_BYTES_AT_ONCE = 1 << 22
HELD_COUNTS = 1 << 20
# Shares that are compared together in one task.
BLOCK_SHARES = 1 << 16
# Terms are runs of letters and non-ASCII characters; A-Z are lower-cased, all else separates.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Survivors:
    """Which (language, prefix) pairs may have reached the threshold: never false for one that has."""

    def __init__(self, kept: DataFrame, column: str, count: int):
        self.filter = BloomFilter(kept.select(F.xxhash64("lang", column).alias("key")), "key", count)

    def holds(self, lang: str, values: list[bytes]) -> np.ndarray:
        seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "replace"), 42)
        return self.filter.contains(np.fromiter((xxhash.xxh64_intdigest(v, seed) for v in values), np.uint64, len(values)))


def _counted(docs: DataFrame, groups: list[str], collect: Callable[[list[bytes]], Iterable[bytes]],
             keep: Callable[[str, list[bytes]], np.ndarray]) -> DataFrame:
    """How often ``collect`` finds each value in the terms of a group's texts: (groups, value, n).

    Each task adds up its own texts, and hands on only values that ``keep`` lets through.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)

        def kept_rows() -> Iterator[pa.RecordBatch]:
            for key, counter in counts.items():
                values = list(counter)
                rows = pa.RecordBatch.from_arrays([
                    *(pa.repeat(pa.scalar(k, type=pa.string()), len(values)) for k in key),
                    pa.array(values, type=pa.binary()), pa.array(counter.values(), type=pa.int64())], names=[*groups, "value", "n"])
                yield rows.filter(pa.array(keep(key[0], values)))
            counts.clear()

        for batch in batches:
            *keys, texts = batch.columns
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // TEXT_BYTES_AT_ONCE
            for *key, text, portion, following in zip(*(k.to_pylist() for k in keys), texts, ends, np.append(ends[1:], -1)):
                counts[*key,].update(collect(terms_of(text.as_py())))
                if portion != following and sum(map(len, counts.values())) > HELD_COUNTS:
                    yield from kept_rows()
        yield from kept_rows()

    return docs.select(*groups, "text").mapInArrow(count, f"{' string, '.join(groups)} string, value binary, n long") \
        .groupBy(*groups, "value").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term) of every term that at least ``min_documents`` rows of a language hold."""
    context, length, live, complete = docs.sparkSession.sparkContext, FIRST_PREFIX, None, []
    while True:
        # Terms shorter than the live prefixes were complete before.
        short = 0 if live is None else length // 2

        def prefixes(terms: list[bytes], short: int = short, length: int = length) -> set[bytes]:
            return {t[:length] for t in set(terms) if len(t) >= short}

        def extend_live(lang: str, values: list[bytes], short: int = short, live=live) -> np.ndarray:
            return live.value.holds(lang, [v[:short] for v in values]) if live else np.ones(len(values), dtype=bool)

        kept = stored(_counted(docs, ["lang"], prefixes, extend_live).where(F.col("n") >= min_documents)
                      .select("lang", "value"), "frequent-prefixes")
        complete.append(kept.where(F.octet_length("value") < length))
        cut = kept.where(F.octet_length("value") == length)
        open_prefixes = cut.count()
        if not open_prefixes:
            return reduce(DataFrame.unionByName, complete).withColumnRenamed("value", "term")
        live = context.broadcast(Survivors(cut, "value", open_prefixes))
        length *= 2


def term_counts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """How often each source uses each kept term of its language: (lang, source, term, n)."""
    known = docs.sparkSession.sparkContext.broadcast(Survivors(kept, "term", kept.count()))
    return _counted(docs, ["lang", "source"], list, lambda lang, values: known.value.holds(lang, values)) \
        .withColumnRenamed("value", "term").join(kept, ["lang", "term"], "left_semi")


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all kept terms, in billionths, rounded down and never zero."""
    return F.expr(f"1 + (cast({UNIT} AS decimal(10,0)) * cast({count} + {SMOOTHING} AS decimal(19,0)))"
                  f" div cast({total} + {SMOOTHING} * {terms} AS decimal(19,0))")


def _block_distances(block: tuple, shares: pa.Table) -> pa.Table:
    """Summed differences between any two sources over one block of terms.

    A row without a term has the share that its source gives to terms it lacks.
    """
    source = shares["source"].combine_chunks().dictionary_encode()
    rows, values, lacking = source.indices.to_numpy(), shares["p"].to_numpy(), shares["term"].is_null().to_numpy()
    term = shares["term"].drop_null().combine_chunks().dictionary_encode()
    count = len(source.dictionary)
    matrix = np.zeros((count, len(term.dictionary)), dtype=np.int64)
    matrix[rows[lacking]] = values[lacking, None]
    matrix[rows[~lacking], term.indices.to_numpy()] = values[~lacking]
    return pa.table({"lang": pa.repeat(block[0], count ** 2),
                     "source": source.dictionary.take(pa.array(np.repeat(np.arange(count), count))),
                     "item": source.dictionary.take(pa.array(np.tile(np.arange(count), count))),
                     "value": np.concatenate([np.abs(matrix - own).sum(axis=1) for own in matrix])})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their shares of the terms that the language often uses.

    Null ``lang``, ``source`` and ``text`` count as empty, repeated rows each count,
    and other columns are ignored.  Returns (``lang``, ``source``, ``part``, ``item``,
    ``value``, ``rank``), in billionths.  Rows of part ``pair`` have every other source
    of the language and the sum of all differences from it, zero when no term is
    kept.  Rows of part ``term`` have the ``top_terms`` terms that the source uses
    most beyond their share in the language.  Ranks fall with the value; of equal
    ones the item that comes first in byte order is ahead.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(frequent_terms(docs, min_documents), "frequent-terms")
    counts = stored(term_counts(docs, kept), "term-counts")
    groups = stored(docs.select("lang", "source").distinct()
                    .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(counts.groupBy("lang").agg(F.sum("n").alias("lang_total")), "lang", "left")
                    .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").na.fill(0), "sources")

    blocks = 1 + kept.count() * groups.count() // BLOCK_SHARES
    used = counts.join(checked_broadcast(groups), ["lang", "source"]) \
        .select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term",
                share("n", "total", "terms").alias("p"))
    lacking = groups.where("terms > 0") \
        .select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                "source", F.lit(None).cast("binary").alias("term"), share("0", "total", "terms").alias("p"))
    distances = used.unionByName(lacking).groupBy("lang", "block") \
        .applyInArrow(_block_distances, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item") \
        .join(distances, ["lang", "source", "item"], "left").na.fill(0, ["value"]) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    beyond = counts.join(checked_broadcast(groups), ["lang", "source"]).join(whole, ["lang", "term"]) \
        .withColumn("value", share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).where("value > 0") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        beyond.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
