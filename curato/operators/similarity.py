"""Similarity joins over short texts (course names) without all-pairs comparison.

``edit_distance_pairs`` finds every pair of distinct texts within a small
Levenshtein distance ``k``.  It is exact, by the pigeonhole principle: cut a
text ``s`` into ``k + 2`` segments; ``k`` edits damage at most ``k`` of them, so
at least two survive, each found in the other text ``r`` shifted by at most
``k`` positions.  Every text is indexed under its segment pairs and probes
with the substrings it would hold at those positions for every possible
length of ``s``; only texts agreeing on two whole segments meet, and
``levenshtein`` verifies them.  Work grows linearly with the number of texts.

``jaccard_pairs`` approximates the pairs of texts whose character-trigram
sets have a high Jaccard index, with MinHash signatures split into bands
(locality-sensitive hashing): texts meet only when a whole band of ``rows``
minimum hashes agrees.  With ``bands`` = 65 and ``rows`` = 8 a pair at J = 0.7
meets with probability 98%, and one at J = 0.3 with less than 1%.  Where they
meet, small bitmaps of the trigrams rule out nearly all that aren't similar, so
that only similar pairs are shuffled and get their exact index.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.session import checkpoint_root, stored

# Size of the bitmaps that sift pairs of texts, in 64-bit numbers.
BITMAP_LONGS = 8


def _segment_len(length: Column, k: Column | int, m: int) -> Column:
    """Length of segment ``k`` of ``m`` for a text of ``length``: floor((length + k) / m)."""
    k = F.lit(k) if isinstance(k, int) else k
    return F.floor((length + k) / F.lit(m)).cast("int")


def _segment_pos(length: Column, k: Column | int, m: int) -> Column:
    """1-based start of segment ``k``: one plus the lengths of the segments before it.

    With length = q*m + r, segment t has length q + [t >= m - r], so the ``k``
    segments before it hold k*q + max(0, k - m + r) characters.
    """
    k = F.lit(k) if isinstance(k, int) else k
    q = F.floor(length / F.lit(m)).cast("int")
    r = F.pmod(length, F.lit(m))
    return F.lit(1) + k * q + F.greatest(F.lit(0), k - F.lit(m) + r)


def edit_distance_pairs(texts: DataFrame, text: str = "text", max_edits: int = 2) -> DataFrame:
    """Distinct pairs (``text1`` < ``text2``) with 1 <= Levenshtein distance <= ``max_edits``.

    Distances count code points.  Returns (``text1``, ``text2``, ``distance``).
    """
    m = max_edits + 2
    # The distinct texts feed both sides; materialise them once (a reliable
    # checkpoint also cuts the lineage of whatever produced them).
    checkpoint_root(texts.sparkSession)
    t = texts.select(F.col(text).alias("t")).where(F.col("t").isNotNull()).distinct() \
        .withColumn("len", F.length("t")).checkpoint()

    # Index side: each text under each pair of its own segments.
    pairs = list(itertools.combinations(range(m), 2))
    idx_structs = []
    for i, j in pairs:
        idx_structs.append(F.struct(
            F.lit(i).alias("i"), F.lit(j).alias("j"),
            F.substring(F.col("t"), _segment_pos(F.col("len"), i, m), _segment_len(F.col("len"), i, m))
            .alias("si"),
            F.substring(F.col("t"), _segment_pos(F.col("len"), j, m), _segment_len(F.col("len"), j, m))
            .alias("sj")))
    index = t.select("t", "len", F.explode(F.array(*idx_structs)).alias("k")) \
        .select(F.col("t").alias("s_text"), F.col("len").alias("s_len"),
                "k.i", "k.j", "k.si", "k.sj")

    # Probe side: every text r guesses each length of s (delta d), each pair of
    # surviving segments (i, j) and their shifts (a, b) allowed by the bound
    # that each edit moves later text by at most one position: the edits
    # before segment i, between i and j, and after j together give
    # |a| + |b - a| + |d - b| <= k.  Small generators and one filter.
    k = max_edits
    span = F.sequence(F.lit(-k), F.lit(k))
    seg_pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])
    probes = (t.select(F.col("t").alias("r_text"), "len", F.explode(span).alias("d"))
              .select("r_text", (F.col("len") - F.col("d")).alias("s_len"), "d", F.explode(span).alias("a"))
              .where(F.col("s_len") >= 0)
              .select("*", F.explode(span).alias("b"))
              .where(F.abs("a") + F.abs(F.col("b") - F.col("a")) + F.abs(F.col("d") - F.col("b")) <= F.lit(k))
              .select("r_text", "s_len", "a", "b", F.explode(seg_pairs).alias("p"))
              .select("r_text", "s_len", "a", "b", F.col("p.i").alias("i"), F.col("p.j").alias("j")))
    # Segment positions of s (from its length) shifted into r; a shift that
    # leaves r cannot hold the segment.
    cols = {
        "si": (_segment_pos(F.col("s_len"), F.col("i"), m) + F.col("a"), _segment_len(F.col("s_len"), F.col("i"), m)),
        "sj": (_segment_pos(F.col("s_len"), F.col("j"), m) + F.col("b"), _segment_len(F.col("s_len"), F.col("j"), m)),
    }
    r_len = F.length("r_text")
    ok = F.lit(True)
    for start, seg_len in cols.values():
        ok = ok & (start >= 1) & (start + seg_len - 1 <= r_len)
    probes = probes.where(ok).select(
        "r_text", "s_len", "i", "j",
        F.substring(F.col("r_text"), cols["si"][0], cols["si"][1]).alias("si"),
        F.substring(F.col("r_text"), cols["sj"][0], cols["sj"][1]).alias("sj")).distinct()

    cand = index.join(probes, ["s_len", "i", "j", "si", "sj"]).where(F.col("s_text") != F.col("r_text")) \
        .select(F.least("s_text", "r_text").alias("text1"), F.greatest("s_text", "r_text").alias("text2")) \
        .distinct()
    dist = F.levenshtein("text1", "text2", max_edits)
    return cand.withColumn("distance", dist).where((F.col("distance") >= 1)).select(
        "text1", "text2", F.col("distance").cast("int").alias("distance"))


def trigram_set(text: Column) -> Column:
    """Distinct runs of three consecutive code points; empty for texts shorter than three."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - F.lit(2)),
                       lambda i: F.substring(text, i, F.lit(3)))
    return F.when(F.length(text) >= 3, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def _sketches(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For batches of (id, hashes of the trigrams): each text's bitmap and its ``bands`` hashes of ``rows`` minimum hashes each."""
    rng = np.random.default_rng(7)
    odd, shift, weights = (rng.integers(0, 1 << 64, size, np.uint64) for size in (bands * rows, bands * rows, (bands, rows)))
    odd, weights, bits = odd | np.uint64(1), weights | np.uint64(1), 64 * BITMAP_LONGS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("grams").offsets.to_numpy()
            grams, n = batch.column("grams").values.to_numpy().view(np.uint64), len(ends) - 1
            found = np.empty((n, bands), np.uint64)
            for i in range(n):
                least = (grams[ends[i]:ends[i + 1], None] * odd + shift).min(axis=0)
                found[i] = ((least ^ (least >> np.uint64(31))).reshape(bands, rows) * weights).sum(axis=1)
            # One bit for each trigram, whether or not another one has it too.
            used = np.zeros((n, bits), bool)
            used[np.repeat(np.arange(n), np.diff(ends)), grams[ends[0]:ends[-1]] % np.uint64(bits)] = True
            maps = np.packbits(used, axis=1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands, pa.int32()), pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends), pa.int32()), *[pa.array(maps[:, i].copy()) for i in range(BITMAP_LONGS)], lists],
                ["id", "n", *[f"b{i}" for i in range(BITMAP_LONGS)], "bands"])

    return sketch


def _similar(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For batches of (text1, text2): those whose exact Jaccard index is >= ``threshold``, with the index."""
    def grams(text: str) -> set[str]:
        return {text[i:i + 3] for i in range(len(text) - 2)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = ((grams(a), grams(b)) for a, b in zip(*(column.to_pylist() for column in batch.columns)))
            index = np.array([len(a & b) / len(a | b) for a, b in pairs], np.float64)
            scored = pa.RecordBatch.from_arrays([*batch.columns, pa.array(index)], ["text1", "text2", "similarity"])
            yield scored.filter(pa.array(index >= threshold))

    return score


def _differing_bits(one: str, two: str) -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col(f"{one}{i}").bitwiseXOR(F.col(f"{two}{i}"))) for i in range(BITMAP_LONGS)])


def jaccard_pairs(texts: DataFrame, text: str = "text", threshold: float = 0.7,
                  bands: int = 65, rows: int = 8) -> DataFrame:
    """Pairs (``text1`` < ``text2``) of distinct texts whose trigram Jaccard index is >= ``threshold``.

    Approximate in recall only: every returned pair carries its exact index.
    """
    spark = texts.sparkSession
    t = stored(texts.select(F.col(text).alias("t")).where(F.length("t") >= 3).distinct()
               .withColumn("id", F.monotonically_increasing_id()), "similar-texts")
    # Few short texts fill one partition, but are much work.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grams = t.repartition(parts).select(
        "id", F.transform(trigram_set(F.col("t")), lambda g: F.xxhash64(g)).alias("grams"))
    maps = [f"b{i}" for i in range(BITMAP_LONGS)]
    buckets = stored(grams.mapInArrow(_sketches(bands, rows), f"id long, n int, {' long, '.join(maps)} long, bands array<long>")
                     .select("id", "n", *maps, F.explode("bands").alias("band")), "similar-buckets")
    one, two = (buckets.select("band", *[F.col(c).alias(f"{side}_{c}") for c in buckets.columns if c != "band"]) for side in "xy")
    # Bits that differ come from trigrams that only one of the texts has, of which similar texts have few.
    most = F.lit((1 - threshold) / (1 + threshold)) * (F.col("x_n") + F.col("y_n")) + F.lit(1e-6)
    close = one.join(two, "band").where((F.col("x_id") < F.col("y_id")) & (_differing_bits("x_b", "y_b") <= most)) \
        .select("x_id", "y_id").distinct().repartition(parts)
    pairs = close.join(t.select(F.col("id").alias("x_id"), F.col("t").alias("x")), "x_id") \
        .join(t.select(F.col("id").alias("y_id"), F.col("t").alias("y")), "y_id") \
        .select(F.least("x", "y").alias("text1"), F.greatest("x", "y").alias("text2"))
    return pairs.mapInArrow(_similar(threshold), "text1 string, text2 string, similarity double")
