"""Repeated passages inside and across documents, by seed and extend.

Every window of ``min_words`` words has one anchor: of its runs of ``SEED_WORDS``
words, the one with the smallest hash (winnowing).  The anchor depends on the
window's words alone, so equal windows have equal anchors, and about one word in
eight starts an anchor.

1. Seeds: anchors that occur more than once, counted over all documents and
   kept in a Bloom filter of bounded size.
2. Extension: only around seeds, every window that holds the seed is hashed,
   which extends a match word by word in both directions; the earliest place of
   each window is found by an aggregate, not by pairing documents.
3. Windows that also start earlier overlap into maximal repeats, which are cut
   out of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.bloom import BloomFilter
from curato.llm.storage import numbered, stored
from curato.llm.word_hashes import WordRuns

MIN_WORDS = 20
SEED_WORDS = 6
# Windows looked at together, which bounds the memory taken by a very long text.
BLOCK = 1 << 16


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from minima over half as many."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def blocks(words: list[bytes], length: int) -> Iterator[tuple[int, WordRuns, np.ndarray, np.ndarray]]:
    """For each block of windows: its first window, its words, the hashes of seeds, and each window's anchor."""
    seed = min(SEED_WORDS, length)
    for first in range(0, len(words) - length + 1, BLOCK):
        runs = WordRuns(words[first:first + BLOCK + length - 1])
        seeds = runs.hashes(seed)
        yield first, runs, seeds, _lowest(seeds, length - seed + 1)


def anchors(words: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Hashes of the places that are an anchor of a window around them."""
    for _, _, seeds, lowest in blocks(words, length):
        edge = np.zeros(len(seeds) - len(lowest), dtype=np.uint64)
        # A place is the lowest of a window if it equals the highest of its windows' minima.
        highest = ~_lowest(~np.concatenate((edge, lowest, edge)), len(edge) + 1)
        yield seeds[seeds == highest]


def near_seeds(lowest: np.ndarray, seeds: BloomFilter) -> np.ndarray:
    """Which windows have an anchor that is a seed; neighbours mostly share theirs."""
    changes = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return np.repeat(seeds.contains(lowest[changes]), np.diff(changes, append=len(lowest)))


def _covered(repeated: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a repeated window."""
    edges = np.zeros(words + 1, dtype=np.int64)
    edges[:len(repeated)] += repeated
    edges[length:length + len(repeated)] -= repeated
    return np.cumsum(edges[:words]) > 0


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every passage of ``min_words`` words or more that also starts earlier.

    Words are split at ASCII white space and compared unchanged.  Earlier means
    in a document with a smaller id (a null id comes first), or further ahead
    in the same document; rows that share an id, or have none, follow each other
    in any order.  Null and empty texts have no words, and
    texts under ``min_words`` words are left alone.  Other columns are ignored.
    Returns the id, ``n_words``, ``repeats`` (first and last word of each
    maximal repeat, from zero) and ``kept`` (the other words joined by spaces).
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = numbered(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "row")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, dtype=np.uint64)]
            for text in batch[0]:
                found += anchors(_words(text.as_py()), min_words)
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             names=["anchor", "n"])

    seeds = stored(texts.select("text").mapInArrow(count, "anchor long, n long")
                   .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "repeat-seeds")
    repeated_seeds = spark.sparkContext.broadcast(BloomFilter(seeds, "anchor", seeds.count()))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, hashes, starts = [], [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
            for row, text in enumerate(batch[2]):
                for first, runs, _, lowest in blocks(_words(text.as_py()), min_words):
                    at = np.flatnonzero(near_seeds(lowest, repeated_seeds.value))
                    distinct, earliest = np.unique(runs.hashes(min_words)[at], return_index=True)
                    hashes.append(distinct)
                    starts.append(first + at[earliest])
                    owners += [row] * len(distinct)
            owners = pa.array(owners, type=pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(hashes).view(np.int64)), batch[0].take(owners), batch[1].take(owners),
                pa.array(np.concatenate(starts))], names=["window", "id", "row", "start"])

    earliest = texts.select("id", "row", "text").mapInArrow(extend, f"window long, id {id_type}, row long, start long") \
        .groupBy("window").agg(F.min(F.struct("id", "row", "start")).alias("at")) \
        .groupBy("at.row").agg(F.collect_list("at.start").alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, repeats, kept = [], [], []
            for text, first in zip(batch[1], batch[2]):
                words = _words(text.as_py())
                again = np.zeros(max(0, len(words) - min_words + 1), dtype=bool)
                for start, _, _, lowest in blocks(words, min_words):
                    again[start:start + len(lowest)] = near_seeds(lowest, repeated_seeds.value)
                if first.is_valid:
                    again[first.values.to_numpy()] = False
                inside = _covered(again, min_words, len(words))
                edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
                counts.append(len(words))
                repeats.append([{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(b" ".join([w for w, cut_out in zip(words, inside.tolist()) if not cut_out])
                            .decode("utf-8", "surrogatepass") if edges.size else b" ".join(words).decode(
                                "utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([
                batch[0], pa.array(counts, type=pa.int64()),
                pa.array(repeats, type=pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                pa.array(kept, type=pa.string())], names=["id", "n_words", "repeats", "kept"])

    return texts.join(earliest, "row", "left") \
        .select("id", "text", "first") \
        .mapInArrow(cut, f"id {id_type}, n_words long, repeats array<struct<first:long,last:long>>, kept string") \
        .withColumnRenamed("id", id_column)
