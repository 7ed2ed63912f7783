"""SimHash near-duplicates, found with the binary Golay code.

Two 64-bit fingerprints are linked when at most two bits differ.  Each
fingerprint is cut into three segments, so at least one segment of a linked pair
is equal, and another differs in two bits at most.  That other segment is
decoded with the (23, 12) Golay code to *every* codeword within four bits of it,
one or six of them: two words at most two bits apart have a point between them,
one bit from each, whose nearest codeword is at most three bits away, so they
share a codeword.  The equal segment with one such codeword is a join key of 33
or 34 bits, which unrelated fingerprints seldom share.

Pairs with a common key are verified by counting the bits that differ.  A key
held by very many fingerprints isn't paired at all: each of its fingerprints is
listed under every value at most one bit away from it, and linked pairs meet at a
value between them.  At most 65 fingerprints meet at a value, all of them linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import stored
from curato.llm.word_hashes import WordRuns
from curato.operators.graph import connected_components

MAX_BITS = 2
# First bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys held by more fingerprints than this are resolved without pairing them.
PAIRED_UP_TO = 64
# Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the shingles of a text: a bit is set when over half of their hashes set it.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = WordRuns(words)
    length = min(shingle, len(words))
    spans = zip(runs.starts[:len(words) - length + 1].tolist(), runs.ends[length - 1:].tolist())
    joined, digest = runs.joined, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype="<u8", count=len(words) - length + 1)
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator."""
    words = words.copy()
    for shift in range(11, -1, -1):
        words ^= ((words >> (shift + 11)) & 1) * (GOLAY << shift)
    return words


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """For each syndrome the error patterns of weight four at most; where there is only one it fills the row."""
    patterns = np.array([sum(1 << bit for bit in bits) for weight in range(5)
                         for bits in combinations(range(23), weight)], dtype=np.int64)
    syndromes = _syndromes(patterns)
    order = np.argsort(syndromes, kind="stable")
    first = np.searchsorted(syndromes[order], np.arange(2048))
    sizes = np.bincount(syndromes, minlength=2048)
    return patterns[order][first[:, None] + np.arange(6)[None, :] % sizes[:, None]]


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of all codewords within four bits of each 23-bit word: six columns, all equal if there is one."""
    return (words[:, None] ^ _corrections()[_syndromes(words)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join keys of each fingerprint: an exact segment with a codeword near the next segment."""
    for batch in batches:
        prints = batch[0].to_numpy().view(np.uint64)
        segments = [((prints >> np.uint64(at)) & np.uint64((1 << length) - 1)).astype(np.int64)
                    for at, length in SEGMENTS]
        keys, owners = [], []
        for i, exact in enumerate(segments):
            codewords = nearby_codewords(segments[(i + 1) % len(segments)])
            several = codewords[:, 0] != codewords[:, 1]
            for column in range(6):
                rows = np.flatnonzero(several) if column else np.arange(len(prints))
                keys.append((i << 34) | (exact[rows] << 12) | codewords[rows, column])
                owners.append(prints[rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners).view(np.int64))], names=["key", "fp"])


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``fp``, ``to``) that connect all distinct fingerprints at most ``max_bits`` apart.

    Every pair that close is connected, directly or through others that are as close.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    keys = prints.select("fp").mapInArrow(_keys, "key long, fp long")
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    paired = keys.join(shared.where(F.col("n") <= PAIRED_UP_TO), "key").select("key", "fp")
    other = paired.select("key", F.col("fp").alias("to"))
    differing = F.bit_count(F.col("fp").bitwiseXOR(F.col("to")))
    pairs = paired.join(other, (paired["key"] == other["key"]) & (F.col("to") < F.col("fp"))
                        & (differing <= max_bits)).select("fp", "to")
    hot = keys.join(shared.where(F.col("n") > PAIRED_UP_TO), "key", "left_semi").select("fp").distinct()
    flips = F.lit([0, *(1 << bit for bit in range(63)), -(1 << 63)])
    met = hot.select("fp", F.explode(flips).alias("flip")) \
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("between")) \
        .agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1)
    # All that meet are at most two bits apart, and one bit from the value between when it is one of them.
    end = {2: F.array_min("near"), 1: F.when(F.array_contains("near", F.col("between")), F.col("between")),
           0: F.lit(None).cast("long")}[max_bits]
    links = met.select(F.explode("near").alias("fp"), end.alias("to"))
    return pairs.unionByName(links.where("fp != to")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every row.

    Groups are the connected components of fingerprints at most ``max_bits``
    apart, named by their smallest id.  Texts without words, null ones
    included, have fingerprint zero and are linked like any other.  Repeated
    rows stay.  Rows with a null id are grouped but never name a group, unless
    all its ids are null.  Other columns are ignored.  Returns the id,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch[1]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints.view(np.int64))], names=["id", "fp"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = stored(docs.select(id_column, text_column).mapInArrow(sketch, f"id {id_type}, fp long"), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("id").alias("first"))
    links = stored(linked_fingerprints(prints, max_bits), "fingerprint-links")
    # A link makes both ends hold the item named after one of them.
    ends = links.select("fp", "to").union(links.select("to", "to")).distinct()
    labels = connected_components(ends.select("fp"), ends, "fp", "to").select("fp", "component_id")
    grouped = prints.join(labels, "fp", "left").withColumn("component", F.coalesce("component_id", "fp"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    # Written, so that adaptive execution can split the join of a fingerprint that very many rows have.
    named = stored(grouped.join(firsts, "component").select("fp", "smallest"), "named-fingerprints")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("smallest").alias("component_id"))
