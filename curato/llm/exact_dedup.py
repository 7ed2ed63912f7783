"""Exact duplicates: counting quotient filters find candidates, their bytes decide.

A text's 64-bit fingerprint splits into a quotient, which names a slot, and a
remainder.  Every task turns its rows into one filter: per slot, the sorted
remainders with their counts.  Filters merge without loss by merging the sorted
remainders of a slot and adding counts.  A task holds a fingerprint once however
often it occurs, so a text copied a billion times costs one entry per task.
Only texts whose fingerprint counts above one are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm import bloom
from curato.llm.storage import stored

# Fingerprints that one slot holds on average; a merge reads one slot at a time.
SLOT_SIZE = 50_000


def normal_form(text: str | None) -> bytes:
    """What is compared: UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _entries(fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """One filter from sorted distinct fingerprints: a row of remainders and counts per used slot."""
    quotients = (fingerprints >> np.uint64(64 - quotient_bits)).astype(np.int64) if quotient_bits else \
        np.zeros(len(fingerprints), dtype=np.int64)
    remainders = fingerprints & np.uint64((1 << (64 - quotient_bits)) - 1)
    slots, begins = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(begins, len(fingerprints)), type=pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(slots),
        pa.ListArray.from_arrays(offsets, pa.array(remainders.view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["slot", "remainders", "counts"])


def _add(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted lists of fingerprints or remainders, adding the counts of equal ones."""
    values, where = np.unique(np.concatenate((a[0], b[0])), return_inverse=True)
    counts = np.zeros(len(values), dtype=np.int64)
    np.add.at(counts, where, np.concatenate((a[1], b[1])))
    return values, counts


NOTHING = (np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))


def repeated_fingerprints(docs: DataFrame, text_column: str = "text", slot_size: int = SLOT_SIZE,
                          fingerprint: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> DataFrame:
    """Fingerprints (``fp``) that more than one row of ``docs`` has."""
    quotient_bits = max(0, (docs.count() // slot_size).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = NOTHING
        for batch in batches:
            prints = np.fromiter((fingerprint(normal_form(t.as_py())) for t in batch[0]),
                                 dtype=np.uint64, count=len(batch))
            held = _add(held, np.unique(prints, return_counts=True))
        if len(held[0]):
            yield _entries(*held, quotient_bits)

    def merge(slot: tuple, filters: pa.Table) -> pa.Table:
        remainders = filters["remainders"].combine_chunks().flatten().to_numpy().view(np.uint64)
        values, counts = _add((remainders, filters["counts"].combine_chunks().flatten().to_numpy()), NOTHING)
        quotient = np.uint64(slot[0].as_py() << (64 - quotient_bits) if quotient_bits else 0)
        return pa.table({"fp": (values[counts > 1] | quotient).view(np.int64)})

    filters = docs.select(text_column).mapInArrow(build, "slot long, remainders array<long>, counts array<long>")
    return filters.groupBy("slot").applyInArrow(merge, "fp long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     fingerprint: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of each group the row with the largest id stays; a null id is
    smaller than any other.  Rows that repeat an id each count in
    ``group_size`` and are all kept if it is the largest.  Other columns are
    ignored.  Returns the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.
    """
    repeated = stored(repeated_fingerprints(docs, text_column, fingerprint=fingerprint), "repeated-fingerprints")
    sieve = docs.sparkSession.sparkContext.broadcast(bloom.BloomFilter(repeated, "fp", repeated.count()))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [normal_form(t.as_py()) for t in batch[1]]
            prints = np.fromiter(map(fingerprint, forms), dtype=np.uint64, count=len(forms))
            repeats = sieve.value.contains(prints)
            yield pa.RecordBatch.from_arrays([
                batch[0], pa.array(prints.view(np.int64)),
                pa.array([hashlib.sha256(form).hexdigest() for form in forms]),
                pa.array([form if again else None for form, again in zip(forms, repeats)], type=pa.binary())],
                names=["id", "fp", "sha256", "form"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, text_column).mapInArrow(
        digest, f"id {id_type}, fp long, sha256 string, form binary")
    alone = rows.where(F.col("form").isNull()).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "sha256")
    candidates = rows.where(F.col("form").isNotNull())
    # Written, so that adaptive execution can split the join of a group that holds very many rows.
    groups = stored(candidates.groupBy("fp", "form").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "equal-texts")
    members = candidates.join(groups, ["fp", "form"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha256")
    return alone.unionByName(members).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))
