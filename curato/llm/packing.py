"""Training sequences that never cross documents: each document is cut into pieces of binary lengths.

A document of n tokens gives as many pieces of the full length as fit, then one
for each binary digit of the rest, longest first.  Every piece is a sequence of
its own.  Its length is a power of two, so nothing is padded, and sequences of
one length form a bucket from which batches of equal shape are drawn.  Nothing is
shuffled: each task sorts its own sequences by length, which is also the order in
which ``write.partitionBy("length")`` stores the buckets as folders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_TOKENS = 4096
END_ID = 2
TOKEN_BYTES = 4
# Words whose tokens a task remembers, and the longest word worth remembering.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 1 << 20, 64
# Marks that are tokens of their own behind a letter or digit.
ENDINGS = {b".", b",", b";", b":", b"!", b"?"}
# Bytes of tokens handed over together.
BATCH_BYTES = 1 << 25


class WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case, split at white space and drop it, and split words
    from punctuation: a text's tokens are then those of its words, and a word with a
    capital or a mark behind it has those of its parts.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif word[-1:] in ENDINGS and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], dtype="<u4").tobytes()
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = np.array(found, dtype="<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """Kept for the next tasks of the same Python worker, which meet mostly the same words."""
    return WordTokens(Tokenizer.from_str(definition))


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: full ones first, then the binary digits of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every document into sequences of at most ``max_tokens`` tokens (a power of two).

    ``tokenizer`` is the file of a tokenizer that drops white space (by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``).  ``end_id`` ends every
    document, so null and empty texts give one sequence of one token.  Rows that
    share an id, or have none, are packed each by itself; other columns are
    ignored.  Returns one row per sequence: the id, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens`` and ``sequence_id``.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition.value)
        for batch in batches:
            rows, starts, pieces, totals, held = [], [], [], [], 0

            def packed() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([
                    batch[0].take(pa.array(rows, type=pa.int64())), pa.array(starts, type=pa.int64()),
                    pa.array(pieces, type=pa.binary()), pa.array(totals, type=pa.int64())],
                    names=["id", "start", "ids", "doc_tokens"])

            for row, text in enumerate(batch[1]):
                ids, start = tokens.of_text(text.as_py()) + end, 0
                total = len(ids) // TOKEN_BYTES
                for length in binary_lengths(total, max_tokens):
                    rows.append(row)
                    starts.append(start)
                    pieces.append(ids[start * TOKEN_BYTES:(start + length) * TOKEN_BYTES])
                    totals.append(total)
                    start += length
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield packed()
                    rows, starts, pieces, totals, held = [], [], [], [], 0
            yield packed()

    id_type = docs.schema[id_column].dataType.simpleString()
    sequences = docs.select(id_column, text_column).mapInArrow(
        pack, f"id {id_type}, start long, ids binary, doc_tokens long")
    length = (F.octet_length("ids") / TOKEN_BYTES).cast("long")
    return sequences.withColumn("length", length).sortWithinPartitions("length").select(
        F.col("id").alias(id_column), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"))
