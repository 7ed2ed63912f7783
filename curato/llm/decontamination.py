"""Benchmark passages in training text: rare word triples seed, alignment decides.

How often each word of the benchmark occurs is counted over all documents.  The
triples of an item that chance would seldom produce are its seeds.  A seed found
in a document marks a passage of about the item's length around it, and a
Smith-Waterman alignment of that passage with the item scores verbatim, edited
and partly paraphrased copies alike.  It counts when it covers enough of the item
or is long enough in itself, so a long quotation from a longer item is found too.
Common words meet by chance, so an alignment must also be one that chance would
hardly produce anywhere in the documents, given how often each word occurs.  Items
whose words are so few and common that even a verbatim copy could be chance can't be
searched for; they are logged.

Benchmark items are the query set: they go to every task in blocks of bounded
size, and each block passes over all documents.
"""

from __future__ import annotations

import logging
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.word_hashes import WordRuns

SEED_WORDS = 3
# A seed is rare when chance puts it at fewer than one word in a million ...
RARE = 1e-6
# ... and the rarest few triples of an item are seeds in any case.
LEAST_SEEDS = 8
# An alignment counts if fewer than this many like it are expected by chance in all documents.
CHANCE_MATCHES = 0.01
# At least this many more words match than differ; in short items, all but LOST_WORDS.
LEAST_SCORE, LOST_WORDS = 4, 2
# Characters of scripts without spaces that say as much as a word.
CHARACTERS_PER_WORD = 2
BLOCK_WORDS = 2_000_000
# An alignment counts from this share of the item ...
MIN_SCORE = 0.5
# ... or when this many more words match than differ, however long the item is.
MIN_WORDS = 13

log = logging.getLogger(__name__)

_LETTERS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
# Wide punctuation, or a character (the group) of a script that puts no spaces between words: Thai, Lao, Tibetan,
# Burmese, Khmer, Tai, Chinese and Japanese.
_UNSPACED = re.compile(
    "[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
    "|([\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u2e80-\u2fdf\u3005-\u312f\u31a0-\u31ff\u3400-\u4dbf"
    "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
# First bytes of these characters in UTF-8.
_UNSPACED_BYTES = re.compile(rb"[\xe0-\xe9\xef\xf0]")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation; in scripts without spaces, each character is a word."""
    lower = (text or "").lower()
    plain = lower.encode("utf-8", "surrogatepass")
    if len(plain) > len(lower) and _UNSPACED_BYTES.search(plain):
        plain = _UNSPACED.sub(r" \1 ", lower).encode("utf-8", "surrogatepass")
    return plain.translate(_LETTERS).split()


def _known(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are in the sorted ``known``."""
    if not len(known):
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)


def _last_column(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the passage word it ends on."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        above = row - 1
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, 1, -1))
        # A gap in the item costs one for each word it skips, so it is a running maximum.
        row = np.maximum.accumulate(np.maximum(above, 0) + steps) - steps
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best, end


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words (match 1, mismatch and gap -1): score, first and last passage word."""
    score, last = _last_column(item, passage)
    back, length = _last_column(item[::-1], passage[:last + 1][::-1])
    return score, last - length if back else last, last


@dataclass
class _Items:
    """A block of benchmark items as word hashes."""

    ids: list
    words: list[np.ndarray]
    triples: list[np.ndarray]
    units: list[int]  # how many of an item's words say as much as one: more than one where they are characters
    whole: dict[int, dict[int, list[int]]]  # items without a triple, by number of words and hash of them all
    weights: list[np.ndarray] = field(default_factory=list)  # of each word, the logarithm of its share of all words
    log_total: float = 0.0  # of the number of all words

    def weigh(self, share: dict[int, float], total: int) -> None:
        """Take in how common words are; words that no document has can't match."""
        self.weights = [np.log([share.get(w, 1 / total) for w in words.tolist()]) for words in self.words]
        self.log_total = np.log(total)

    def chance(self, item: int, score: int, passage: np.ndarray) -> bool:
        """Whether chance may align a passage with the item; words that differ make up for the rarest that match."""
        common = np.sort(self.weights[item][np.isin(self.words[item], passage)])[::-1]
        return bool(common[:score].sum() + self.log_total >= np.log(CHANCE_MATCHES))

    def unsearchable(self) -> set[int]:
        """Items of which even a verbatim copy may be chance."""
        return {i for i, words in enumerate(self.words) if self.chance(i, len(words), words)}

    def least_score(self, item: int, min_score: float, min_words: int) -> float:
        """The score from which an alignment with the item counts."""
        size, unit = len(self.words[item]), self.units[item]
        return min(max(min_score * size, min(size - LOST_WORDS * unit, LEAST_SCORE * unit)), min_words * unit)

    def seeds(self, share: dict[int, float], min_words: int) -> dict[int, list[tuple[int, int]]]:
        """Items and positions by rare triple, given each word's share of all words.

        Any ``min_words`` consecutive words of an item hold a seed, be they ever so common.
        """
        found = defaultdict(list)
        hopeless = self.unsearchable()
        for item, (words, triples) in enumerate(zip(self.words, self.triples)):
            if len(words) < SEED_WORDS or item in hopeless:
                continue
            chance = np.array([share.get(w, 0.0) for w in words.tolist()])
            chance = np.prod(np.lib.stride_tricks.sliding_window_view(chance, SEED_WORDS), axis=1)
            rank = np.argsort(np.argsort(chance, kind="stable"), kind="stable")
            chosen = (chance < RARE) | (rank < LEAST_SEEDS)
            width = min(len(chance), max(1, min_words - SEED_WORDS + 1))
            rarest = np.lib.stride_tricks.sliding_window_view(chance, width).argmin(axis=1)
            chosen[rarest + np.arange(len(rarest))] = True
            for at in np.flatnonzero(chosen).tolist():
                found[int(triples[at])].append((item, at))
        return dict(found)


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_words: int) -> Iterator[_Items]:
    block, size = _Items([], [], [], [], {}), 0
    for item, text in benchmark.select(item_column, text_column).toLocalIterator():
        runs = WordRuns(plain_words(text))
        if len(runs):
            if size and size + len(runs) > block_words:
                yield block
                block, size = _Items([], [], [], [], {}), 0
            characters = sum(bool(_UNSPACED.fullmatch(w.decode("utf-8", "surrogatepass"))) for w in runs.words)
            unit = CHARACTERS_PER_WORD if 2 * characters > len(runs) else 1
            if len(runs) < SEED_WORDS:
                same = block.whole.setdefault(len(runs), {})
                same.setdefault(int(runs.hashes(len(runs))[0]), []).append(len(block.ids))
            block.ids.append(item)
            block.units.append(unit)
            block.words.append(runs.hashes(1))
            block.triples.append(runs.hashes(SEED_WORDS))
            size += len(runs)
    if size:
        yield block


def _word_shares(docs: DataFrame, text_column: str, vocabulary: np.ndarray) -> tuple[dict[int, float], int]:
    """Share of all words of ``docs`` that each word hash in the sorted ``vocabulary`` has, and how many words there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)  # the last is for all words
        for batch in batches:
            for text in batch[0]:
                words = WordRuns(plain_words(text.as_py())).hashes(1)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts[:-1] += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
                counts[-1] += len(words)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["word", "n"])

    counted = docs.select(text_column).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(counted.collect())
    total = counts.pop(len(vocabulary), 0) or 1
    return {int(vocabulary[word]): n / total for word, n in counts.items()}, total


def _matches(text: str | None, items: _Items, seeds: dict[int, list[tuple[int, int]]], sorted_seeds: np.ndarray,
             sorted_whole: dict[int, np.ndarray], min_score: float, min_words: int) -> Iterator[tuple[int, float, float, int, int, str]]:
    """The best alignment of each item that a text holds; for items without a triple, where they first occur."""
    runs = WordRuns(plain_words(text))
    triples = runs.hashes(SEED_WORDS)
    regions = set()
    for place in _known(sorted_seeds, triples).tolist():
        for item, position in seeds[int(triples[place])]:
            regions.add((item, (place - position) // len(items.words[item])))
    best: dict[int, tuple[int, int, int]] = {}
    hashes = runs.hashes(1) if regions else None
    for item, region in sorted(regions):
        words = items.words[item]
        begin = max(0, region * len(words) - len(words) // 2)
        passage = hashes[begin:(region + 2) * len(words) + len(words) // 2]
        score, first, last = align(words, passage)
        if score >= items.least_score(item, min_score, min_words) and score > best.get(item, (0,))[0] \
                and not items.chance(item, score, passage[first:last + 1]):
            best[item] = score, begin + first, begin + last
    for length, known in sorted_whole.items():
        hashes = runs.hashes(length)
        places = _known(known, hashes)
        for value, place in zip(*np.unique(hashes[places], return_index=True)):
            first = int(places[place])
            best |= dict.fromkeys(items.whole[length][int(value)], (length, first, first + length - 1))
    for item, (score, first, last) in best.items():
        yield (item, score / len(items.words[item]), score / (last - first + 1), first, last,
               b" ".join(runs.words[first:last + 1]).decode("utf-8", "surrogatepass"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", min_score: float = MIN_SCORE,
                       min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document with a passage that aligns with a benchmark item.

    ``score`` is the alignment's score as a share of what a verbatim copy of
    the whole item gets, and ``passage_score`` as a share of what a verbatim
    passage of its length gets.  Pairs are left out when ``score`` is below
    ``min_score`` and fewer than ``min_words`` more words match than differ, when more than
    one word of a short item is replaced, when no three words in a row are unchanged, and
    when the match may be chance (``CHANCE_MATCHES``).  Items that can't be told
    from chance at all, such as a single common word, match nothing and are logged.  Null and
    empty texts match nothing.  In scripts without spaces each
    character is a word, and all these numbers of words but the three are doubled.
    Repeated rows and repeated items are each reported.  Other columns are
    ignored.  Returns the document's id, the item's id, ``score``,
    ``passage_score``, ``first_word`` and ``last_word`` (from zero) and ``passage`` (its
    lower-case words).
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType
    found_columns = "score double, passage_score double, first_word long, last_word long, passage string"

    def search(items: _Items) -> DataFrame:
        share, total = _word_shares(docs, text_column, np.unique(np.concatenate(items.words)))
        items.weigh(share, total)
        seeds = items.seeds(share, min_words)
        hopeless = items.unsearchable()
        if hopeless:
            log.warning("%s benchmark items are too short or common to search for, such as %s", len(hopeless),
                        [items.ids[i] for i in sorted(hopeless)[:20]])
        items.whole = {length: {value: same for value, same in known.items() if same[0] not in hopeless}
                       for length, known in items.whole.items()}
        shared = spark.sparkContext.broadcast((
            items, seeds, np.array(sorted(seeds), dtype=np.uint64),
            {length: np.array(sorted(known), dtype=np.uint64) for length, known in items.whole.items()}))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(row, *found) for row, text in enumerate(batch[1])
                        for found in _matches(text.as_py(), *shared.value, min_score, min_words)]
                columns = list(zip(*rows)) or [()] * 7
                types = (pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch[0].take(pa.array(columns[0], type=pa.int64())),
                     *[pa.array(c, type=t) for c, t in zip(columns[1:], types)]],
                    names=["id", "item", "score", "passage_score", "first_word", "last_word", "passage"])

        ids = F.lit(items.ids) if len(items.ids) else F.array()
        return docs.select(id_column, text_column).mapInArrow(match, f"id {id_type}, item int, {found_columns}").select(
            F.col("id").alias(id_column), ids.cast(f"array<{item_type.simpleString()}>")[F.col("item")]
            .alias(item_column), "score", "passage_score", "first_word", "last_word", "passage")

    found = [search(items) for items in _blocks(benchmark, item_column, item_text_column, block_words)]
    nothing = spark.createDataFrame([], f"{id_column} {id_type}, {item_column} {item_type.simpleString()},"
                                    f" {found_columns}")
    return reduce(DataFrame.unionByName, found) if found else nothing
