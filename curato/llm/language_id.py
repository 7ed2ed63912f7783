"""Language identification with unigram models that sum over all segmentations.

The pieces come from a fixed public vocabulary; each language has its own
probabilities for them.  A word can be cut into pieces in many ways, and its
probability is the sum over all of them, computed by the forward algorithm.
Pieces don't cross words, so a text's probability is the product over its words.
The forward algorithm runs on many distinct words at once, a byte at a time.
Long words, such as whole sentences in scripts without spaces, are first cut where no
piece reaches across, which leaves their probability as it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import hashed_sample
from curato.llm.word_hashes import WordRuns

UNKNOWN = "und"
# Texts per language from which piece probabilities are learnt.
SAMPLE_TEXTS = 2000
SMOOTHING = 0.1
# Longer words are cut where that changes nothing, or else scored one by one.
WORD_BYTES = 32
# Marks a part that continues a word; no word has it.
CONTINUES = b"\n"
# After this many bytes, forward values are scaled up so that they don't vanish.
RESCALE_BYTES = 8
# Distinct words whose probabilities a task remembers, and those computed at once.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 20_000
TEXT_BYTES_AT_ONCE = 4_000_000


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _piece_bytes(tokenizer: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Each piece as it occurs in text: a space marks a word's start; byte pieces are that byte."""
    pieces = []
    for i in range(tokenizer.get_piece_size()):
        piece = tokenizer.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if tokenizer.is_byte(i)
                      else b"" if tokenizer.is_control(i) or tokenizer.is_unknown(i)
                      else piece.replace("▁", " ").encode())
    return pieces


@dataclass
class PieceModel:
    """Piece probabilities of each language, ready for the forward algorithm."""

    languages: list[str]
    hashes: np.ndarray  # of the pieces, sorted
    chances: np.ndarray  # by piece and language
    sizes: list[int]  # lengths of pieces in bytes, ascending

    def __post_init__(self):
        self.possible = np.zeros(1 << 20, dtype=bool)
        self.possible[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and of which ones."""
        rows = np.flatnonzero(self.possible[hashes & np.uint64((1 << 20) - 1)])
        found = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
        hit = self.hashes[found] == hashes[rows]
        return rows[hit], found[hit]

    def _occurrences(self, text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length of pieces, where in ``text`` they start and which they are."""
        runs = WordRuns([text])
        for size in self.sizes:
            starts = np.arange(max(0, len(text) - size + 1))
            yield size, *self.find(runs.slice_hashes(starts, starts + size))

    def parts(self, word: bytes) -> list[bytes]:
        """A word cut wherever no piece reaches across; the parts' probabilities multiply to that of the word."""
        text = b" " + word
        edges = np.zeros(len(text) + 1, dtype=np.int64)
        for size, starts, _ in self._occurrences(text):
            if size > 1:
                edges[starts + 1] += 1
                edges[starts + size] -= 1
        cuts = np.flatnonzero(np.cumsum(edges) == 0).tolist()
        return [word[:cuts[1] - 1], *(CONTINUES + text[a:b] for a, b in zip(cuts[1:], cuts[2:]))]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, or part of one, in each language."""
        scores = np.empty((len(words), len(self.languages)))
        short = []
        for i, word in enumerate(words):
            if len(word) <= WORD_BYTES:
                short.append(i)
            else:
                scores[i] = self._long_score(word[1:] if word.startswith(CONTINUES) else b" " + word)
        if short:
            scores[short] = self._short_scores([words[i] for i in short])
        return scores

    def _short_scores(self, words: list[bytes]) -> np.ndarray:
        runs = WordRuns([b"", *words])  # so that every word follows a space
        begins = runs.starts[1:] + np.array([1 if w.startswith(CONTINUES) else -1 for w in words])
        order = np.argsort(begins - runs.ends[1:], kind="stable")
        begins, lengths = begins[order], (runs.ends[1:] - begins)[order]
        forward = np.zeros((self.sizes[-1] + 1, len(words), len(self.languages)))
        forward[0] = 1
        scores = np.empty((len(words), len(self.languages)))
        for done in range(1, lengths[0] + 1):
            active = np.searchsorted(-lengths, -done, side="right")
            total = forward[done % len(forward)]
            total[:active] = 0
            at = begins[:active] + done
            for size in self.sizes:
                if size > done:
                    break
                rows, found = self.find(runs.slice_hashes(at - size, at))
                total[rows] += forward[(done - size) % len(forward), rows] * self.chances[found]
            complete = np.searchsorted(-lengths, -done, side="left")
            scores[order[complete:active]] = np.log(total[complete:active])
        return scores

    def _long_score(self, text: bytes) -> np.ndarray:
        """Log probability of a text of any length, from all pieces in it by where they end."""
        found = [(starts + size, starts, pieces) for size, starts, pieces in self._occurrences(text)]
        ends, starts, pieces = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(ends, kind="stable")
        starts, pieces = starts[order], pieces[order]
        bounds = np.searchsorted(ends[order], np.arange(1, len(text) + 2)).tolist()
        forward, scale = np.ones((len(text) + 1, len(self.languages))), np.zeros(len(self.languages))
        for end, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            total = (forward[starts[a:b]] * self.chances[pieces[a:b]]).sum(axis=0)
            forward[end] = total
            if end % RESCALE_BYTES == 0:
                scale += np.log(total)
                forward[max(0, end - self.sizes[-1]):end + 1] /= total
        return scale + np.log(forward[-1])


def learn(labelled: DataFrame, language_column: str = "lang", text_column: str = "text",
          vocabulary: str | None = None) -> PieceModel:
    """Piece probabilities from the smoothed piece counts of labelled texts."""
    path = vocabulary or default_vocabulary()
    with open(path, "rb") as file:
        model = file.read()
    pieces = _piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, totals = sentencepiece.SentencePieceProcessor(model_proto=model), {}
        for batch in batches:
            for language, text in zip(batch[0].to_pylist(), batch[1]):
                ids = tokenizer.encode(text.as_py(), num_threads=1)
                totals[language] = totals.get(language, 0) + np.bincount(ids, minlength=len(pieces))
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), type=pa.string()), pa.array(used),
                                              pa.array(counts[used])], names=["language", "piece", "n"])

    rows = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()) \
        .select(F.col(language_column).cast("string"), text_column) \
        .mapInArrow(count, "language string, piece long, n long") \
        .groupBy("language", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["language"] for r in rows})
    counts = np.full((len(pieces), len(languages)), SMOOTHING)
    for r in rows:
        counts[r["piece"], languages.index(r["language"])] += r["n"]

    single = {bytes([b]) for b in range(256)}
    spelled = {}  # equal spellings, such as a letter and its byte, share their counts
    for piece, row in zip(pieces, counts):
        if piece in single or piece and b" " not in piece[1:]:
            spelled[piece] = spelled.get(piece, 0) + row
    spellings = list(spelled)
    lengths = np.array([len(s) for s in spellings])
    ends = np.cumsum(lengths)
    hashes = WordRuns([b"".join(spellings)]).slice_hashes(ends - lengths, ends)
    chances = np.array([spelled[s] for s in spellings]).reshape(len(spellings), len(languages))
    order = np.argsort(hashes)
    return PieceModel(languages, hashes[order], (chances / chances.sum(axis=0))[order], np.unique(lengths).tolist())


class _Memory:
    """Scores of words seen before in this task."""

    def __init__(self, model: PieceModel):
        self.model, self.rows, self.scores = model, {}, []

    def _words(self, text: str) -> list[bytes]:
        words = text.encode("utf-8", "surrogatepass").split()
        if max(map(len, words), default=0) <= WORD_BYTES:
            return words
        return [part for w in words for part in (self.model.parts(w) if len(w) > WORD_BYTES else [w])]

    def text_scores(self, texts: list[str]) -> np.ndarray:
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows, self.scores = {}, []
        split = [self._words(text) for text in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.rows))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.scores += [self.model.word_scores(new[at:at + WORDS_AT_ONCE]) for at in range(0, len(new), WORDS_AT_ONCE)]
        self.scores = [np.concatenate(self.scores)] if self.scores else []
        return np.array([self.scores[0][np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
                         .sum(axis=0) for words in split]).reshape(len(texts), len(self.model.languages))


def identify(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text, with its posterior probability under equal priors.

    Null texts, texts without a letter, and all texts when the model has no
    language are ``und`` with score 0.  Ties go to the first language in
    alphabetical order.  Repeated rows stay; other columns are ignored.
    Returns the id, ``lang_pred`` and ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Memory(shared.value)
        languages = shared.value.languages
        for batch in batches:
            predicted, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            rows, texts, size = [], [], 0

            def settle() -> None:
                logs = memory.text_scores(texts)
                best = logs.argmax(axis=1)
                scores[rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                for row, language in zip(rows, best.tolist()):
                    predicted[row] = languages[language]

            for row, text in enumerate(batch[1]):
                text = text.as_py()
                if languages and text and any(map(str.isalpha, text)):
                    rows.append(row)
                    texts.append(text)
                    size += len(text)
                if texts and (size > TEXT_BYTES_AT_ONCE or row == len(batch) - 1):
                    settle()
                    rows, texts, size = [], [], 0
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(predicted, type=pa.string()), pa.array(scores)],
                                             names=["id", "lang_pred", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def learn_and_identify(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang", sample_texts: int = SAMPLE_TEXTS,
                       vocabulary: str | None = None) -> DataFrame:
    """Learn from about ``sample_texts`` labelled texts of each language, then identify every text of ``docs``."""
    known = labelled.where(F.col(language_column).isNotNull())
    sample = hashed_sample(known, sample_texts, id_column, by=F.col(language_column))
    return identify(docs, learn(sample, language_column, text_column, vocabulary), id_column, text_column)
