"""Text quality from trusted positives and unlabelled text (positive-unlabelled learning).

Only good texts are labelled reliably, and unlabelled web text holds good and
bad ones.  With the share of good texts (the class prior) estimated, the risk of
a classifier can be written without any negatives:

    prior * loss of positives as good
      + max(0, loss of unlabelled texts as bad - prior * loss of positives as bad)

The maximum keeps the estimated risk of the bad class from going below zero,
which a flexible model would otherwise exploit.  The features describe how a text
looks, not what it says: which kinds of characters follow each other, and how
its words repeat.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import hashed_sample

# Texts of each kind that the model is fitted on.
SAMPLE_TEXTS = 10_000
STEPS = 600
LEARNING_RATE = 0.05
SHRINKAGE = 1e-4
THRESHOLD = 0.3
# Bytes looked at together, which bounds the memory taken by a very long text.
BLOCK = 1 << 20

# Kinds of bytes: lower case, upper case, digits, white space, each punctuation mark, and the rest.
_KINDS = np.zeros(256, dtype=np.int64)
for _kind, _members in enumerate([string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r", "\n",
                                  *string.punctuation], 1):
    _KINDS[[ord(c) for c in _members]] = _kind
_N_KINDS = int(_KINDS.max()) + 1
N_FEATURES = _N_KINDS * _N_KINDS + 4


def features(text: str | None) -> np.ndarray:
    """How often each kind of byte follows each other, and how much the words repeat."""
    data = (text or "").encode("utf-8", "surrogatepass")
    pairs = np.zeros(_N_KINDS * _N_KINDS)
    for at in range(0, len(data), BLOCK):
        kinds = _KINDS[np.frombuffer(data[at:at + BLOCK + 1], dtype=np.uint8)]
        pairs += np.bincount(kinds[:-1] * _N_KINDS + kinds[1:], minlength=len(pairs))
    words = data.split()
    n = max(1, len(words))
    return np.concatenate((np.sqrt(pairs / max(1, len(data))), [
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(data) / n / 100, np.log1p(len(words)) / 10]))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is a good text."""
        margin = np.clip((x - self.mean) / self.scale, -5, 5) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of a linear model with logistic loss (Adam, full batches)."""
    mean = unlabelled.mean(axis=0, dtype=float)
    used = np.flatnonzero(positive.any(axis=0) | unlabelled.any(axis=0))  # most pairs of bytes never occur
    scale = np.ones_like(mean)
    scale[used] = unlabelled[:, used].std(axis=0, dtype=float) + 1e-3
    p, u = (np.ones((len(x), len(used) + 1), dtype=np.float32) for x in (positive, unlabelled))
    for standard, x in ((p, positive), (u, unlabelled)):
        standard[:, :-1] = np.clip((x[:, used] - mean[used].astype(np.float32)) / scale[used].astype(np.float32), -5, 5)
    weights = np.append(np.zeros(len(used)), np.log((prior + 1e-3) / (1 - prior + 1e-3)))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        at_p, at_u = (x @ weights.astype(np.float32) for x in (p, u))
        good_p, good_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_bad = good_u @ u / len(u) - prior * (good_p @ p) / len(p)
        # Below zero, step back up until the estimate is a possible risk again.
        gradient = prior * ((good_p - 1) @ p) / len(p) + as_bad if bad_risk >= 0 else -as_bad
        gradient[:-1] += SHRINKAGE * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights = weights - LEARNING_RATE * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    everywhere = np.zeros_like(mean)
    everywhere[used] = weights[:-1]
    return QualityModel(mean, scale, everywhere, float(weights[-1]))


def _matrix(texts: DataFrame, column: str) -> np.ndarray:
    """Features of a bounded sample of texts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [features(t.as_py()).astype(np.float32) for t in batch[0].slice(at, 500)]
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows])], names=["features"])
    rows = texts.select(column).mapInArrow(describe, "features binary").toArrow()["features"]
    table = np.empty((len(rows), N_FEATURES), dtype=np.float32)
    for at, row in enumerate(rows):
        table[at] = np.frombuffer(row.as_buffer(), dtype=np.float32)
    return table


def score_quality(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, prior: float,
                  id_column: str = "doc_id", text_column: str = "text",
                  sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Score every text after learning from ``trusted`` good texts and ``unlabelled`` ones.

    The model is fitted on about ``sample_texts`` rows of each, chosen by a
    hash of their ids.  ``prior`` is the share of good texts among the
    unlabelled.  Null texts are scored like empty ones; without trusted or
    unlabelled rows every score is ``prior``.  Repeated rows stay; other
    columns are ignored.  Returns the id, ``score`` (0 to 1) and ``predicted``
    (1 from ``THRESHOLD`` on).
    """
    positive, mixed = (_matrix(hashed_sample(x, sample_texts, id_column), text_column) for x in (trusted, unlabelled))
    if not len(positive) or not len(mixed):
        positive = mixed = np.zeros((1, N_FEATURES))
        model = QualityModel(positive[0], positive[0] + 1, positive[0], float(np.log((prior + 1e-9) / (1 - prior + 1e-9))))
    else:
        model = fit(positive, mixed, prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(features(t.as_py())[None, :])[0] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores, type=pa.float64())], names=["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"id {id_type}, score double").select(
        F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
