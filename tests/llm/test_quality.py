import random

import numpy as np

from curato.llm import quality

# Made-up texts: good ones are sentences; bad ones shout, repeat a word or end words in symbols.
WORDS = [f"{a}{b}{c}" for a in "tmnrs" for b in "aeiou" for c in ("t", "n", "ring", "ly")]


def good(rng):
    return " ".join(" ".join(rng.choices(WORDS, k=8)).capitalize() + "." for _ in range(10))


def bad(rng):
    return rng.choice([lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "),
                       lambda t: (t.split()[0] + " ") * 80])(good(rng))


def test_learns_without_negatives(spark, documents):
    rng = random.Random(12)
    truth = [rng.random() < 0.7 for _ in range(600)]
    docs = documents([good(rng) if t else bad(rng) for t in truth])
    trusted = documents([(1000 + i, good(rng)) for i in range(150)])
    rows = quality.score_quality(docs, trusted, docs, 0.7).collect()
    right = [r["predicted"] == truth[r["doc_id"]] for r in rows]
    assert len(rows) == 600 and np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_odd_texts_and_empty_tables(documents):
    rng = random.Random(13)
    docs = documents([None, "", "a", "word " * 400_000, "\U0001f600"])
    trusted = documents([good(rng) for _ in range(20)])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, trusted, docs, 0.5).collect()}
    assert len(scores) == 5 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores.values())
    none = docs.limit(0)
    assert quality.score_quality(none, trusted, docs, 0.5).collect() == []
    assert {round(r["score"], 6) for r in quality.score_quality(docs, none, docs, 0.8).collect()} == {0.8}


def test_features_are_alike_over_blocks(monkeypatch):
    text = "Some words, and\nmore of them! " * 50
    whole = quality.features(text)
    monkeypatch.setattr(quality, "BLOCK", 64)
    assert np.allclose(quality.features(text), whole)
