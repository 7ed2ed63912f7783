import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curato.llm import mixing, queries
from curato.llm.storage import hashed_sample

# Made-up texts whose letters differ between domains.
LETTERS = {"a": "abcdee", "b": "bcdffg", "c": "éñcdhh"}


def text(rng, domain, words):
    return " ".join("".join(rng.choices(LETTERS[domain], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(15)
    return spark.createDataFrame([(i, text(rng, d, 50), d) for i, d in enumerate(list(LETTERS) * 20)] + [(99, None, "a")],
                                 "doc_id long, text string, domain string")


def expected_shares(rows, domains):
    totals = np.array([sum(r["rate"] * r["tokens"] * r["membership"][d] for r in rows) for d in domains])
    return totals / totals.sum(), totals.sum()


def test_expected_and_realised_tokens_match_targets(labelled, documents):
    rng = random.Random(16)
    truth = [rng.choices("abc", (70, 25, 5))[0] for _ in range(1500)]
    docs = documents([text(rng, d, rng.randrange(5, 80)) for d in truth])
    targets = {"a": 0.2, "b": 0.5, "c": 0.3}
    rows = mixing.mix_to_targets(docs, labelled, targets).collect()
    shares, total = expected_shares(rows, targets)
    tokens = sum(r["tokens"] for r in rows)
    assert shares == pytest.approx(list(targets.values()), abs=1e-4) and total == pytest.approx(tokens, rel=1e-4)
    assert all(r["rate"] >= 0 and sum(r["membership"].values()) == pytest.approx(1) for r in rows)
    assert np.mean([max(r["membership"], key=r["membership"].get) == truth[r["doc_id"]] for r in rows]) > 0.98
    mixed = {d: sum(r["copies"] * r["tokens"] for r in rows if truth[r["doc_id"]] == d) for d in targets}
    assert [mixed[d] / tokens for d in targets] == pytest.approx(list(targets.values()), abs=0.06)


def test_mixed_texts_hold_rates_at_zero_where_needed(labelled, documents):
    rng = random.Random(17)
    texts = [text(rng, "a", 30) + " " + text(rng, "b", k) for k in (0, 3, 10, 30, 90)] * 30 + [text(rng, "c", 20)] * 30
    texts += [text(rng, "b", 40)] * 10
    rows = mixing.mix_to_targets(documents(texts), labelled, {"a": 0.0, "b": 0.6, "c": 0.4}, total_tokens=5000).collect()
    shares, total = expected_shares(rows, "abc")
    assert min(r["rate"] for r in rows) == 0 and total == pytest.approx(5000, rel=1e-3)
    assert shares == pytest.approx([0.0, 0.6, 0.4], abs=2e-3)


@pytest.mark.parametrize("mixed, met", [(False, True), (True, False)])
def test_totals_equal_plain_least_squares(labelled, documents, caplog, mixed, met):
    """Where ``a`` and ``b`` only occur together, they can't have shares of their own."""
    rng, targets = random.Random(18), {"a": 0.1, "b": 0.5, "c": 0.4}
    texts = [text(rng, "a", 20) + " " + text(rng, "b", 20)] * 20 if mixed else [text(rng, d, 20) for d in "ab" * 10]
    rows = mixing.mix_to_targets(documents(texts + [text(rng, "c", 20)] * 10), labelled, targets).collect()
    share = np.array([[r["membership"][d] for d in targets] for r in rows]) * np.array([[r["tokens"]] for r in rows])
    goal = np.array(list(targets.values())) * share.sum()
    weight, rates = 1 / goal, np.ones(len(rows))
    for _ in range(20000):
        rates = np.maximum(0, rates + 1e-2 * share @ (weight * (goal - share.T @ rates)))
    assert share.T @ [r["rate"] for r in rows] == pytest.approx(share.T @ rates, rel=0.01)
    assert bool(caplog.records) != met


def test_samples_of_rows_without_an_id(spark):
    rows = spark.range(4000).selectExpr("cast(null as long) AS doc_id", "cast(id as string) AS text")
    assert 800 < hashed_sample(rows, 1000, "doc_id").count() < 1200


def test_odd_texts_and_missing_domains(labelled, documents):
    docs = documents([None, "", "7 !", "abc " * 100_000])
    rows = {r["doc_id"]: r for r in mixing.mix_to_targets(docs, labelled, {"a": 1.0, "unseen": 3.0}).collect()}
    assert len(rows) == 4 and rows[0]["tokens"] == rows[1]["tokens"] == 0 and rows[3]["rate"] == pytest.approx(1)
    assert mixing.mix_to_targets(docs.limit(0), labelled, {"a": 1.0}).collect() == []
    assert len(mixing.mix_to_targets(docs, labelled.limit(0), {"a": 0.5, "b": 0.5}).collect()) == 4


def test_a_rare_language_keeps_its_target(spark, monkeypatch):
    monkeypatch.setattr(queries, "SAMPLE_DOCUMENTS", 10)
    docs = spark.createDataFrame([(i, "été çà" if i == 7 else "the why", "fr" if i == 7 else "en") for i in range(4000)],
                                 "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert set(queries.mix_languages(docs, labels).first()["membership"]) == {"en", "fr"}


def test_plan_is_native(labelled, documents):
    plan = mixing.mix_to_targets(documents(["a b"]), labelled, {"a": 0.5, "b": 0.5})._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
