import math
import random
from fractions import Fraction
from functools import cache

import numpy as np
import pytest

from curato.llm import language_id

# Made-up texts: words strung together from syllables typical of each language.
SYLLABLES = {"en": "the ing tion ou er th and ly".split(), "de": "sch ung keit ein ü pf der ver".split(),
             "es": "ción os ar ñ que ado ll el".split()}


def text(rng, language, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    return spark.createDataFrame(rows + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.learn(labelled)


@pytest.fixture(scope="module")
def log_total(model):
    """Log of the sum over every way to cut a word into pieces of any length, by exact recursion."""
    chance = dict(zip(model.hashes.tolist(), model.chances))

    def total(word, language):
        @cache
        def rest(at):
            if at == len(word):
                return Fraction(1)
            found = Fraction(0)
            for end in range(at + 1, min(len(word), at + 60) + 1):
                piece = language_id.WordRuns([word[at:end]]).slice_hashes(np.array([0]), np.array([end - at]))[0]
                if int(piece) in chance:
                    found += Fraction(float(chance[int(piece)][language])) * rest(end)
            return found
        sum_ = rest(0)
        return math.log(sum_.numerator) - math.log(sum_.denominator)
    return lambda word: [total(b" " + word, i) for i in range(len(model.languages))]


def test_word_scores_sum_over_all_segmentations(model, log_total):
    words = [w.encode() for w in ["the", "schung", "ción", "\U0001f600", "x", "ñ#", "", "становништво", "a" * 32]]
    for word, scores in zip(words, model.word_scores(words)):
        assert scores == pytest.approx(log_total(word))


def test_long_words_are_scored_whole(model, log_total):
    # Sentences made up for the test: Thai, Chinese, and words whose pieces overlap all along.
    words = [w.encode() for w in ["เมืองหลวงของประเทศไทยคือกรุงเทพมหานครและมีประชากรมากที่สุด", "水在标准大气压下的沸点是一百摄氏度。" * 2,
                                  "the" * 60, "\U0001f600" * 20, "становништвостановништво"]]
    for word in words:
        parts = model.parts(word)
        assert b"".join(p.removeprefix(language_id.CONTINUES) for p in parts) == word
        assert model.word_scores(parts).sum(axis=0) == pytest.approx(log_total(word))
        assert model.word_scores([word])[0] == pytest.approx(log_total(word))


def test_held_out_texts_and_odd_ones(labelled, documents):
    rng = random.Random(11)
    truth = [lang for lang in SYLLABLES for _ in range(30)]
    odd = [None, "", "123 !?", "\n", "the" * 40_000, "sch ung " * 40_000]
    rows = language_id.learn_and_identify(documents([text(rng, lang) for lang in truth] + odd), labelled).collect()
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert [found[i][0] for i in range(len(truth))] == truth
    assert [found[len(truth) + i] for i in range(4)] == [("und", 0.0)] * 4
    assert [found[len(truth) + i][0] for i in (4, 5)] == ["en", "de"]
    assert all(0 <= score <= 1 and math.isfinite(score) for _, score in found.values())


def test_no_labels_or_texts(labelled, documents):
    rows = language_id.learn_and_identify(documents(["the end"]), labelled.limit(0)).collect()
    assert [tuple(r) for r in rows] == [(0, "und", 0.0)]
    assert language_id.learn_and_identify(documents(["a"]).limit(0), labelled).collect() == []
