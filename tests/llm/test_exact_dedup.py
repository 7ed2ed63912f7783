import hashlib
import random
from collections import defaultdict

from curato.llm import exact_dedup


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[fold(t)].append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def test_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLOT_SIZE", 10)
    rng = random.Random(4)
    texts = [None, "", " ", "É", "é", "A b", "a B", "a  b", "long " * 50000, "LONG " * 50000]
    texts += [rng.choice(["Same", "same", f"text {rng.randrange(150)}"]) for _ in range(400)]
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents(texts)).collect()} == expected(texts)


def test_equal_fingerprints_of_different_texts_are_told_apart(documents):
    texts = ["ab", "cd", "AB", "efg", "x"]
    docs = documents(texts)
    assert [r["fp"] for r in exact_dedup.repeated_fingerprints(docs, fingerprint=len).collect()] == [2]
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fingerprint=len).collect()} == expected(texts)


def test_repeated_counts_merge_over_partitions(documents):
    docs = documents(["a", "a", "b", None, ""])
    assert exact_dedup.repeated_fingerprints(docs, slot_size=1).count() == 2


def test_no_rows(documents):
    assert exact_dedup.exact_duplicates(documents(["a"]).limit(0)).collect() == []
    assert [tuple(r)[:4] for r in exact_dedup.exact_duplicates(documents([(None, "a"), (1, "A")])).collect()
            if r["doc_id"] == 1] == [(1, 1, 2, True)]
