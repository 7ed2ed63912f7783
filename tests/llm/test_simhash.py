import random

import numpy as np
import xxhash

from curato.llm import simhash


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, bits):
    """Smallest id reachable over pairs at most ``bits`` apart, by comparing all pairs."""
    label = dict.fromkeys(values)
    for start in sorted(values):
        if label[start] is None:
            todo = [start]
            while todo:
                i = todo.pop()
                if label[i] is None:
                    label[i] = start
                    todo += [j for j in values if label[j] is None and (values[i] ^ values[j]).bit_count() <= bits]
    return label


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 20000)
    flips = [(1 << rng.integers(0, 23, len(words))) * rng.integers(0, 2, len(words)) for _ in range(2)]
    near, other = simhash.nearby_codewords(words), simhash.nearby_codewords(words ^ flips[0] ^ flips[1])
    assert ((near[:, :, None] == other[:, None, :]).any(axis=(1, 2))).all()
    assert (near < 4096).all() and {len(set(row)) for row in near.tolist()} == {1, 6}


def test_fingerprints_and_groups_equal_brute_force(documents):
    rng = random.Random(2)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = [None, "", "  \t\n", "One", "one", "ONE two", "É é", "a\u00a0b c d e", "x " * 70000]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        texts += [" ".join(words), "\n".join(words).upper()]
        for _ in range(4):
            words[rng.randrange(400)] = "edit"
            texts.append("  ".join(words))
    rows = simhash.near_duplicates(documents(texts)).collect()
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == expected
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(expected, 2)
    assert all(len(r["fingerprint"]) == 16 for r in rows)


def test_links_connect_what_is_close_also_in_crowded_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", 3)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(values)[:4]:
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    values |= {v ^ (1 << 63) for v in list(values)[:20]}
    signed = {int(np.uint64(v).astype(np.int64)): v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed], "fp long")
    for bits in (0, 1, 2):
        links = [(signed[r["fp"]], signed[r["to"]]) for r in simhash.linked_fingerprints(prints, bits).collect()]
        assert all((a ^ b).bit_count() <= bits for a, b in links)
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v
        for a, b in links:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        assert {v: root(v) for v in values} == components({v: v for v in values}, bits)


def test_empty_table(documents, spark):
    assert simhash.near_duplicates(documents(["a"]).limit(0)).collect() == []
