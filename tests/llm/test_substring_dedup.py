import random

from curato.llm import substring_dedup


def expected(texts, n=20):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").encode().split()]
        cut = [False] * len(words)
        for at in range(len(words) - n + 1):
            window = tuple(words[at:at + n])
            if window in seen:
                cut[at:at + n] = [True] * n
            seen.add(window)
        out[i] = (len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode())
    return out


def removed(docs):
    return {r["doc_id"]: (r["n_words"], sum(s["last"] - s["first"] + 1 for s in r["repeats"]), r["kept"])
            for r in substring_dedup.remove_repeats(docs).collect()}


def test_repeats_equal_brute_force(documents, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(12)]
    passages = [" ".join(rng.choices(vocabulary, k=k)) for k in (19, 20, 21, 45, 90)]
    texts = [None, "", "one", "again " * 60, "again " * 19, "again " * 30]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(4)]
        texts.append("\n".join(parts[:2] + [rng.choice(passages)] + parts[2:] + [rng.choice(passages)]))
    texts += [texts[-1], texts[-1].upper()]
    assert removed(documents(texts)) == expected(texts)


def test_long_text_is_cut_alike_over_blocks(documents):
    rng = random.Random(6)
    words = [f"{rng.getrandbits(40):x}" for _ in range(substring_dedup.BLOCK + 50)]
    edge = words[-60:-35]
    texts = [" ".join(words), " ".join(["new", *edge, "end"]), " ".join(words[100:130] + words)]
    assert removed(documents(texts)) == expected(texts)


def test_null_ids_and_empty_table(documents):
    text = " ".join(map(str, range(25)))
    assert removed(documents([(None, text), (1, text)])) == {None: (25, 0, text), 1: (25, 25, "")}
    assert removed(documents([text]).limit(0)) == {}


def test_rows_without_an_id_or_with_the_same_are_told_apart(documents):
    passage = " ".join(map(str, range(25)))
    longer = " ".join(f"x{i}" for i in range(40)) + " " + passage
    for i in (None, 3):
        rows = substring_dedup.remove_repeats(documents([(i, passage), (i, longer), (i, passage)])).collect()
        assert sorted(r["n_words"] for r in rows) == [25, 25, 65]
        assert sum(r["kept"].split().count("7") for r in rows) == 1 and sum(len(r["kept"].split()) for r in rows) == 65
