import random
import re
from collections import Counter, defaultdict

from curato.llm import source_divergence as divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string, n long"
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    held, used, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERMS.findall(text)]
        held[lang].update(set(terms))
        used[lang, source].update(terms)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(used[lang, s]) for s in names}
        whole = shares(sum((used[lang, s] for s in names), Counter()))
        for s in names:
            parts = {"pair": [(sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in names - {s}],
                     "term": [(of[s][t] - whole[t], t) for t in kept if used[lang, s][t] and of[s][t] > whole[t]]}
            for part, found in parts.items():
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= top}
    return out


def compared(spark, rows, least, top):
    docs = spark.createDataFrame([(i, *r, "x", "y", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    return {tuple(r) for r in divergence.source_divergence(docs, least, top).collect()}


def test_report_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SHARES", 40)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 50)
    monkeypatch.setattr(divergence, "FIRST_PREFIX", 2)
    monkeypatch.setattr(divergence, "TEXT_BYTES_AT_ONCE", 500)
    rng = random.Random(8)
    vocabulary = ["a", "The", "them", "themselves", "themselves", "É", "é", "naïve", "x" * 70, "x" * 70 + "y", "中文",
                  "wordy", "wordier", "worthwhile"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice([" ", "-", "\n", "7"]).join(rng.choices(vocabulary, k=rng.randrange(25))),
             rng.choice(["de", "en", None]), rng.choice(["web", "book", "", None, "é"])) for _ in range(150)]
    rows += [(None, "de", "silent"), ("", "xx", "only"), ("rare words", "fr", "one"), ("rare", "fr", "two")] + rows[:10]
    assert compared(spark, rows, 12, 4) == expected(rows, 12, 4)


def test_no_rows(spark):
    assert compared(spark, [], 2, 5) == set()
