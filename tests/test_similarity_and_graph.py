"""Similarity joins and connected components against brute-force versions."""

import itertools
import os
import random

from pyspark.sql import functions as F

from curato.functions.text import name_key
from curato.operators.graph import connected_components
from curato.operators.similarity import BITMAP_LONGS, _sketches, edit_distance_pairs, jaccard_pairs, trigram_set
from curato.plans import analytics as A
from curato.plans import datasets as D
from curato.plans.context import CatalogContext


def levenshtein(a: str, b: str, k: int = 2) -> int:
    """Edit distance in code points when it is at most ``k``, else ``k + 1`` (banded DP)."""
    if abs(len(a) - len(b)) > k:
        return k + 1
    big = k + 1
    prev = {j: j for j in range(0, min(len(b), k) + 1)}
    for i in range(1, len(a) + 1):
        cur = {}
        for j in range(max(0, i - k), min(len(b), i + k) + 1):
            if j == 0:
                cur[j] = i
                continue
            cost = prev.get(j - 1, big) + (a[i - 1] != b[j - 1])
            cur[j] = min(cost, prev.get(j, big) + 1, cur.get(j - 1, big) + 1)
        prev = cur
    return min(prev.get(len(b), big), big)


def trigrams(s: str) -> set[str]:
    return {s[i:i + 3] for i in range(len(s) - 2)}


# Made-up short texts: accents, decomposed forms, edits at the ends, short and empty texts.
TEXTS = ["curso de vendas", "curso de venda", "curso de vendas!", "curso d vendas", "curso de vemdas",
         "cursos de vendas 2", "ação básica", "acao basica", "ação basica", "açao básica",
         "ação básica", "ab", "abc", "abd", "", "a", "xyz xyz", "xyz xyy", "totally other",
         "introdução", "introducao", "intro", "introd", "vendas curso de"]


def test_edit_distance_pairs_equal_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {(r["text1"], r["text2"], r["distance"]) for r in edit_distance_pairs(df, "text", 2).collect()}
    want = set()
    for a, b in itertools.combinations(sorted(set(TEXTS)), 2):
        d = levenshtein(a, b)
        if 1 <= d <= 2:
            want.add((min(a, b), max(a, b), d))
    assert got == want


def test_edit_distance_pairs_on_course_names(spark, data_dir):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "odd"))
    keys = sorted({r[0] for r in D.course_profiles(ctx).select(name_key("channel_name")).collect()
                   if r[0] is not None})
    df = spark.createDataFrame([(k,) for k in keys], "text string")
    got = {(r["text1"], r["text2"]) for r in edit_distance_pairs(df, "text", 2).collect()}
    want = {(a, b) for a, b in itertools.combinations(keys, 2) if 1 <= levenshtein(a, b) <= 2}
    assert got == want


def test_near_duplicate_course_names_pairs_courses(spark, data_dir):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "odd"))
    rows = A.near_duplicate_course_names(ctx).collect()
    profiles = {r["channel_id"]: r["channel_name"] for r in D.course_profiles(ctx).collect()}
    want = set()
    for a, b in itertools.combinations(sorted(profiles), 2):
        na, nb = profiles[a], profiles[b]
        if na is None or nb is None:
            continue
        ka, kb = na.strip(" ").lower(), nb.strip(" ").lower()
        d = levenshtein(ka, kb)
        if ka != kb and d <= 2:
            want.add((a, b, d))
    assert {(r["channel_id1"], r["channel_id2"], r["distance"]) for r in rows} == want
    assert len(rows) == len(want)


def test_trigram_jaccard_is_exact_and_complete_on_small_input(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {(r["text1"], r["text2"]): r["similarity"] for r in jaccard_pairs(df, "text", 0.7).collect()}
    for (a, b), sim in got.items():
        ta, tb = trigrams(a), trigrams(b)
        assert abs(sim - len(ta & tb) / len(ta | tb)) < 1e-9
        assert sim >= 0.7
    strong = {(a, b) for a, b in itertools.combinations(sorted(set(TEXTS)), 2)
              if len(a) >= 3 and len(b) >= 3
              and len(trigrams(a) & trigrams(b)) / len(trigrams(a) | trigrams(b)) >= 0.8}
    assert strong <= set(got)


def test_texts_that_are_half_alike_rarely_meet(spark):
    """Bands hold texts apart that share a topic, and bitmaps never differ in more bits than the texts in trigrams."""
    rng = random.Random(5)  # made-up names: one topic, followed by any words
    texts = ["vendas consultivas " + "".join(rng.choice("abcdefghij") for _ in range(30)) for _ in range(80)]
    texts += [t[:-1] + "x" for t in texts[:10]]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string").select(
        "id", F.transform(trigram_set(F.col("t")), lambda g: F.xxhash64(g)).alias("grams"))
    schema = f"id long, n int, {', '.join(f'b{i} long' for i in range(BITMAP_LONGS))}, bands array<long>"
    found = {r["id"]: r for r in df.mapInArrow(_sketches(65, 8), schema).collect()}
    met = set()
    for a, b in itertools.combinations(range(len(texts)), 2):
        one, two = found[a], found[b]
        bits = sum(((one[f"b{i}"] ^ two[f"b{i}"]) & (2**64 - 1)).bit_count() for i in range(BITMAP_LONGS))
        assert bits <= len(trigrams(texts[a]) ^ trigrams(texts[b]))
        if set(one["bands"]) & set(two["bands"]):
            met.add((a, b))
    alike = {(i, 80 + i) for i in range(10)}
    assert alike <= met and len(met) < 0.05 * len(texts) ** 2 / 2


def test_trigram_set_counts_code_points(spark):
    df = spark.createDataFrame([("ação",), ("ab",), ("",), ("abcab",)], "t string")
    got = [sorted(r[0]) for r in df.select(trigram_set(F.col("t"))).collect()]
    assert got == [["açã", "ção"], [], [], ["abc", "bca", "cab"]]


def test_similar_course_names_recall(spark, data_dir):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "odd"))
    rows = A.similar_course_names_approx(ctx).collect()
    got = {(r["channel_id1"], r["channel_id2"]): r["similarity"] for r in rows}
    assert len(got) == len(rows)
    keys = {r["channel_id"]: r["channel_name"].strip(" ").lower()
            for r in D.course_profiles(ctx).collect() if r["channel_name"] is not None}
    strong = set()
    for a, b in itertools.combinations(sorted(keys), 2):
        ta, tb = trigrams(keys[a]), trigrams(keys[b])
        if ta and tb:
            j = len(ta & tb) / len(ta | tb)
            if j >= 0.8:
                strong.add((a, b))
    for pair, sim in got.items():
        ta, tb = trigrams(keys[pair[0]]), trigrams(keys[pair[1]])
        assert abs(sim - len(ta & tb) / len(ta | tb)) < 1e-9 and sim >= 0.7
    assert len(strong & set(got)) >= 0.95 * len(strong)


def _union_find_components(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_item = {}
    for n, i in memberships:
        if n in parent:
            by_item.setdefault(i, []).append(n)
    for members in by_item.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members in comp.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_connected_components_match_union_find(spark):
    nodes = [f"n{i:02d}" for i in range(20)]
    memberships = [("n01", "a"), ("n02", "a"), ("n02", "b"), ("n05", "b"), ("n07", "c"), ("n08", "c"),
                   ("n09", "d"), ("n19", "e"), ("n18", "e"), ("n18", "f"), ("n03", "f"), ("n10", "a"),
                   ("zz", "a")]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    md = spark.createDataFrame(memberships, "node string, item string")
    got = {r["node"]: (r["component_id"], r["component_size"])
           for r in connected_components(nd, md).collect()}
    assert got == _union_find_components(nodes, memberships)


def test_content_share_components_match_union_find(spark, data_dir):
    ctx = CatalogContext.load(spark, os.path.join(data_dir, "sf0.001"))
    nodes = [r[0] for r in D.course_profiles(ctx).select("channel_id").collect()]
    ws = {r["item_id"] for r in ctx.scope.ids("assessment_workspaces", "library_workspaces").collect()}
    excluded = {r["content_id"] for r in ctx.sources.contents.collect() if r["origin_channel_id"] in ws}
    memberships = [(r["channel_id"], r["content_id"]) for r in ctx.sources.assignments.collect()
                   if r["content_id"] not in ("", None) and r["content_id"] not in excluded]
    got = {r["channel_id"]: (r["component_id"], r["component_size"])
           for r in A.content_share_components(ctx).collect()}
    assert got == _union_find_components(nodes, memberships)
