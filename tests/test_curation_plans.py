"""Repair plan, influence of items and merged courses.  All rows are made up for the tests."""

import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_builder import assignment, build, channel, content
from curato.operators.ranking import running_totals
from curato.plans import curation
from curato.session import stored
from curato.sources.reader import read_table
from test_learners_and_offline_time import at, certificate


def catalog(spark, held, published="false", **tables):
    """Courses that hold the given items, all created in a library workspace."""
    items = {i for of_course in held.values() for i in of_course}
    return build(spark, channels=[channel(c, c, c) for c in held],
                 assignments=[assignment(c, c, c, i, i) for c, of_course in held.items() for i in of_course] * 2,
                 contents=[content(i, i, "wsL", published=published) for i in items if i], **tables)


def plain_plan(held):
    left, steps = {c: set(items) for c, items in held.items() if items}, []
    spread = {i: sum(i in items for items in held.values()) for items in held.values() for i in items}
    while left:
        cleared = {i: sum(items == {i} for items in left.values()) for items in left.values() for i in items}
        item = min(cleared, key=lambda i: (-cleared[i], -spread[i], i))
        left = {c: items - {item} for c, items in left.items() if items - {item}}
        steps.append((len(steps) + 1, item, cleared[item], len(left)))
    return steps


@pytest.mark.parametrize("seed", [1, 2])
def test_repair_plan_equals_plain_greedy(spark, seed):
    rng = random.Random(seed)
    held = {f"c{n}": {f"i{rng.randrange(group, group + 4)}" for _ in range(rng.randrange(1, 4))}
            for n in range(30) for group in [rng.choice([0, 10, 20, 30])]}
    assert [tuple(r) for r in curation.repair_plan(catalog(spark, held)).orderBy("step").collect()] == plain_plan(held)


def test_nothing_to_repair(spark):
    assert curation.repair_plan(catalog(spark, {"a": ["x"]}, published="true")).count() == 0


def test_influence_equals_dense_solution(spark):
    rng = random.Random(4)
    held = {f"c{n}": sorted({"hot", *(f"i{rng.randrange(12)}" for _ in range(rng.randrange(5)))}) for n in range(25)}
    held["alone"], held["blank"] = ["only"], [""]
    found = {r["content_id"]: r for r in curation.content_influence(catalog(spark, held)).collect()}
    del held["blank"]
    items = sorted(found)
    holds = np.array([[i in held[c] for i in items] for c in held], dtype=float)
    to_items, to_courses = holds / holds.sum(axis=1, keepdims=True), holds / holds.sum(axis=0)
    weights = np.linalg.solve(np.eye(len(held)) - 0.85 * to_courses @ to_items.T, np.full(len(held), 0.15 / len(held)))
    assert [found[i]["influence"] for i in items] == pytest.approx(list(to_items.T @ weights), rel=1e-3)
    assert [found[i]["courses"] for i in items] == holds.sum(axis=0).tolist()


def test_influence_steps_leave_out_items_of_single_courses(spark, monkeypatch):
    steps = []

    def watched(df, purpose):
        table = stored(df, purpose)
        if purpose == "influence":
            steps.append({r["content_id"] for r in table.collect()})
        return table

    monkeypatch.setattr(curation, "stored", watched)
    found = curation.content_influence(catalog(spark, {"a": ["x", "y", "p"], "b": ["x", "y"], "c": ["y", "q"], "d": ["r", "s"]}))
    assert {r["content_id"] for r in found.collect()} == set("xypqrs")
    assert steps and all(items == {"x", "y"} for items in steps)
    nothing_shared = curation.content_influence(catalog(spark, {"a": ["x", "y"], "b": ["z"]})).collect()
    assert {r["content_id"]: r["influence"] for r in nothing_shared} == pytest.approx({"x": 0.25, "y": 0.25, "z": 0.5})


def test_merged_courses_keep_items_and_certificates(spark, scratch_dir):
    ctx = build(
        spark, channels=[channel(c, n, name) for c, n, name in (("a", "1", "Same"), ("b", "3", " same "), ("c", "2", "SAME"), ("d", "4", "Other"))],
        assignments=[assignment("a", "1", "Same", i, i) for i in "xyzz"] + [assignment("b", "3", " same ", i, i) for i in "xx"]
        + [assignment("c", "2", "SAME", i, i) for i in "yw"] + [assignment("d", "4", "Other", "x", "x")],
        certificates=[certificate(n, c, u, at(1)) for n, c, u in (
            (1, "a", "u1"), (1, "a", "u1"), (2, "a", "u2"), (3, "b", "u1"), (4, "c", None), (5, "d", "u1"))])
    out = os.path.join(scratch_dir, uuid.uuid4().hex)
    assert {tuple(r) for r in curation.merge_courses(ctx, out).collect()} == {("a", "b", 2, 2, 1), ("c", "b", 2, 1, 0)}
    placed = read_table(spark, f"{out}/assignments.parquet", "assignments").collect()
    assert sorted((r["channel_id"], r["channel_external_id"], r["content_id"]) for r in placed) == [
        ("b", "3", "w"), ("b", "3", "x"), ("b", "3", "x"), ("b", "3", "y"), ("b", "3", "z"), ("d", "4", "x")]
    kept = read_table(spark, f"{out}/certificates.parquet", "certificates").collect()
    assert sorted((r["channel_id"], r["certificate_id"]) for r in kept) == [("b", 1), ("b", 1), ("b", 2), ("b", 3), ("b", 4), ("d", 5)]


def test_running_totals_over_ranges(spark):
    values = random.Random(5).sample(range(1000), 300)
    df = running_totals(spark.createDataFrame([(v,) for v in values], "v long").repartition(7), ["v"],
                        {"n": F.lit(1), "total": F.col("v")})
    assert [tuple(r) for r in df.orderBy("v").collect()] == [
        (v, n, sum(sorted(values)[:n])) for n, v in enumerate(sorted(values), 1)]
