"""Hand-worked cases of learner reports and offline time.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from catalog_builder import assignment, build, channel, content
from curato.operators.intervals import merged_intervals
from curato.plans import analytics as A
from curato.plans import integrity, learners


def at(day, hour=0, month=1):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def certificate(number, course, user, issued):
    return (number, course, user, issued, issued)


def trail(spark, courses, certificates, **options):
    """One trail that shares an item with each of the courses."""
    items = [f"i{c}" for c in courses]
    return build(
        spark, channels=[channel("t", "1", "TR Trail")] + [channel(c, c, c) for c in courses],
        assignments=[assignment("t", "1", "TR Trail", i, i) for i in items] * 2
        + [assignment(c, c, c, i, i) for c, i in zip(courses, items)],
        contents=[content(i, i, "elsewhere") for i in items], certificates=certificates, **options)


def test_nested_touching_and_open_offline_times(spark):
    changes = [(1, "x", "false", at(1)), (2, "x", "true", at(5)), (3, "y", "false", at(2)), (4, "y", "true", at(3)),
               (5, "y", "false", at(5)), (6, "y", "true", at(6)), (7, "y", "true", at(6, 5)), (8, "x", "false", at(30)),
               (9, "x", "true", at(2, month=3)), (10, "y", "false", at(9, month=3)), (10, "y", "false", at(9, month=3)),
               (11, "x", "false", at(10, month=3)), (12, "z", "false", at(1)), (13, "z", "true", at(1))]
    ctx = build(spark, channels=[channel(c, c, c) for c in ("a", "b", "c")],
                assignments=[assignment("a", "a", "a", i, i) for i in ("x", "y", "x")] + [assignment("b", "b", "b", "y", "y"),
                                                                                  assignment("c", "c", "c", "z", "z")],
                changes=changes, as_of=dt.date(2026, 3, 10))
    found = {r["channel_id"]: tuple(r)[1:] for r in A.course_offline_time(ctx).collect()}
    assert found == {"a": (3, (5 + 31 + 1) * 24.0, 31 * 24.0, True), "b": (3, 3 * 24.0, 24.0, True), "c": (0, 0.0, 0.0, False)}


def test_merging_in_two_steps_equals_one(spark):
    rng = random.Random(1)
    rows = [(k, s // 10, s, s + rng.randrange(1, 10 - s % 10 + 1)) for k in "ab" for s in (rng.randrange(200) for _ in range(60))]
    df = spark.createDataFrame(rows, "k string, part int, since int, until int")
    covered = {k: {t for key, _, s, u in rows if key == k for t in range(s, u)} for k in "ab"}
    for merged in (merged_intervals(df, ["k"]), merged_intervals(merged_intervals(df, ["k", "part"]), ["k"])):
        found = merged.collect()
        for k in "ab":
            assert {t for r in found if r["k"] == k for t in range(r["since"], r["until"])} == covered[k]
            assert len([r for r in found if r["k"] == k]) == len([t for t in covered[k] if t - 1 not in covered[k]])


def test_completion_curve_with_ties_and_learners_under_way(spark):
    """Times 0 (done), 2 and 2 (done), 2 (under way), 4 (done), 9 (under way)."""
    rows = [("u1", 1, 1), ("u2", 1, 3), ("u3", 2, 4), ("u4", 8, None), ("u5", 3, 7), ("u6", 1, None)]
    certificates = [c for n, (user, first, last) in enumerate(rows) for c in (
        certificate(n, "a", user, at(first)), certificate(n + 10, "b" if last else "a", user, at(last or first, 5)))]
    certificates += [certificate(50, "b", "u6", at(10)), certificate(51, "a", None, at(1))]
    curve = learners.trail_completion_curve(trail(spark, ["a", "b"], certificates, as_of=dt.date(2026, 1, 10))).orderBy("days").collect()
    assert [tuple(r)[1:4] for r in curve] == [(0, 1, 6), (2, 2, 5), (4, 1, 2)]
    left = [5 / 6, 5 / 6 * 3 / 5, 5 / 6 * 3 / 5 / 2]
    assert [r["share_done"] for r in curve] == pytest.approx([1 - x for x in left])


def test_course_order_with_circle_repeats_and_ties(spark):
    orders = {"u1": "abc", "u2": "bca", "u3": "cab", "u4": "abc"}
    certificates = [certificate(i * 10 + day, course, user, at(day + 1)) for i, (user, order) in enumerate(orders.items())
                    for day, course in enumerate(order)]
    certificates += [certificate(90, "a", "u1", at(20)), certificate(91, "c", "u5", at(1)), certificate(92, "d", "u5", at(1))]
    found = {r["course_id"]: tuple(r)[2:] for r in learners.course_order(trail(spark, ["a", "b", "c", "d", "e"], certificates)).collect()}
    # a before b (3:1) and b before c (3:1); a and c are even; d ties with c; nobody took e.
    assert found == {"a": (4, 1, 0, 1), "b": (4, 1, 1, 2), "c": (5, 0, 1, 5), "d": (1, 0, 0, 2), "e": (0, 0, 0, 2)}


def test_shared_learners_are_exact_when_few_and_close_when_many(spark):
    def context(one, two):
        return build(spark, channels=[channel(c, c, c) for c in ("a", "b", "c")],
                     assignments=[assignment(c, c, c, i, i) for c in ("a", "b", "c") for i in ("x", "y")][:5] * 2,
                     certificates=[certificate(i, c, f"u{u}" if u >= 0 else None, at(1))
                                   for c, users in (("a", one), ("b", two)) for i, u in enumerate(users)])

    few = {tuple(r) for r in learners.shared_learners(context([1, 2, 3, 3, -1], [3, 4])).collect()}
    assert few == {("a", "b", 2, 4, 1), ("a", "c", 1, 3, 0), ("b", "c", 1, 2, 0)}
    many = {tuple(r)[:2]: r for r in learners.shared_learners(context(range(5000), range(4000, 7000)), sketch_bits=11).collect()}
    assert many["a", "b"]["learners_either"] == pytest.approx(7000, abs=700)
    assert many["a", "b"]["learners_both"] == pytest.approx(1000, abs=700)


def test_shared_learners_of_an_item_in_many_courses(spark, monkeypatch):
    monkeypatch.setattr(learners, "COURSES_PER_BLOCK", 3)
    held = {f"c{n:02}": {"hot", f"i{n % 4}", f"j{n % 6}"} for n in range(20)} | {"d": {"i1"}, "e": {"alone"}}
    users = {c: {n % 5, n % 7, n % 3} for n, c in enumerate(held)}
    ctx = build(spark, channels=[channel(c, c, c) for c in held],
                assignments=[assignment(c, c, c, i, i) for c, items in held.items() for i in sorted(items)],
                certificates=[certificate(n * 10 + u, c, f"u{u}", at(1)) for n, c in enumerate(held) for u in users[c]])
    found = learners.shared_learners(ctx)
    # Only courses are shuffled, once for each side of a pair, and never the pairs.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert sorted(tuple(r) for r in found.collect()) == [
        (a, b, len(held[a] & held[b]), len(users[a] | users[b]), len(users[a] & users[b]))
        for a in sorted(held) for b in sorted(held) if a < b and held[a] & held[b]]


def test_audit_cube_tells_null_values_from_subtotals(spark):
    ctx = build(spark, channels=[channel("a", "1", "A", created="bad"), channel("b", "2", "B", icon="")],
                assignments=[assignment("a", "1", "A", "x", "x", ctype=None), assignment("b", "2", "B", "x", "x")])
    rows = [tuple(r) for r in A.audit_cube(ctx).collect()]
    assert (False, False, False, None, None, None, 2, 2) in rows
    assert (False, True, False, None, None, None, 1, 1) in rows and (False, True, False, None, "online", None, 1, 1) in rows
    assert (False, False, True, None, None, None, 1, 1) in rows
    for level in {r[:3] for r in rows}:
        assert sum(r[6] for r in rows if r[:3] == level) == 2


def test_class_differences(spark):
    ctx = build(spark, assignments=[
        assignment("m", "'7' ", "M", "x", "x"), assignment("m", "'7' ", "M", "y", "y"), assignment("k", "8", "K", "y", "y", master="7"),
        assignment("k", "8", "K", "z", "z", master="7"), assignment("l", "9", "L", "z", "z", master="99"),
        assignment("n", "10", "N", "z", "z", master=None)])
    found = {tuple(map(str, r)) for r in integrity.class_item_differences(ctx.sources.assignments).collect()}
    assert found == {("k", "7", "['x']", "['z']"), ("l", "99", "None", "None")}
