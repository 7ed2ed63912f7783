"""Settings of any length, the audit date, missing tables, and reports of gaps, on hand-worked catalogs.

All ids, names and dates below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from catalog_builder import assignment, build, channel, content, scope_rows
from curato import jobs
from curato.plans import analytics as A
from curato.plans import datasets as D
from curato.plans import rules as K


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_a_team_of_any_size_is_in_scope(spark):
    scope = scope_rows() + [("team_ids", f"m{i}", "member") for i in range(10_001)]
    ctx = build(spark, scope=scope, channels=[channel("c1", "1", "A", "m10000 "), channel("c2", "2", "B", "x")],
                assignments=[assignment("c1", "1", "A", "i", "n"), assignment("c2", "2", "B", "i", "n")])
    assert set(rows(D.owned_course_ids(ctx))) == set(rows(D.course_profiles(ctx))) == {"c1"}


def test_ages_follow_the_audit_date(spark):
    for day, age, stale in ((16, 15, 0), (17, 16, 1)):
        ctx = build(spark, as_of=dt.date(2026, 1, day), channels=[channel("c", "1", "Curso teste")],
                    assignments=[assignment("c", "1", "Curso teste", "i", "n")])
        assert rows(A.course_age_days(ctx)) == {"c": (age,)}
        assert rows(K.check(ctx, "stale_test_course")) == {"c": (stale,)}


def test_a_job_opens_only_the_tables_it_reads(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="curato-users-")
    os.symlink(os.path.join(data_dir, "sf0.001", "users.parquet"), os.path.join(folder, "users.parquet"))
    assert jobs.user_full_names(spark, folder).count() > 0


def test_certificates_and_learners_count_once(spark):
    day = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    ctx = build(spark, channels=[channel("c1", "1", "A"), channel("c2", "2", "B")],
                assignments=[assignment(c, "1", "A", "i", "n") for c in ("c1", "c2")],
                certificates=[(1, "c1", "u", day, day), (1, "c1", "u", day, day), (2, "c1", "u", day, day), (3, "z", "u", day, day)])
    assert rows(A.course_learner_counts(ctx)) == {"c1": (1, 2), "c2": (0, 0)}
    assert rows(A.course_certificate_trend(ctx)) == {"c1": ("A", dt.date(2026, 3, 1), 2, 1)}


def test_audience_mismatches(spark):
    audiences = {"exact": "P4;P3;P2;P1", "none": "NULL ", "absent": None, "mixed": "P1;x;P1;x;p2;P3"}
    ctx = build(spark, channels=[channel(c, "1", c) for c in audiences],
                assignments=[assignment(c, "1", c, "i", "n") for c in audiences],
                catalog=[(c, a) for c, a in audiences.items()])
    every = ["P1", "P2", "P3", "P4"]
    assert rows(A.audience_mismatch_detail(ctx)) == {
        "exact": ([], [], []), "none": (every, [], []), "absent": (every, [], []),
        "mixed": (["P2", "P4"], ["p2", "x"], ["P1", "x"])}


def test_trails_without_assessed_courses(spark):
    ctx = build(
        spark, contents=[content("q", "Avaliação 1", "wsA")],
        channels=[channel(c, c, c) for c in ("c1", "c2", "t1", "t2", "t3")],
        assignments=[assignment("c1", "1", "Assessed", "q", "Avaliação 1"), assignment("c1", "1", "Assessed", "i1", "one"),
                     assignment("c2", "2", "Open", "i2", "two"), assignment("c2", "2", "Open", "i2", "two"),
                     assignment("t1", "3", "TR reached", "i1", "one"), assignment("t2", "4", "'TR open'", "i2", "two"),
                     assignment("t2", "4", "'TR open'", "i9", "nine"), assignment("t3", "5", "TR alone", "", "x")])
    assert rows(A.trail_without_assessment(ctx)) == {"t2": ("TR open", 2, 1), "t3": ("TR alone", 1, 0)}


def test_stale_unpublished_items(spark):
    on = lambda day: dt.datetime(2026, 1, day, 23, 30, tzinfo=dt.timezone.utc)
    items = ["held", "unused", "recent", "back", "unknown", "tied"]
    ctx = build(
        spark, as_of=dt.date(2026, 1, 31), channels=[channel("c", "1", "Course")],
        contents=[content(i, i, "wsL", published="false") for i in items],
        assignments=[assignment("c", "1", "Course", "held", "held"), assignment("c", "1", "Course", "held", "held"),
                     assignment("else", "2", "Other", "unused", "unused")],
        changes=[(1, "held", "false", on(1)), (2, "held", "true", on(2)), (3, "held", "false", on(10)),
                 (3, "held", "false", on(10)), (4, "held", "false", on(12)), (5, "unused", "false", on(15)),
                 (6, "recent", "false", on(16)), (7, "back", "false", on(1)), (8, "back", "true", on(3)),
                 (9, "tied", "true", on(5)), (10, "tied", "false", on(5))])
    assert rows(A.stale_unpublished_items(ctx)) == {
        "held": ("held", dt.date(2026, 1, 10), 21, "c", "Course"),
        "unused": ("unused", dt.date(2026, 1, 15), 16, None, None),
        "tied": ("tied", dt.date(2026, 1, 5), 26, None, None)}
