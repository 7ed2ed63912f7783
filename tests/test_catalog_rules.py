"""Scope, rule and report edge cases on small hand-built catalogs (all values made up)."""

import datetime as dt

from catalog_builder import assignment, build, channel, content

from curato.plans import datasets as D
from curato.plans import reports as R
from curato.plans import rules as K


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_trail_scope_uses_text_sentinels(spark):
    ctx = build(spark, channels=[
        channel("t1", "1", "TR a"), channel("t2", "2", "TR b"), channel("t3", "3", "TR c"),
        channel("t4", "4", "TR d", creator=""), channel("t5", "5", "TR e", creator=None),
        channel("t6", "6", "TR f", creator="777"), channel("t7", "7", "'TR g'"),
    ], assignments=[
        assignment("t1", "1", "TR a", "c1", "x"),
        assignment("t2", "2", "TR b", "c1", "x", master=None),
        assignment("t3", "3", "TR c", "c1", "x", master="M1"),
        assignment("t4", "4", "TR d", "c1", "x"),
        assignment("t5", "5", "TR e", "c1", "x"),
        assignment("t6", "6", "TR f", "c1", "x"),
        assignment("t7", "'7'", "'TR g'", "c1", "x"),
        assignment("t8", "8", "TR h", "c1", "x"),  # no channels row
    ])
    got = _rows(D.scoped_trails(ctx), "channel_id", "channel_external_id", "channel_name")
    assert got == [("t1", "1", "TR a"), ("t4", "4", "TR d"), ("t7", "7", "TR g")]
    catalog = {r["channel_id"]: r["trail_name"] for r in R.trail_catalog(ctx).collect()}
    assert catalog["t7"] == "'TR g'"


def test_course_scope_orphan_pattern_and_missing_catalog(spark):
    ctx = build(spark, channels=[
        channel("a", "1", "Curso A", creator=""), channel("b", "2", "Curso B", creator=""),
        channel("c", "3", "Curso C", creator=""), channel("d", "4", "Curso D"),
    ], assignments=[
        assignment("a", "1", "Curso A", "c1", "x"), assignment("b", "2", "Curso B", "c1", "x"),
        assignment("c", "3", "Curso C", "c1", "x"), assignment("d", "4", "Curso D", "c1", "x"),
        assignment("zz", "9", "Curso Z", "c1", "x"),
    ], catalog=[("a", "X;OWN__SUP"), ("b", "OWNabSUP"), ("c", "OWN__SUP;X")])
    got = _rows(D.scoped_courses(ctx), "channel_id", "profile_ids")
    assert got == [("a", "X;OWN__SUP"), ("b", "OWNabSUP"), ("d", None)]


def test_trail_catalog_takes_latest_edit(spark):
    ctx = build(spark, channels=[channel("t1", "10", "TR a", created="2024-05-01 00:00:00.000"),
                                 channel("t2", "11", "TR b", created="NULL")],
                assignments=[assignment("t1", "10", "TR a", "c1", "x"),
                             assignment("t2", "11", "TR b", "c1", "x")],
                contents=[content("k1", "n", "t1", version="2001-01-15 08:00:00", publisher="901"),
                          content("k2", "n", "t1", version="2001-03-15 08:00:00", publisher="902"),
                          content("k3", "n", "t1", version="NULL", publisher="903")],
                users=[("902", "902", "Ana", None)])
    rows = R.trail_catalog(ctx).collect()
    assert [r["channel_id"] for r in rows] == ["t1", "t2"]
    t1 = rows[0]
    assert (t1["last_edited_on"], t1["editor_id"], t1["editor_name"]) == (dt.date(2001, 3, 15), 902, "Ana ")
    assert (rows[1]["last_edited_on"], rows[1]["editor_id"], rows[1]["editor_name"]) == (None, None, " ")


def _audit_catalog(spark):
    return build(spark, channels=[
        channel("ch1", "1", "Intro"), channel("ch2", "2", " intro"), channel("ch3", "3", "Curso teste",
                                                                              created="2026-11-10 00:00:00.000"),
        channel("ch4", "4", "Outro"),
    ], assignments=[
        assignment("ch1", "10", "Intro", "lib1", "Item"),
        assignment("ch2", "9", " intro", "lib1", "Item"),
        assignment("ch3", "3", "Curso teste", "lib2", "Item"),
        assignment("ch3", "3", "Curso teste", "lib2", "Item"),
        assignment("ch3", "3", "Curso teste", "s1", "Treinômetro x"),
        assignment("ch1", "10", "Intro", "tpl1", "'Treinômetro modelo'"),
        assignment("ch4", "4", "Outro", "k9", "Pós Treinômetro"),
    ], contents=[
        content("lib1", "Item", "wsL", publisher="u1", published="false", version="2020-01-01 00:00:00"),
        content("lib2", "Item", "wsL", publisher="u2", published="false", version="2021-01-01 00:00:00"),
        content("lib3", "Unused", "wsL"),
    ], users=[("901", "u1", "Ana", "A"), ("902", "u2", "Bia", "B")],
        certificates=[(1, "ch1 ", "x", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))])


def test_audit_checks(spark):
    ctx = _audit_catalog(spark)
    audit = {r["channel_id"]: r.asDict() for r in K.audit_columns(ctx).collect()}
    assert set(audit) == {"ch1", "ch2", "ch3", "ch4"}
    # duplicate names compare external ids as text: '10' < '9'
    assert (audit["ch1"]["duplicate_name"], audit["ch2"]["duplicate_name"]) == (1, 0)
    # each course gets its own publisher
    assert audit["ch1"]["last_publisher_name"] == "Ana A"
    assert audit["ch3"]["last_publisher_name"] == "Bia B"
    # shared item: the course with the higher channel id is not flagged; an item held twice is
    assert (audit["ch1"]["shares_content"], audit["ch2"]["shares_content"],
            audit["ch3"]["shares_content"]) == (1, 0, 1)
    assert (audit["ch1"]["has_survey"], audit["ch1"]["uses_template_survey"]) == (1, 1)
    assert (audit["ch3"]["has_survey"], audit["ch3"]["uses_template_survey"]) == (1, 0)
    assert audit["ch4"]["has_survey"] == 0
    assert audit["ch4"]["no_library_content"] == 1 and audit["ch1"]["no_library_content"] == 0
    assert audit["ch1"]["has_certificate"] == 1 and audit["ch2"]["has_certificate"] == 0
    assert audit["ch3"]["stale_test_course"] == 1
    for row in audit.values():
        for name in K.ALL_CHECKS:
            if name != "last_publisher_name":
                assert row[name] in (0, 1)


def test_course_content_listing_keeps_courses_without_items(spark):
    ctx = _audit_catalog(spark)
    rows = [r for r in R.course_content_listing(ctx).collect() if r["channel_id"] == "ch4"]
    assert len(rows) == 1
    assert (rows[0]["content_id"], rows[0]["placement_channel_id"], rows[0]["has_blank_content_id"]) == \
        (None, None, 0)


def test_content_reuse_ranks_from_highest_channel(spark):
    ctx = _audit_catalog(spark)
    got = _rows(D.content_reuse(ctx), "content_id", "channel_id", "reuse_rank")
    assert got == [("lib1", "ch1", 2), ("lib1", "ch2", 1), ("lib2", "ch3", 1), ("lib2", "ch3", 2)]


def test_trail_assessments_keeps_multiplied_duplicates(spark):
    ctx = build(spark, channels=[channel("t1", "1", "TR a"), channel("c1", "2", "Curso")],
                assignments=[assignment("t1", "1", "TR a", "k1", "Aula"),
                             assignment("c1", "2", "Curso", "k1", "Aula"),
                             assignment("c1", "2", "Curso", "q1", "Avaliação final")],
                catalog=[("c1", "X"), ("c1", "Y")],
                contents=[content("q1", 'Avaliação "final"', "wsA")])
    rows = R.trail_assessments(ctx).collect()
    assert len(rows) == 4
    assert {tuple(r) for r in rows} == {("1", "TR a", "Aula", "Aula", "Curso", "q1", "Avaliação final")}


def test_assessment_in_library_only_workspace_is_not_an_assessment(spark):
    ctx = build(spark, contents=[content("q1", "Avaliação", "wsL"), content("q2", "Avaliação", "wsA")])
    assert [r["content_id"] for r in D.assessment_items(ctx).collect()] == ["q2"]
    assert sorted(r["content_id"] for r in D.library_placements(ctx).collect()) == ["q1", "q2"]


def test_literal_publisher_name_is_one_global_lookup(spark):
    base = dict(
        channels=[channel("c1", "1", "Curso A"), channel("c2", "2", "Curso B"), channel("c3", "3", "Curso C")],
        assignments=[assignment("c1", "1", "Curso A", "l1", "x"), assignment("c2", "2", "Curso B", "l2", "x"),
                     assignment("c3", "3", "Curso C", "l3", "x")],
        users=[("901", "u1", "Ana", "A"), ("902", "u2", "Bia", "B")])
    one = build(spark, contents=[content("l1", "x", "wsL", publisher="u1", published="false"),
                                 content("l2", "x", "wsL", publisher="u1", published="false"),
                                 content("l3", "x", "wsL", publisher="u2", published="true")], **base)
    got = {r["channel_id"]: (r["last_publisher_name"], r["lookup_names"])
           for r in K.last_publisher_name_literal(one).collect()}
    assert got == {"c1": ("Ana A", 1), "c2": ("Ana A", 1), "c3": (None, 0)}
    two = build(spark, contents=[content("l1", "x", "wsL", publisher="u1", published="false"),
                                 content("l2", "x", "wsL", publisher="u2", published="false"),
                                 content("l3", "x", "wsL", publisher="u2", published="true")], **base)
    got = {r["channel_id"]: (r["last_publisher_name"], r["lookup_names"])
           for r in K.last_publisher_name_literal(two).collect()}
    assert got == {"c1": (None, 2), "c2": (None, 2), "c3": (None, 0)}
    correlated = {r["channel_id"]: r["last_publisher_name"] for r in K.check(two, "last_publisher_name").collect()}
    assert correlated == {"c1": "Ana A", "c2": "Bia B", "c3": None}
