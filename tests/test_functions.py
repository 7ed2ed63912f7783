import datetime as dt

from pyspark.sql import functions as F

from curato.functions import text as T
from curato.plans import rules as K


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_html_replaces_only_the_fixed_set_in_order(spark):
    got = _one_col(spark, ["<p>a&nbsp;&gt;b</p>", "<br/>&amp;", "<br&gt;", "<p&gt;", None, ""], T.clean_html)
    assert got == ["a >b", "<br/>&amp;", "", "<p>", None, ""]


def test_full_name_treats_null_parts_as_empty(spark):
    df = spark.createDataFrame([("Ana", None), (None, None), ("Bo ", "Li")], "f string, l string")
    assert [r[0] for r in df.select(T.full_name("f", "l")).collect()] == ["Ana ", " ", "Bo  Li"]


def test_to_int(spark):
    got = _one_col(spark, ["12", "", "   ", "NULL", None, " +7 ", "-3", "1.5", "12a", "2147483648"], T.to_int)
    assert got == [12, 0, 0, None, None, 7, -3, None, None, None]


def test_safe_date_is_strict(spark):
    got = _one_col(spark, ["2023-02-03 10:00", "2023-02-30", "2023-2-3", "0001-01-01", "1752-12-31",
                           "1753-01-01", "NULL", "", None, "03/02/2023 10:00", "2023-01-05T10:00:00Z"],
                   T.safe_date)
    assert got == [dt.date(2023, 2, 3), None, None, None, None, dt.date(1753, 1, 1), None, None, None,
                   None, dt.date(2023, 1, 5)]


def test_pipe_count_ignores_trailing_spaces(spark):
    got = _one_col(spark, ["a|b|c|d", "a|b", "a|b|c |", "", None, "|||"], lambda c: T.count_token(c, "|"))
    assert got == [3, 1, 4, 0, None, 3]


def test_bad_description(spark):
    got = _one_col(spark, ["a|b|c|d", "a|b", "a|b|c |", "", None], K.bad_description_col)
    assert got == [0, 1, 1, 1, 0]


def test_bad_duration(spark):
    got = _one_col(spark, ["01:30", "99:99", "+1:30", "1:30", "ab:cd", "", None, " 01:30", "01:30 ", "0130"],
                   K.bad_duration_col)
    assert got == [0, 0, 0, 1, 1, 1, 1, 1, 0, 1]


def test_bad_audience_modes(spark):
    values = ["P1, P2, P3, P4", "P4, P2, P1, P3", "P1, P2, P3", "P1, P2, P3, P4, X", "P1, P1, P2, P3, P4",
              "", "NULL", None]
    literal = _one_col(spark, values, K.bad_audience_col)
    intended = _one_col(spark, values, lambda c: K.bad_audience_intended_col(c, ("P1", "P2", "P3", "P4")))
    assert literal == [1, 1, 1, 1, 1, 1, 1, 0]
    assert intended == [0, 0, 1, 1, 1, 1, 1, 1]


def test_missing_cover(spark):
    got = _one_col(spark, ["", "NULL", None, "a.png", "null", "NULL  ", "  "], K.missing_cover_col)
    assert got == [1, 1, 1, 0, 0, 1, 1]


def test_stale_test_course_boundaries(spark):
    as_of = dt.date(2026, 12, 1)
    df = spark.createDataFrame([
        ("Curso teste", as_of - dt.timedelta(days=15)),
        ("Curso TESTE", as_of - dt.timedelta(days=16)),
        ("Curso teste", None),
        ("Curso", as_of - dt.timedelta(days=100)),
        ("Curso teste", as_of + dt.timedelta(days=30)),
    ], "n string, d date")
    got = [r[0] for r in df.select(K.stale_test_course_col(F.col("n"), F.col("d"), as_of)).collect()]
    assert got == [0, 1, 0, 0, 0]


def test_audience_profiles(spark):
    df = spark.createDataFrame([("'A;B ;;A'",), ("",), (None,), ("NULL",)], "p string")
    got = [r[0] for r in df.select(T.audience_profiles(T.audience_text("p"))).collect()]
    assert got == [["A", "B", "A"], [], None, ["NULL"]]


def test_prefix_and_contains_ignore_case_not_accents(spark):
    df = spark.createDataFrame([("TR a",), ("tr a",), ("TRa",), ("Treinômetro x",),
                                ("treinômetro x",), ("Pós Treinômetro",)], "n string")
    got = [tuple(r) for r in df.select(T.starts_with_ci("n", "TR "),
                                       T.starts_with_ci("n", "Treinômetro")).collect()]
    assert got == [(True, False), (True, False), (False, False), (False, False), (False, True), (False, False)]
