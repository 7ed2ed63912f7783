"""Column rules against small pure-Python models, on generated odd strings."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curato.functions import text as T

ALPHABET = "0123456789-+ :$.,|aé\tNUL/T"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14))
date_like = st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
                      st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32),
                      st.text(alphabet=ALPHABET, max_size=6))


def model_to_int(x):
    if x is None:
        return None
    t = x.strip(" ")
    if t == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -2**31 <= v < 2**31 else None
    return None


def model_safe_date(x):
    if x is None:
        return None
    head = x[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        d = dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None
    return d if d.year >= 1753 else None


def model_numeric_piece(p):
    t = p.strip(" ")
    return t != "" and re.fullmatch(r"[+-]?\$?[0-9]*[.,]?[0-9]*", t) is not None


def model_duration_ok(x):
    if x is None:
        return False
    t = x.rstrip(" ")
    return (t != "" and len(t) == 5 and x[2:3] == ":"
            and model_numeric_piece(x[0:2]) and model_numeric_piece(x[3:5]))


def model_pipe_count(x):
    if x is None:
        return None
    return len(x.rstrip(" ")) - len(x.replace("|", "").rstrip(" "))


def _apply(spark, values, *cols):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *[c(F.col("v")) for c in cols]).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(texts, date_like), min_size=1, max_size=40))
def test_text_rules_match_models(spark, values):
    got = _apply(spark, values, T.to_int, T.safe_date, T.duration_ok, lambda c: T.count_token(c, "|"))
    want = [(model_to_int(v), model_safe_date(v), model_duration_ok(v), model_pipe_count(v)) for v in values]
    assert got == want
