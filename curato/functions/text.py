"""Column expressions for the platform's dirty text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Conventions shared by the reports:

* Sentinel equality ignores trailing spaces and never matches null
  (``rtrim(c) = 'NULL'``).
* "Ignoring case" lower-cases both sides; accents and Unicode form still
  matter, so a decomposed spelling never equals a precomposed one.
* Lengths ignore trailing spaces (``text_length``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curato.config import CATEGORY_PREFIX

Col = Column | str


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Exact, case-sensitive replacements applied, in this order, to descriptions
# shown in the trail report.  Other tags and entities are left as they are.
HTML_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("<p>", ""),
    ("</p>", ""),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("<div>", ""),
    ("</div>", ""),
    ("<br>", ""),
)

# ISNUMERIC-like test of a short piece: optional sign, optional currency sign,
# digits, at most one decimal mark, digits.
NUMERIC_PIECE = r"^[+-]?\$?[0-9]*[.,]?[0-9]*\z"

STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Earliest year the date parser accepts.
MIN_DATE_YEAR = 1753


def strip_char(c: Col, char: str) -> Column:
    """Remove every occurrence of ``char`` (a quote) from the text."""
    return F.replace(_c(c), F.lit(char), F.lit(""))


def strip_single_quotes(c: Col) -> Column:
    return strip_char(c, "'")


def strip_double_quotes(c: Col) -> Column:
    return strip_char(c, '"')


def clean_html(c: Col) -> Column:
    """Apply ``HTML_REPLACEMENTS`` in order; null stays null."""
    out = _c(c)
    for old, new in HTML_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def reformat_categories(c: Col) -> Column:
    """Drop every category prefix, then put a space after each ``;``."""
    return F.replace(F.replace(_c(c), F.lit(CATEGORY_PREFIX), F.lit("")), F.lit(";"), F.lit("; "))


def audience_text(c: Col) -> Column:
    """Audience list for reading: quotes removed, ``;`` shown as ``, ``."""
    return F.replace(strip_single_quotes(c), F.lit(";"), F.lit(", "))


def audience_profiles(audience: Col) -> Column:
    """Split readable audience text into trimmed, non-empty profile ids (order and repeats kept)."""
    pieces = F.transform(F.split(_c(audience), ","), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: x != F.lit(""))


def full_name(first: Col, last: Col) -> Column:
    """``first + ' ' + last`` where a null part counts as empty."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def to_int(c: Col) -> Column:
    """Text id to int: null stays null, blank is 0, a signed 32-bit integer converts, else null."""
    x = _c(c)
    trimmed = F.trim(x)
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(trimmed == "", F.lit(0))
            .when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
            .otherwise(F.lit(None).cast("int")))


def safe_date(c: Col) -> Column:
    """First ten characters as a strict ``yyyy-MM-dd`` calendar date from 1753 on, else null."""
    head = F.substring(_c(c), 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    return (F.when(head.rlike(STRICT_DATE) & (F.year(parsed) >= MIN_DATE_YEAR), parsed)
            .otherwise(F.lit(None).cast("date")))


def utc_date(moment: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def age_days(created_on: Col, as_of) -> Column:
    """Days from ``created_on`` to ``as_of`` (negative for later dates)."""
    return F.datediff(as_of if isinstance(as_of, Column) else F.lit(as_of), _c(created_on))


def text_length(c: Col) -> Column:
    """Length in characters ignoring trailing spaces."""
    return F.length(F.rtrim(_c(c)))


def count_token(c: Col, token: str) -> Column:
    """Occurrences of ``token`` counted by length difference, trailing spaces ignored."""
    removed = F.replace(_c(c), F.lit(token), F.lit(""))
    return F.try_divide(text_length(c) - text_length(removed), F.lit(len(token))).cast("int")


def equals_sentinel(c: Col, value: str) -> Column:
    """``c = value`` ignoring trailing spaces on both sides; null never matches."""
    return F.rtrim(_c(c)) == F.lit(value.rstrip(" "))


def is_missing(c: Col) -> Column:
    """True for null, ``''`` or the text ``'NULL'`` (trailing spaces ignored)."""
    x = _c(c)
    return x.isNull() | F.rtrim(x).isin("", "NULL")


def starts_with_ci(c: Col, prefix: str) -> Column:
    """Case-insensitive prefix test (accents matter)."""
    return F.startswith(F.lower(_c(c)), F.lit(prefix.lower()))


def contains_ci(c: Col, text: str) -> Column:
    """Case-insensitive substring test (accents matter)."""
    return F.contains(F.lower(_c(c)), F.lit(text.lower()))


def flag(predicate: Column) -> Column:
    """Searched CASE as 0/1: unknown takes the else branch, so the flag is never null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def is_numeric_piece(c: Col) -> Column:
    trimmed = F.trim(_c(c))
    return (trimmed != "") & trimmed.rlike(NUMERIC_PIECE)


def duration_ok(c: Col) -> Column:
    """Two-digit ``HH:MM`` shape check of the audit (no range test); null is not ok."""
    t = _c(c)
    return F.coalesce(
        t.isNotNull()
        & (F.rtrim(t) != "")
        & (text_length(t) == 5)
        & (F.substring(t, 3, 1) == ":")
        & is_numeric_piece(F.substring(t, 1, 2))
        & is_numeric_piece(F.substring(t, 4, 2)),
        F.lit(False))


def name_key(c: Col) -> Column:
    """Key for comparing course names: trimmed of spaces, lower-cased."""
    return F.lower(F.trim(_c(c)))
