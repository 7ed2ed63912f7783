"""Column expressions used by the reports; see ``curato.functions.text``."""

from curato.functions.text import (
    age_days,
    audience_profiles,
    audience_text,
    clean_html,
    contains_ci,
    count_token,
    duration_ok,
    equals_sentinel,
    flag,
    full_name,
    is_missing,
    name_key,
    reformat_categories,
    safe_date,
    starts_with_ci,
    strip_double_quotes,
    strip_single_quotes,
    text_length,
    to_int,
)

__all__ = [
    "age_days", "audience_profiles", "audience_text", "clean_html", "contains_ci",
    "count_token", "duration_ok", "equals_sentinel", "flag", "full_name",
    "is_missing", "name_key", "reformat_categories", "safe_date", "starts_with_ci",
    "strip_double_quotes", "strip_single_quotes", "text_length", "to_int",
]
