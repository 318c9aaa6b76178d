"""Column expressions shared by the operators; all are built-in Spark SQL."""

from cohortlens.functions.text import (
    clean_display,
    contains_any,
    null_tokens_to_null,
    screen_text,
    strip,
)
from cohortlens.functions.hashing import pseudonym
from cohortlens.functions.dates import parse_date
from cohortlens.functions.numbers import percent, pct_text

__all__ = [
    "clean_display",
    "contains_any",
    "null_tokens_to_null",
    "screen_text",
    "strip",
    "pseudonym",
    "parse_date",
    "percent",
    "pct_text",
]
