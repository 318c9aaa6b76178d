"""String expressions: null tokens, Unicode strip, display cleaning, keyword tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.constants import (
    DESCRIPTION_REWRITES,
    DISPLAY_MAX_LENGTH,
    NO_STATUTE_DESCRIPTION,
    NULL_TOKENS,
    UNKNOWN,
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends, as Python's ``str.strip()`` does.

    ``btrim`` with an explicit character set is a linear scan; plain ``trim``
    would remove spaces only and leave tabs.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Strip, then turn every inner run of Unicode whitespace into one space."""
    return F.regexp_replace(strip(c), f"{WHITESPACE_CLASS}+", " ")


def clean_display(
    c: Column | str,
    rewrites=DESCRIPTION_REWRITES,
    max_length: int = DISPLAY_MAX_LENGTH,
    placeholder: str = NO_STATUTE_DESCRIPTION,
) -> Column:
    """Display form of a description for charts.

    'Unknown' for null or ``placeholder``; otherwise stripped, the literal
    rewrites applied in order (so 'W/' fires before 'W/O' can), and text over
    ``max_length`` characters cut to ``max_length - 3`` plus '...'.
    """
    c = _col(c)
    text = strip(c)
    for old, new in rewrites:
        text = F.replace(text, F.lit(old), F.lit(new))
    cut = F.when(
        F.length(text) > max_length,
        F.concat(F.substring(text, 1, max_length - 3), F.lit("...")),
    ).otherwise(text)
    return F.when(c.isNull() | (c == placeholder), F.lit(UNKNOWN)).otherwise(cut)


def contains_any(c: Column | str, needles: Iterable[str]) -> Column:
    """True when any needle is a substring of ``c`` (null input gives null)."""
    c = _col(c)
    result = None
    for n in needles:
        hit = c.contains(n)
        result = hit if result is None else (result | hit)
    return result if result is not None else F.lit(False)


def screen_text(charge_description: Column | str, statute_description: Column | str) -> Column:
    """Upper-cased charge description and statute description joined by one space.

    A keyword may span the joining space.
    """
    return F.upper(F.concat_ws(" ", _col(charge_description), _col(statute_description)))
