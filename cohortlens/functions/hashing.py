"""Pseudonym tokens: salted SHA-256, shortened."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.constants import TOKEN_HEX_DIGITS, UNKNOWN


def pseudonym(c: Column | str, salt: str, hex_digits: int = TOKEN_HEX_DIGITS) -> Column:
    """'ID_' + the first ``hex_digits`` hex digits of SHA-256(value + salt); 'Unknown' for null.

    The value is hashed exactly as written, so case, blanks and date layout
    change the token. Short tokens with a fixed salt are pseudonyms, not
    anonymisation: a guess of the value can be checked against the token.
    """
    c = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(c, F.lit(salt)), 256)
    return F.coalesce(F.concat(F.lit("ID_"), F.substring(digest, 1, hex_digits)), F.lit(UNKNOWN))
