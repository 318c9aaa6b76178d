"""Numbers read from text, and percentages rounded the way NumPy rounds them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_value(c: Column | str) -> Column:
    """A decimal number written as text; null for anything else.

    A cast alone would also read '23d', '0x1p3' and 'NaN'.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def percent(n: Column | str, d: Column | str) -> Column:
    """n / d * 100 rounded half-to-even to one decimal; null when d is 0 or null.

    ``rint(x * 10) / 10`` matches NumPy's ``round(x, 1)``; Spark's ``round``
    rounds half up and would turn 1/16 into 6.3 instead of 6.2.
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    return F.rint(F.try_divide(n, d) * 100 * 10) / 10


def pct_text(p: Column | str) -> Column:
    """A one-decimal percentage as text, e.g. 66.7 -> '66.7'."""
    p = F.col(p) if isinstance(p, str) else p
    return F.format_string("%.1f", p)
