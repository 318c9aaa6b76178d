"""Lenient date parsing over a list of accepted layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.constants import DATE_FORMATS


def parse_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Timestamp of the first layout that parses the whole text; null when none does.

    ``try_to_timestamp`` never raises under ANSI mode and rejects impossible
    calendar dates such as 02/30/2019.

    For the default layouts the text is first routed by its separators: a
    '-' can only parse as ISO, a '/' with ':' only with the time, a '/'
    without ':' only as a date. The result equals trying each layout in
    turn, but a failed parse (which costs an exception) happens only for
    text that has the right shape and still is no date.
    """
    c = F.col(c) if isinstance(c, str) else c
    if tuple(formats) == DATE_FORMATS:
        iso, date_only, with_time = DATE_FORMATS
        slash = c.contains("/")
        return (
            F.when(c.contains("-") & ~slash, F.try_to_timestamp(c, F.lit(iso)))
            .when(slash & c.contains(":"), F.try_to_timestamp(c, F.lit(with_time)))
            .when(slash, F.try_to_timestamp(c, F.lit(date_only)))
        )
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])
