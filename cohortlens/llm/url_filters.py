"""URL lists applied as they stood when each page was fetched.

List publishers add and remove entries over time. Judging an old capture by
today's list would drop pages for what their site became later. Here the dated
entries of a list become intervals during which a pattern was listed, and
every capture is joined with the intervals that were open at its fetch time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

# A domain with more than this share of all domain keys is dealt over several tasks; there can be no more than 1 / HOT_SHARE of them.
HOT_SHARE = 0.002

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without a trailing dot; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"\.$", "")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL, 2)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into the intervals during which each pattern was listed.

    ``entries`` holds ``list_name``, ``pattern``, ``action`` (``add`` or
    ``remove``) and ``dated_at``. Returns ``list_name``, ``domain``,
    ``path``, ``listed_from`` and ``listed_until`` (null: still listed).
    Repeated additions do not restart an interval. If a pattern is added and
    removed at the same moment, it counts as removed. Entries with a null or
    another action are left out.
    """
    pattern = F.trim("pattern")
    dated = entries.select(
        "list_name",
        url_host(pattern).alias("domain"),
        F.regexp_replace(url_path(pattern), "/$", "").alias("path"),
        "dated_at",
        (F.lower("action") == "add").alias("adds"),
    ).filter("list_name is not null and domain != '' and dated_at is not null and lower(action) in ('add', 'remove')")
    key = ["list_name", "domain", "path"]
    moments = dated.groupBy(*key, "dated_at").agg(F.min("adds").alias("adds"))
    history = Window.partitionBy(*key).orderBy("dated_at")
    changes = moments.withColumn("before", F.lag("adds", 1, False).over(history)).filter("adds != before")
    return changes.withColumn("listed_until", F.lead("dated_at").over(history)).filter("adds").select(*key, F.col("dated_at").alias("listed_from"), "listed_until")


def _first_folder(path: Column) -> Column:
    """The part of a path that any listed path covering it begins with."""
    return F.regexp_extract(path, "^/?[^/]*", 0)


def _spread(keyed: DataFrame, intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both sides of the join a ``part``, so that no task meets all captures below a common domain.

    Suffixes such as ``com`` stand in a large share of all captures. Those that
    no entry names are left out before any row moves; the rest are dealt over
    parts by capture, and their intervals are repeated in each part.
    """
    counts = keyed.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.filter(F.col("n") > F.lit(HOT_SHARE * total))
    named = intervals.select("domain").distinct().withColumn("named", F.lit(True))
    parts = F.when(F.col("named"), F.ceil(F.col("n") / F.lit(HOT_SHARE * total or 1.0)).cast("int")).otherwise(0)
    common = F.broadcast(common.join(named, "domain", "left").select("domain", parts.alias("parts")).checkpoint())
    part = F.pmod(F.xxhash64("page_id", "url", "fetched_at"), F.coalesce("parts", F.lit(1))).cast("int")
    keyed = keyed.join(common, "domain", "left").filter("parts is null or parts > 0").withColumn("part", part).drop("parts")
    repeated = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    return keyed, intervals.join(common, "domain", "left").withColumn("part", repeated).drop("parts")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate every capture against the entries that were active when it was fetched.

    ``captures`` holds ``page_id``, ``url`` and ``fetched_at``; for
    ``entries`` see ``listed_intervals``. A pattern is a domain, which covers
    its subdomains, optionally with a path, which covers what lies below it.
    An interval includes its start and excludes its end. Returns a row per
    distinct capture: its three columns, ``lists`` (names of the lists that
    had it, sorted) and ``listed``. A capture without a URL or a fetch time is
    on no list.
    """
    checkpoint_root(captures.sparkSession)
    pages = captures.select("page_id", "url", "fetched_at").distinct()
    labels = F.split(url_host(F.col("url")), r"\.")
    # a.b.c is covered by entries for a.b.c, b.c and c.
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keyed = pages.filter("url is not null and fetched_at is not null").withColumn("domain", F.explode(suffixes)).withColumn("below", url_path(F.col("url")))
    keyed, intervals = _spread(keyed, listed_intervals(entries).checkpoint())
    # An entry covers a whole domain or what lies in one folder, so a site with many listed paths is met by folder.
    keyed = keyed.withColumn("folder", F.explode(F.array_distinct(F.array(F.lit(""), _first_folder(F.col("below"))))))
    intervals = intervals.withColumn("folder", _first_folder(F.col("path")))
    active = (F.col("fetched_at") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("fetched_at") < F.col("listed_until")))
    covers = (F.col("path") == "") | (F.col("below") == F.col("path")) | F.col("below").startswith(F.concat("path", F.lit("/")))
    same_key = [keyed[name] == intervals[name] for name in ("domain", "part", "folder")]
    hits = keyed.join(intervals, reduce(Column.__and__, [*same_key, active, covers]))
    lists = hits.groupBy("page_id", "url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    lists = lists.toDF("page", "its_url", "at", "lists")
    same = F.col("page_id").eqNullSafe(F.col("page")) & (F.col("url") == F.col("its_url")) & (F.col("fetched_at") == F.col("at"))
    out = pages.join(lists, same, "left").select("page_id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
    return out.withColumn("listed", F.size("lists") > 0)
