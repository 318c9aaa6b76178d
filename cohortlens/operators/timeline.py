"""Per-defendant timelines: event order, labels, first codes, modal officer, totals.

Ordering of a defendant's rows: offence date ascending, null dates last,
then ``row_id``. A defendant key can be very hot (the placeholder identity
carries a large share of all rows), so nothing here sorts all of one
defendant's rows in a single task:

* top-n per defendant uses ``row_number() <= n``, which Spark plans with a
  map-side partial ``WindowGroupLimit`` so at most n rows per defendant and
  map task are shuffled;
* the full numbering ranges all rows over the cluster in (defendant, date,
  row_id) order, so a large share of one defendant spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import (
    LABEL_MAX_LENGTH,
    PAGE_SIZE,
    TIMELINE_EVENTS,
    TOPIC_CODE,
    TOPIC_KEYWORDS,
    TOPIC_MARKER,
)
from cohortlens.functions.text import contains_any
from cohortlens.operators.ranking import positions



def event_order() -> list[Column]:
    """Offence date ascending with null dates last, then row_id."""
    return [F.col("OffenseDate").asc_nulls_last(), F.col("row_id").asc()]


def event_label(
    description: Column | str = "ChargeOffenseDescription",
    statute: Column | str = "Statute",
    date: Column | str = "OffenseDate",
    max_length: int = LABEL_MAX_LENGTH,
) -> Column:
    """Timeline label: description cut to ``max_length`` plus '...', marker, offence date.

    The marker tests only the cut text (upper-cased) and the code, so a
    keyword after the cut is not marked. No description rewrites apply.
    """
    description = F.col(description) if isinstance(description, str) else description
    statute = F.col(statute) if isinstance(statute, str) else statute
    date = F.col(date) if isinstance(date, str) else date
    cut = F.when(
        F.length(description) > max_length,
        F.concat(F.substring(description, 1, max_length), F.lit("...")),
    ).otherwise(description)
    marked = F.coalesce(contains_any(F.upper(cut), TOPIC_KEYWORDS), F.lit(False)) | F.coalesce(
        statute.contains(TOPIC_CODE), F.lit(False)
    )
    shown = F.when(marked, F.concat(F.lit(TOPIC_MARKER), cut)).otherwise(cut)
    day = F.coalesce(F.date_format(date, "MM/dd/yyyy"), F.lit("N/A"))
    return F.concat(shown, F.lit(" ("), day, F.lit(")"))


def event_labels(prepared: DataFrame) -> DataFrame:
    """Columns: row_id, label."""
    return prepared.select("row_id", event_label().alias("label"))


def first_events(prepared: DataFrame, n: int = TIMELINE_EVENTS) -> DataFrame:
    """Each defendant's first ``n`` rows in event order, with ``rn`` 1..n."""
    w = Window.partitionBy("Defendant_ID").orderBy(*event_order())
    return prepared.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def event_slots(prepared: DataFrame, n: int = TIMELINE_EVENTS) -> DataFrame:
    """Per defendant: Charges (first n codes joined by ', ', nulls skip) and Charge_1..Charge_n labels."""
    firsts = first_events(prepared.select("Defendant_ID", "row_id", "OffenseDate", "Statute", "ChargeOffenseDescription"), n)
    firsts = firsts.withColumn("label", event_label())
    codes = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "Statute"))), lambda x: x["Statute"]), ", "
    )
    slots = [F.max(F.when(F.col("rn") == i, F.col("label"))).alias(f"Charge_{i}") for i in range(1, n + 1)]
    return firsts.groupBy("Defendant_ID").agg(codes.alias("Charges"), *slots)


def first_codes(prepared: DataFrame, n: int = TIMELINE_EVENTS) -> DataFrame:
    """Per defendant: the first ``n`` codes in event order joined by ', '; a null code takes a slot but adds no text."""
    return event_slots(prepared, n).select("Defendant_ID", "Charges")


def timeline_pivot(prepared: DataFrame, n: int = TIMELINE_EVENTS) -> DataFrame:
    """Per defendant: Charge_1..Charge_n labels of their first n rows; null past the last row."""
    return event_slots(prepared, n).select("Defendant_ID", *[f"Charge_{i}" for i in range(1, n + 1)])


def numbered_events(rows: DataFrame) -> DataFrame:
    """Add ``seq``: 1, 2, ... within each defendant in event order.

    All rows get their position in (defendant, event order); a row's number
    is its position less that of its defendant's first row. The positions
    are checkpointed, so ``rows`` is read once.
    """
    placed = positions(rows, [F.col("Defendant_ID").asc(), *event_order()])
    first = placed.groupBy("Defendant_ID").agg(F.min("position").alias("first"))
    return placed.join(first, "Defendant_ID").withColumn("seq", F.col("position") - F.col("first") + 1).drop("position", "first")


def event_sequence(prepared: DataFrame) -> DataFrame:
    """Number every row within its defendant in event order: row_id, Defendant_ID, seq (1..count)."""
    return numbered_events(prepared.select("row_id", "Defendant_ID", "OffenseDate")).select("row_id", "Defendant_ID", "seq")


def officer_counts(prepared: DataFrame) -> DataFrame:
    """Rows per (defendant, officer), combined map-side."""
    return prepared.groupBy("Defendant_ID", "Lead_Officer").agg(F.count(F.lit(1)).alias("officer_rows"))


def modal_officer(prepared: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per defendant: the officer on most of their rows (ties: least name) and that count.

    The pick is a top-1 per defendant over one row per officer. Pass
    ``counts`` (from ``officer_counts``) to share them with other reports.
    """
    counts = officer_counts(prepared) if counts is None else counts
    w = Window.partitionBy("Defendant_ID").orderBy(F.col("officer_rows").desc(), F.col("Lead_Officer").asc())
    return (
        counts.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") == 1)
        .select("Defendant_ID", F.col("Lead_Officer").alias("Officer"), "officer_rows")
    )


def charge_totals(prepared: DataFrame) -> DataFrame:
    """Per defendant: Total_Charges (all rows), coded_charges, family_charges, cases (distinct CaseNumber)."""
    per_case = prepared.groupBy("Defendant_ID", "CaseNumber").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("Statute").alias("coded"),
        F.count_if(F.col("Is_790_07_Any")).alias("family"),
    )
    return per_case.groupBy("Defendant_ID").agg(
        F.sum("n").alias("Total_Charges"),
        F.sum("coded").alias("coded_charges"),
        F.sum("family").alias("family_charges"),
        F.count("CaseNumber").alias("cases"),
    )


TIMELINE_COLUMNS = (
    "Defendant", "Officer", "Total_Charges", "Charges",
    "Charge_1", "Charge_2", "Charge_3", "Charge_4", "Charge_5",
)


def timelines(prepared: DataFrame, defendants: DataFrame, bounded: bool = False) -> DataFrame:
    """Timeline rows for the given defendants over all of their rows.

    ``defendants`` holds a ``Defendant_ID`` column. Set ``bounded`` only when
    its size has a fixed upper bound (such as a top-50 list): it is then
    broadcast to restrict the rows without a shuffle of the large side.
    """
    keys = defendants.select("Defendant_ID")
    if bounded:
        keys = F.broadcast(keys)
    rows = prepared.join(keys, "Defendant_ID", "left_semi")
    # Totals and the modal officer share one set of (defendant, officer) counts.
    counts = officer_counts(rows)
    totals = counts.groupBy("Defendant_ID").agg(F.sum("officer_rows").cast("bigint").alias("Total_Charges"))
    officers = modal_officer(rows, counts).select("Defendant_ID", "Officer")
    slots = event_slots(rows)
    joined = officers.join(totals, "Defendant_ID").join(slots, "Defendant_ID")
    return joined.select(F.col("Defendant_ID").alias("Defendant"), *TIMELINE_COLUMNS[1:])


def report_page(
    rows: DataFrame,
    sort_column: str = "Total_Charges",
    descending: bool = True,
    page: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """One page of a sorted timeline report, with 1-based ``position`` over the whole order.

    Positions come from a global ranking window, so use it on bounded input
    such as the 50-row report.
    """
    key = F.col(sort_column).desc_nulls_last() if descending else F.col(sort_column).asc_nulls_last()
    ranked = rows.withColumn("position", F.row_number().over(Window.orderBy(key, F.col("Defendant").asc())).cast("bigint"))
    lo, hi = page * size, page * size + size
    return ranked.filter((F.col("position") > lo) & (F.col("position") <= hi)).select(
        "position", "Defendant", "Officer", "Total_Charges", "Charges"
    )


def family_charge_intervals(prepared: DataFrame) -> DataFrame:
    """Days between consecutive dated family charges of each defendant.

    Columns: Defendant_ID, family_charges (dated), intervals, min_days,
    max_days, mean_days; defendants with fewer than two dated family charges
    are left out. Charges are numbered with ``numbered_events``
    and each is joined to its successor on (defendant, number) - unique
    keys, so no defendant gathers in one task.
    """
    family = prepared.filter(F.col("Is_790_07_Any") & F.col("OffenseDate").isNotNull()).select(
        "row_id", "Defendant_ID", "OffenseDate"
    )
    numbered = numbered_events(family)
    nxt = numbered.select("Defendant_ID", (F.col("seq") - 1).alias("seq"), F.col("OffenseDate").alias("next_date"))
    gaps = numbered.join(nxt, ["Defendant_ID", "seq"]).select(
        "Defendant_ID", F.datediff(F.to_date("next_date"), F.to_date("OffenseDate")).alias("days")
    )
    return gaps.groupBy("Defendant_ID").agg(
        (F.count(F.lit(1)) + 1).cast("bigint").alias("family_charges"),
        F.count(F.lit(1)).alias("intervals"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("mean_days"),
    )


def next_charges(prepared: DataFrame) -> DataFrame:
    """Codes charged on the next offence day after a defendant's first family charge.

    A defendant's codes are first reduced to one row per day and code, so
    repeated exports change nothing. Charges on the day of the first family
    charge happened together with it and do not count.
    """
    dated = prepared.filter(F.col("OffenseDate").isNotNull()).select("Defendant_ID", F.to_date("OffenseDate").alias("day"), "Statute", "Is_790_07_Any")
    days = dated.groupBy("Defendant_ID", "day", "Statute").agg(F.max("Is_790_07_Any").alias("family")).checkpoint()
    starts = days.filter("family").groupBy("Defendant_ID").agg(F.min("day").alias("start"))
    later = days.filter(F.col("Statute").isNotNull()).join(starts, "Defendant_ID").filter("day > start")
    nearest = later.groupBy("Defendant_ID").agg(F.min("day").alias("day"))
    members = starts.agg(F.count(F.lit(1)).alias("members"))
    counts = later.join(nearest, ["Defendant_ID", "day"]).groupBy("Statute").agg(F.count(F.lit(1)).alias("defendants"))
    return counts.join(F.broadcast(members)).select("Statute", "defendants", (F.col("defendants") / F.col("members")).alias("share"))


def repeat_years(prepared: DataFrame) -> DataFrame:
    """Family charges per year of the defendants who have them in two or more offence years."""
    family = prepared.filter(F.col("Is_790_07_Any") & F.col("OffenseDate").isNotNull())
    by_year = family.groupBy("Defendant_ID", F.year("OffenseDate").alias("offense_year")).agg(F.count(F.lit(1)).alias("family_charges"))
    years = F.count(F.lit(1)).over(Window.partitionBy("Defendant_ID")).cast("int")
    return by_year.withColumn("years", years).filter("years >= 2")
