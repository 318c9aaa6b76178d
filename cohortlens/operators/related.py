"""Related charges: what else the members of a cohort were charged with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import NO_CHARGE_DESCRIPTION, TOP_CODES
from cohortlens.functions.text import clean_display
from cohortlens.operators.selection import Selection

def display_description(charge_description, statute_description):
    """Cleaned charge description, or the cleaned statute description when the charge text is its placeholder."""
    charge_description = F.col(charge_description) if isinstance(charge_description, str) else charge_description
    statute_description = F.col(statute_description) if isinstance(statute_description, str) else statute_description
    return F.when(
        charge_description.isNotNull() & (charge_description != F.lit(NO_CHARGE_DESCRIPTION)),
        clean_display(charge_description),
    ).otherwise(clean_display(statute_description))


def hover_text(statute="Statute", charge="ChargeOffenseDescription", description="Statute_Description", n="Unique_Defendants"):
    """Chart detail text built from the uncleaned descriptions."""
    return F.format_string(
        "<b>Statute:</b> %s<br><b>Charge:</b> %s<br><b>Description:</b> %s<br><b>Unique Defendants:</b> %d",
        F.col(statute),
        F.coalesce(F.col(charge), F.lit("N/A")),
        F.coalesce(F.col(description), F.lit("N/A")),
        F.col(n),
    )


def defendant_code_pairs(scoped: DataFrame, selection: Selection) -> DataFrame:
    """Distinct (defendant, code) pairs of coded rows, with the pair's first row_id and primary flag.

    The grouped aggregate combines map-side before its shuffle, so a
    defendant with a huge number of rows sends at most one row per code and
    map task; the shuffle key (defendant, code) spreads such a defendant.
    Only fixed-width values travel (hash aggregation, narrow shuffle rows).
    """
    return (
        scoped.filter(F.col("Statute").isNotNull())
        .groupBy("Defendant_ID", "Statute")
        .agg(F.min("row_id").alias("first_row_id"))
        .withColumn("is_primary", selection.primary(F.col("Statute")))
    )


def attach_first_descriptions(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the two descriptions of the row named by ``first_row_id`` (then drop that column).

    Only one row per code is fetched: the join's small side is the per-code
    table, which adaptive execution broadcasts when it is small at run time.
    Should a row_id occur twice, the least description pair is kept, so each
    input row still yields exactly one output row.
    """
    texts = rows.select(
        F.col("row_id").alias("first_row_id"), "ChargeOffenseDescription", "Statute_Description"
    )
    keys = [c for c in counts.columns if c != "first_row_id"]
    joined = counts.join(texts, "first_row_id")
    picked = joined.groupBy(*keys).agg(F.min(F.struct("ChargeOffenseDescription", "Statute_Description")).alias("t"))
    return picked.select(*keys, "t.ChargeOffenseDescription", "t.Statute_Description")


def related_code_totals(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Per secondary code: Statute, Unique_Defendants and first_row_id (its first secondary row).

    Plan: pairs (shuffle on defendant+code, combined map-side) -> cohort flag
    as a window over each defendant's pairs (one row per code, so a hot
    defendant stays small) -> count and first row per code (combined
    map-side).
    """
    pairs = defendant_code_pairs(selection.scope(prepared), selection)
    member = F.max(F.col("is_primary").cast("int")).over(Window.partitionBy("Defendant_ID"))
    secondary = pairs.withColumn("member", member).filter((F.col("member") == 1) & ~F.col("is_primary"))
    return secondary.groupBy("Statute").agg(
        F.count(F.lit(1)).alias("Unique_Defendants"),
        F.min("first_row_id").alias("first_row_id"),
    )


def related_code_counts(prepared: DataFrame, selection: Selection, totals: DataFrame | None = None) -> DataFrame:
    """Per secondary code: distinct cohort defendants and the descriptions of its first secondary row.

    The descriptions are fetched for the winning rows only, after counting.
    Pass ``totals`` (from ``related_code_totals``) to share them with other reports.
    """
    counts = related_code_totals(prepared, selection) if totals is None else totals
    return attach_first_descriptions(counts, selection.scope(prepared)).select(
        "Statute", "Unique_Defendants", "ChargeOffenseDescription", "Statute_Description"
    )


def related_charges(prepared: DataFrame, selection: Selection, totals: DataFrame | None = None) -> DataFrame:
    """The related-charges report: one row per secondary code of the cohort.

    Columns: Statute, Unique_Defendants, ChargeOffenseDescription,
    Statute_Description, Display_Description, Hover_Text. Descriptions are
    cleaned after aggregation, on one row per code.
    """
    counts = related_code_counts(prepared, selection, totals)
    return counts.select(
        "Statute",
        "Unique_Defendants",
        "ChargeOffenseDescription",
        "Statute_Description",
        display_description("ChargeOffenseDescription", "Statute_Description").alias("Display_Description"),
        hover_text().alias("Hover_Text"),
    )


def top_related_codes(related: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` codes with most defendants (ties by code), numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject), so
    only k rows per task reach the final sort.
    """
    top = related.orderBy(F.col("Unique_Defendants").desc(), F.col("Statute").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("Unique_Defendants").desc(), F.col("Statute").asc())).alias("position"),
        "Statute",
        "Unique_Defendants",
        "Display_Description",
        "Hover_Text",
    )


def statute_cooccurrence(prepared: DataFrame) -> DataFrame:
    """Every ordered pair of distinct codes held by a common defendant, with the number of such defendants.

    Columns: primary, secondary, defendants, primary_defendants. Each
    defendant is reduced to the set of their codes, and defendants with equal
    sets are counted together before any pair is made: pairs are expanded once
    per distinct set. A set is bounded by the code vocabulary, however many
    rows a defendant has.
    """
    charged = prepared.filter(F.col("Statute").isNotNull())
    held = charged.groupBy("Defendant_ID").agg(F.sort_array(F.collect_set("Statute")).alias("codes"))
    sets = held.groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("codes", "n", F.explode("codes").alias("primary"))
    pairs = firsts.select("primary", "n", F.explode("codes").alias("secondary"))
    counts = pairs.groupBy("primary", "secondary").agg(F.sum("n").alias("defendants"))
    # A code paired with itself counts everyone who holds it.
    holders = counts.filter("primary = secondary").select("primary", F.col("defendants").alias("primary_defendants"))
    both = counts.filter("primary != secondary").join(holders, "primary")
    return both.select("primary", "secondary", "defendants", "primary_defendants")


def case_related_counts(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Codes charged in the same court case as a primary row: Statute, cases, defendants.

    The cohort is a set of cases rather than people, so a code counts only
    when it was charged together with the selection, not anywhere in a
    defendant's history. Distinct cases and defendants are each counted in
    two grouped steps.
    """
    scoped = selection.scope(prepared).filter(F.col("CaseNumber").isNotNull())
    cases = scoped.filter(selection.primary_filter()).groupBy("CaseNumber").agg(F.lit(1).alias("one")).select("CaseNumber")
    other = (
        scoped.filter(F.col("Statute").isNotNull() & ~selection.primary())
        .join(cases, "CaseNumber", "left_semi")
        .select("Statute", "CaseNumber", "Defendant_ID")
    )
    by_case = other.groupBy("Statute", "CaseNumber").agg(F.lit(1).alias("one")).groupBy("Statute").agg(
        F.count(F.lit(1)).alias("cases")
    )
    by_person = other.groupBy("Statute", "Defendant_ID").agg(F.lit(1).alias("one")).groupBy("Statute").agg(
        F.count(F.lit(1)).alias("defendants")
    )
    return by_case.join(by_person, "Statute").select("Statute", "cases", "defendants")
