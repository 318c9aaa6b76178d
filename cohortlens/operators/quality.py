"""Data-quality profiles of the raw extract and the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import GENDER_LABELS, RACE_LABELS
from cohortlens.functions.dates import parse_date
from cohortlens.functions.numbers import decimal_value
from cohortlens.functions.text import collapse_spaces, strip
from cohortlens.operators.prepare import DATE_COLUMNS, pseudonym_columns
from cohortlens.sources.extract import CHARGE_TEXT_COLUMNS, EXTRACTED_COLUMN, ORDER_COLUMN

DOB_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def _scalars(df: DataFrame, values: dict) -> DataFrame:
    """Combine one-row frames of a single value each into one row, by union and one aggregate."""
    parts = None
    for name, frame in values.items():
        part = frame.select(F.lit(name).alias("k"), F.col(frame.columns[0]).cast("bigint").alias("v"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.agg(*[F.max(F.when(F.col("k") == name, F.col("v"))).alias(name) for name in values])


def table_profile(prepared: DataFrame) -> DataFrame:
    """One row: rows, columns, defendants (distinct Defendant_ID), statutes (distinct non-null Statute)."""
    rows = prepared.agg(F.count(F.lit(1)).alias("v"))
    defendants = prepared.groupBy("Defendant_ID").agg(F.lit(1).alias("one")).agg(F.count(F.lit(1)).alias("v"))
    statutes = (
        prepared.filter(F.col("Statute").isNotNull()).groupBy("Statute").agg(F.lit(1).alias("one")).agg(F.count(F.lit(1)).alias("v"))
    )
    out = _scalars(prepared, {"rows": rows, "defendants": defendants, "statutes": statutes})
    return out.select("rows", F.lit(len(prepared.columns)).alias("columns"), "defendants", "statutes")


def invalid_value(column: str) -> F.Column:
    """True for a present raw value that preparation turns into null or 'Unknown'."""
    c = F.col(column)
    if column in DATE_COLUMNS:
        return c.isNotNull() & parse_date(c).isNull()
    if column == "Age_At_Offense":
        return c.isNotNull() & decimal_value(c).isNull()
    if column == "Race_Tier_1":
        return c.isNotNull() & ~strip(F.upper(c)).isin(list(RACE_LABELS))
    if column == "Gender":
        return c.isNotNull() & ~strip(F.upper(c)).isin(list(GENDER_LABELS))
    if column == "Statute":
        return c.isNotNull() & (strip(c) == "")
    return F.lit(False)


def extract_profile(raw: DataFrame, columns=CHARGE_TEXT_COLUMNS) -> DataFrame:
    """Per text column: rows, missing (null after token mapping), invalid. One pass over the rows."""
    present = [c for c in columns if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in present:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}"), F.count_if(invalid_value(c)).alias(f"i_{c}")]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"m_{c}").alias("missing"),
                F.col(f"i_{c}").alias("invalid"),
            )
            for c in present
        ]
    )
    return totals.select(F.inline(rows))


def duplicate_charges(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in every column but row_id and extracted_at (nulls equal).

    Rows are grouped by a SHA-256 of their columns, each with its length, so
    a task holds and sends 32 bytes for a row's text, however long it is.
    """
    texts = [F.col(c).cast("string") for c in raw.columns if c not in (ORDER_COLUMN, EXTRACTED_COLUMN)]
    exact = F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    groups = raw.groupBy(F.unhex(F.sha2(exact, 256)).alias("content")).agg(
        F.min(ORDER_COLUMN).alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max(EXTRACTED_COLUMN).alias("last_extracted_at"),
    )
    return groups.filter(F.col("copies") > 1).select("first_row_id", "copies", "last_extracted_at")


def identity_variants(raw: DataFrame) -> DataFrame:
    """Defendant keys that differ only by letter case, spacing or birth-date layout.

    Identity: upper-cased name with whitespace collapsed, and the birth date
    as a calendar date. Output holds only tokens, never the raw values.
    """
    dob = F.coalesce(*[F.try_to_date(F.col("DOB"), f) for f in DOB_FORMATS])
    keyed = raw.filter(F.col("Defendant").isNotNull() & F.col("DOB").isNotNull()).select(
        pseudonym_columns()["Defendant_ID"].alias("Defendant_ID"),
        collapse_spaces(F.upper(F.col("Defendant"))).alias("norm_name"),
        dob.alias("norm_dob"),
    ).filter(F.col("norm_dob").isNotNull())
    per_key = keyed.groupBy("norm_name", "norm_dob", "Defendant_ID").agg(F.count(F.lit(1)).alias("rows"))
    identity = Window.partitionBy("norm_name", "norm_dob")
    grouped = per_key.select(
        "Defendant_ID",
        F.min("Defendant_ID").over(identity).alias("group_id"),
        F.count(F.lit(1)).over(identity).alias("keys"),
        "rows",
    )
    return grouped.filter(F.col("keys") > 1)


def catalog_coverage(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes used on charge rows that the catalog does not list (exact, case-sensitive match).

    Rows are reduced to one per (code, defendant) before the anti-join, so
    the join sees one row per code; the catalog side is planned by size.
    """
    per_pair = (
        prepared.filter(F.col("Statute").isNotNull())
        .groupBy("Statute", "Defendant_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id"))
    )
    per_code = per_pair.groupBy("Statute").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("defendants"),
        F.min("first_row_id").alias("first_row_id"),
    )
    return per_code.join(catalog.select("Statute"), "Statute", "left_anti")


def chapter_rollup(prepared: DataFrame) -> DataFrame:
    """Per chapter (text before the first '.'): charges, defendants, statutes, family_charges."""
    coded = prepared.filter(F.col("Statute").isNotNull()).withColumn(
        "chapter", F.substring_index(F.col("Statute"), ".", 1)
    )
    by_code = coded.groupBy("chapter", "Statute").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Is_790_07_Any")).alias("fam")
    )
    codes = by_code.groupBy("chapter").agg(
        F.sum("n").cast("bigint").alias("charges"),
        F.count(F.lit(1)).alias("statutes"),
        F.sum("fam").cast("bigint").alias("family_charges"),
    )
    people = (
        coded.groupBy("chapter", "Defendant_ID").agg(F.lit(1).alias("one"))
        .groupBy("chapter").agg(F.count(F.lit(1)).alias("defendants"))
    )
    return codes.join(people, "chapter").select("chapter", "charges", "defendants", "statutes", "family_charges")


def disposition_times(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per code: charges disposed and pending, and days from filing to disposition.

    Columns: Statute, disposed (rows with both dates), pending (filed rows
    without a disposition date), q25/q50/q75 days (``percentile_approx``:
    values from the data, rank error at most n / ``accuracy``; an exact
    percentile would hold a code's values in one task), mean_days (exact).
    """
    coded = prepared.filter(F.col("Statute").isNotNull() & F.col("FileDate").isNotNull())
    days = F.datediff(F.to_date("DispositionDate"), F.to_date("FileDate"))
    q = F.percentile_approx(days, [0.25, 0.5, 0.75], accuracy)
    agg = coded.groupBy("Statute").agg(
        F.count(days).alias("disposed"),
        F.count_if(F.col("DispositionDate").isNull()).alias("pending"),
        q.alias("q"),
        F.avg(days).alias("mean_days"),
    )
    return agg.select(
        "Statute", "disposed", "pending",
        F.col("q")[0].alias("q25_days"), F.col("q")[1].alias("q50_days"), F.col("q")[2].alias("q75_days"),
        "mean_days",
    )
