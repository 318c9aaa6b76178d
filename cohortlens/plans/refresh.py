"""Entry jobs that write tables: the prepared table and the dashboard refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import ALL_AGENCIES, DEFAULT_SELECTION
from cohortlens.operators import demographics as demo
from cohortlens.operators import officers as off
from cohortlens.operators import related as rel
from cohortlens.operators import selectors as sel
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import Selection
from cohortlens.plans import reports as R
from cohortlens.plans.tables import table_location, write_table
from cohortlens.session import checkpoint_root
from cohortlens.sources import read_charge_extract


def prepare_charge_records(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Prepare the raw extract and write the prepared charge table; returns the table as stored.

    The raw name and birth date are dropped inside the preparation, so they
    never reach storage. A missing required column fails before any write.
    """
    return write_table(clustered(R.load_prepared(spark, source_dir)), out or table_location(spark, "prepared_charges"))


def clustered(prepared: DataFrame) -> DataFrame:
    """Sort rows inside each output file by code (no shuffle).

    Parquet keeps min/max statistics per row group, so a stored table
    clustered by ``Statute`` lets a selection's ``Statute = x`` filter skip
    the row groups that cannot hold it.
    """
    return prepared.sortWithinPartitions("Statute", "Defendant_ID")


def dashboard_reports(prepared: DataFrame, selection: Selection) -> dict[str, DataFrame]:
    """Every dashboard report for one selection, keyed by report name.

    Three reports need the related codes. Counting them moves every
    defendant's codes, so it is done once and stored, one row per code.
    """
    checkpoint_root(prepared.sparkSession)
    totals = rel.related_code_totals(prepared, selection).checkpoint()
    related = rel.related_charges(prepared, selection, totals).checkpoint()
    return {
        "related_charges_report": related,
        "cohort_demographics": demo.cohort_demographics(prepared, selection),
        "cohort_age_race_counts": demo.cohort_age_race_counts(prepared, selection),
        "officer_activity_report": off.officer_activity(prepared),
        "screened_defendant_timelines": R.screened_timelines_of(prepared),
        "dashboard_insights": R.dashboard_insights_of(prepared, selection, related),
        "cohort_summary": R.cohort_summary_of(prepared, selection, totals),
        "statute_selector_values": sel.statute_selector_values(prepared),
        "agency_selector_values": sel.agency_selector_values(prepared),
    }


def dashboard_default_refresh(
    spark: SparkSession,
    source_dir: str,
    out_root: str | None = None,
    selection: str = DEFAULT_SELECTION,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Rebuild the prepared table and every dashboard report, each written as its own table.

    Reports read the written prepared table, so the raw extract is prepared
    once and each report's lineage starts at stored Parquet. Every write
    replaces the previous run's table. Returns ``(report, rows)`` with the
    row count of each written table.
    """
    def location(name: str) -> str:
        return table_location(spark, name, out_root)

    stored = write_table(clustered(R.load_prepared(spark, source_dir)), location("prepare_charge_records"))
    counts = [("prepare_charge_records", stored.count())]
    for name, report in dashboard_reports(stored, Selection(selection, agency)).items():
        counts.append((name, write_table(report, location(name)).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def reports_from_extract(
    spark: SparkSession,
    extract: str,
    out: str | None = None,
    selection: str = DEFAULT_SELECTION,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """From a CSV extract to the dashboard's main reports, with one stored preparation behind them all.

    ``extract`` is a CSV file, or a folder of them that tasks read side by
    side; it stays as it is. Names and birth dates are replaced before
    anything is written, and after that only the stored table is read. Returns
    the reports as rows of (report, item, value): distinct defendants per
    related code and per demographic label, charges per officer, and charges
    per screened defendant.
    """
    prepared = prepare_records(read_charge_extract(spark, extract, fmt="csv"))
    stored = write_table(clustered(prepared), out or table_location(spark, "prepared_from_extract"))
    chosen = Selection(selection, agency)
    reports = {
        "related_charges_report": (rel.related_code_totals(stored, chosen), F.col("Statute"), "Unique_Defendants"),
        "cohort_demographics": (demo.cohort_demographics(stored, chosen), F.concat_ws("|", "dimension", "label"), "defendants"),
        "officer_activity_report": (off.officer_activity(stored), F.col("Lead_Officer"), "Total_Charges"),
        "screened_timelines_uncapped": (R.screened_timelines_uncapped(spark, stored), F.col("Defendant"), "Total_Charges"),
    }
    rows = [df.select(F.lit(name).alias("report"), item.alias("item"), F.col(value).cast("bigint").alias("value")) for name, (df, item, value) in reports.items()]
    return reduce(DataFrame.union, rows)
