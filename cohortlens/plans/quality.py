"""Data-quality and reference-data jobs over the raw extract and the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import descriptions as desc
from cohortlens.operators import monitoring
from cohortlens.operators import quality as q
from cohortlens.operators.prepare import pseudonymize
from cohortlens.plans.reports import load_prepared, load_raw
from cohortlens.sources import read_statute_catalog, table_path


def read_charge_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw extract: declared text schema, missing-value tokens as null, nothing else changed."""
    return load_raw(spark, source_dir)


def pseudonymized_defendants(spark: SparkSession, source_dir: str) -> DataFrame:
    """row_id with the defendant tokens and key; the raw name and birth date are dropped."""
    return pseudonymize(load_raw(spark, source_dir)).select("row_id", "Defendant_Obscured", "DOB_Obscured", "Defendant_ID")


def charge_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.table_profile(load_prepared(spark, source_dir))


def validate_charge_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.extract_profile(load_raw(spark, source_dir))


def duplicate_charge_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.duplicate_charges(load_raw(spark, source_dir))


def defendant_identity_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.identity_variants(load_raw(spark, source_dir))


def statute_catalog_coverage(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Codes missing from the catalog; the report is written beside the prepared table."""
    from cohortlens.plans.tables import table_location, write_table

    catalog = read_statute_catalog(spark, table_path(source_dir, "statute_catalog"))
    report = q.catalog_coverage(load_prepared(spark, source_dir), catalog)
    return write_table(report, out or table_location(spark, "statute_catalog_coverage"))


def statute_chapter_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.chapter_rollup(load_prepared(spark, source_dir))


def normalize_charge_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return desc.normalized_descriptions(load_prepared(spark, source_dir))


def statute_display_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return desc.statute_descriptions(load_prepared(spark, source_dir))


def statute_chapter_from_text(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Predict each description's statute chapter; the predictions are written beside the prepared table."""
    from cohortlens.operators.learn import chapter_from_text
    from cohortlens.plans.tables import table_location, write_table

    catalog = read_statute_catalog(spark, table_path(source_dir, "statute_catalog"))
    predictions = chapter_from_text(load_prepared(spark, source_dir), catalog)
    return write_table(predictions, out or table_location(spark, "statute_chapter_predictions"))


def marijuana_charge_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned marijuana flag per distinct description, beside the substring rule it replaces."""
    from cohortlens.operators.learn import marijuana_classifier

    catalog = read_statute_catalog(spark, table_path(source_dir, "statute_catalog"))
    return marijuana_classifier(load_prepared(spark, source_dir), catalog)


def defendant_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every charge row with the person it resolves to (a token) and how it was resolved."""
    from cohortlens.operators.identity import resolve_persons
    from cohortlens.session import checkpoint_root

    checkpoint_root(spark)
    return resolve_persons(load_raw(spark, source_dir))


def disposition_time_by_statute(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.disposition_times(load_prepared(spark, source_dir))


def family_charge_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family charges per offence month, with an estimate of those still to be exported."""
    return monitoring.family_nowcast(load_raw(spark, source_dir))


def extract_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export month and column, how far the coding has moved from earlier months."""
    return monitoring.extract_drift(load_raw(spark, source_dir))
