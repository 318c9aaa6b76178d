"""Studies over the prepared charge table: shared charges, similar cases, differences between groups, time to disposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import survival
from cohortlens.operators.comparable import comparable_cases
from cohortlens.operators.disparity import family_disparity
from cohortlens.operators.patterns import frequent_code_sequences, frequent_code_sets
from cohortlens.operators.release import PEOPLE, public_charges
from cohortlens.operators.repair import repair_codes
from cohortlens.plans.reports import load_prepared
from cohortlens.plans.tables import table_location, write_table
from cohortlens.session import checkpoint_root
from cohortlens.sources import read_statute_catalog, table_path


def frequent_charge_sets(spark: SparkSession, source_dir: str, share: str = "0.01") -> DataFrame:
    """Combinations of codes, of any size, that at least ``share`` of all defendants hold."""
    checkpoint_root(spark)
    return frequent_code_sets(load_prepared(spark, source_dir), share)


def frequent_charge_sequences(spark: SparkSession, source_dir: str, share: str = "0.005", at_least: int = 3) -> DataFrame:
    """Orders in which at least ``share`` of all defendants, and ``at_least`` so many, collected charges."""
    checkpoint_root(spark)
    return frequent_code_sequences(load_prepared(spark, source_dir), share, at_least)


def comparable_closed_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every pending case with a family charge, the ten closed ones with the most similar charges."""
    return comparable_cases(load_prepared(spark, source_dir))


def family_charge_disparity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family charges per race group beside what agency, age and gender would predict."""
    return family_disparity(load_prepared(spark, source_dir))


def disposition_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code, the share of charges still open after each number of days, pending charges included."""
    return survival.disposition_survival(load_prepared(spark, source_dir))


def public_charge_release(spark: SparkSession, source_dir: str, out: str | None = None, people: int = PEOPLE) -> DataFrame:
    """Write the charges that can be published, in groups of at least ``people`` defendants; returns that table."""
    return write_table(public_charges(load_prepared(spark, source_dir), people), out or table_location(spark, "public_charges"))


def repair_statute_codes(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared table with mistyped codes in their catalog form; returns the codes before and after."""
    catalog = read_statute_catalog(spark, table_path(source_dir, "statute_catalog"))
    stored = write_table(repair_codes(load_prepared(spark, source_dir), catalog), out or table_location(spark, "repaired_charges"))
    return stored.select("row_id", "Statute", "repaired_statute", "was_repaired", "Is_790_07_Any")
