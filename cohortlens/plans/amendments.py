"""Jobs over the correction feed: quarantine, merge into the stored charge state, current tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import ALL_AGENCIES, DEFAULT_SELECTION
from cohortlens.operators import amendments as am
from cohortlens.operators import related as rel
from cohortlens.operators.history import version_history
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import Selection
from cohortlens.plans.incremental import loaded_table
from cohortlens.plans.reports import load_prepared
from cohortlens.plans.tables import current_version, read_table, table_location, write_table
from cohortlens.session import join_path
from cohortlens.sources import read_amendments, table_path
from cohortlens.sources.extract import conform_types, map_null_tokens, stored_schema


def raw_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The charge rows exactly as stored, text untouched; what corrections can change is there even if the extract lacks it."""
    path = table_path(source_dir, "charge_records")
    charges = conform_types(spark.read.schema(stored_schema(spark, path)).parquet(path))
    absent = [c for c in am.AMENDED_FIELDS if c not in charges.columns]
    return charges.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else charges


def load_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_amendments(spark, table_path(source_dir, "charge_amendments"))


def amendment_quarantine(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the unusable messages, with their reason, to their own table."""
    classified = am.classify_amendments(load_amendments(spark, source_dir), raw_charges(spark, source_dir))
    return write_table(am.quarantine(classified), out or table_location(spark, "amendment_quarantine"))


def amendment_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folded state of all corrections, also of those whose charge has not been exported yet."""
    return am.fold_amendments(load_amendments(spark, source_dir))


def current_charges_of(charges: DataFrame, state: DataFrame) -> DataFrame:
    return am.apply_state(charges, state)


def store_current_charges(charges: DataFrame, state: DataFrame, path: str) -> DataFrame:
    """Apply the corrections and store the outcome as the current charge table at ``path``.

    The table holds what corrections can change, by row_id; names and birth dates stay in the extract.
    """
    current = current_charges_of(charges, state)
    return write_table(current.select("row_id", *am.AMENDED_FIELDS, "last_amended_at"), path)


def apply_charge_amendments(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the corrections into the stored charge table and return it.

    Two tables lie under ``out``: ``state``, all corrections so far, folded by
    row_id, and ``charges``, the current charges. A correction may come before
    its charge: it stays in the state and takes effect once the charge is
    there. Rerunning with the same messages folds to the same state (max / or
    are idempotent), so it changes nothing. Output: row_id, Statute,
    ChargeOffenseDescription, DispositionDate (raw text), last_amended_at, one
    row per surviving charge row.
    """
    tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    folder = out or table_location(spark, f"charge_amendments/{tag}")
    path = join_path(folder, "state")
    state = amendment_state(spark, source_dir)
    if current_version(spark, path):
        # A feed may hold only new messages: earlier corrections stay in force.
        state = am.merge_states(read_table(spark, path), state)
    stored = write_table(state, path)
    return store_current_charges(raw_charges(spark, source_dir), stored, join_path(folder, "charges"))


def charge_version_history(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store every version of each charge with its period of validity; returns that table.

    Two tables lie under ``out``: ``messages``, all corrections received so
    far, each once, and ``versions``, the history they make. A feed may hold
    only new messages; a rerun with known ones adds nothing.
    """
    tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    folder = out or table_location(spark, f"charge_history/{tag}")
    log = join_path(folder, "messages")
    new, known = load_amendments(spark, source_dir), loaded_table(spark, log)
    if known is not None:
        new = new.join(known.select("amendment_id"), "amendment_id", "left_anti")
    new.write.mode("append").parquet(log)
    versions = version_history(raw_charges(spark, source_dir), loaded_table(spark, log))
    return write_table(versions, join_path(folder, "versions"))


def current_prepared_of(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_charges_of(raw_charges(spark, source_dir), amendment_state(spark, source_dir))
    return prepare_records(map_null_tokens(current.drop("last_amended_at")))


def current_prepared_charges(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Prepare the corrected charges and write them, replacing the previous version."""
    stored = write_table(current_prepared_of(spark, source_dir), out or table_location(spark, "current_prepared_charges"))
    return stored.select("row_id", "Defendant_ID", "Statute", "ChargeOffenseDescription", "DispositionDate", "Is_790_07_Any")


def related_charges_after_amendments(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    """Related-code counts before and after corrections, per code present in either, with the change."""
    s = Selection(selection, agency)
    before = rel.related_code_totals(load_prepared(spark, source_dir), s).select(
        "Statute", F.col("Unique_Defendants").alias("before")
    )
    after = rel.related_code_totals(current_prepared_of(spark, source_dir), s).select(
        "Statute", F.col("Unique_Defendants").alias("after")
    )
    both = before.join(after, "Statute", "full")
    return both.select(
        "Statute",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
        (F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("bigint").alias("delta"),
    )
