"""Streaming jobs over charge rows and correction messages arriving as Parquet files.

Sources are folders where extract files land (``charge_records*.parquet``,
``charge_amendments*.parquet``), as single files or as tables stored in a
folder of that name; each file is read once, and some must be there at the start. Jobs run with an
``availableNow`` trigger by default (process what has arrived, then stop),
which is how a scheduled run of a long-lived stream resumes; pass
``trigger={"processingTime": "1 minute"}`` for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION
from cohortlens.operators import amendments as am
from cohortlens.operators.officers import FAMILY_COUNT
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import Selection
from cohortlens.plans.amendments import raw_charges, store_current_charges
from cohortlens.sources.extract import conform_types, map_null_tokens, stored_schema
from cohortlens.sources.tables import AMENDMENT_SCHEMA
from cohortlens.session import join_path
from cohortlens.streaming import storage

CHARGE_FILES = "charge_records*.parquet"
AMENDMENT_FILES = "charge_amendments*.parquet"


def charge_stream(spark: SparkSession, source_dir: str, pattern: str = CHARGE_FILES, files_per_batch: int | None = None) -> DataFrame:
    """Prepared charge rows as a stream (preparation is a stateless projection)."""
    path = join_path(source_dir, pattern)
    reader = spark.readStream.schema(stored_schema(spark, path))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return prepare_records(map_null_tokens(conform_types(reader.parquet(path))))


def _run(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


# ---- ingest -----------------------------------------------------------------------------------


def ingest_charges(spark, source_dir, table, checkpoint, trigger=None, files_per_batch=None):
    """Append prepared rows to the Parquet table at ``table``; the file sink commits exactly once per batch."""
    stream = charge_stream(spark, source_dir, files_per_batch=files_per_batch)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    return _run(writer.outputMode("append"), trigger)


def stream_charge_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the charge files under ``source_dir`` into the prepared table; returns the table."""
    folder = storage.job_folder(spark, "charge_ingest", source_dir)
    table = join_path(folder, "table")
    ingest_charges(spark, source_dir, table, join_path(folder, "checkpoint"))
    return spark.read.parquet(table).select("row_id", "Defendant_ID", "Statute", "Age_Group", "OffenseDate", "Is_790_07_Any")


# ---- running aggregates -----------------------------------------------------------------------


def _complete_to_versions(stream_agg: DataFrame, result_root: str, checkpoint: str, finish, trigger=None):
    """Run a complete-mode aggregate; each batch writes ``finish(batch_df)`` as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(finish(batch), result_root, batch_id)

    writer = stream_agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def officer_activity_stream(spark, source_dir, folder, trigger=None, files_per_batch=None):
    """Per-officer totals kept in the stream's state; officers without a family row are filtered on output."""
    counts = charge_stream(spark, source_dir, files_per_batch=files_per_batch).groupBy("Lead_Officer").agg(
        F.count("Statute").alias("Total_Charges"), F.count_if(F.col("Is_790_07_Any")).alias(FAMILY_COUNT)
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col(FAMILY_COUNT) > 0).select(
            "Lead_Officer", "Total_Charges", FAMILY_COUNT,
            (F.col("Total_Charges") - F.col(FAMILY_COUNT)).alias("Other_Charges"),
        )

    return _complete_to_versions(counts, join_path(folder, "result"), join_path(folder, "checkpoint"), finish, trigger)


def stream_officer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = storage.job_folder(spark, "officer_activity", source_dir)
    officer_activity_stream(spark, source_dir, folder)
    return storage.read_latest(
        spark, join_path(folder, "result"),
        f"Lead_Officer string, Total_Charges bigint, `{FAMILY_COUNT}` bigint, Other_Charges bigint",
    )


def daily_family_stream(spark, source_dir, folder, trigger=None, files_per_batch=None):
    """Family rows per offence day: row count and distinct defendants.

    No watermark: rows whose offence lies years before their export still
    count. Two queries over the same files: a per-day row count kept in the
    aggregation state, and a ``dropDuplicates`` on (day, defendant) - state
    spread by key over the cluster - whose new pairs of each micro-batch are
    counted per day and added to the stored per-day table. No day's
    defendants are ever gathered in one place. Returns both queries.
    """
    rows = charge_stream(spark, source_dir, files_per_batch=files_per_batch).filter(
        F.col("Is_790_07_Any") & F.col("OffenseDate").isNotNull()
    ).select(F.to_date("OffenseDate").alias("offense_day"), "Defendant_ID")
    charges = rows.groupBy("offense_day").agg(F.count(F.lit(1)).alias("charges"))
    count_query = _complete_to_versions(
        charges, join_path(folder, "charges"), join_path(folder, "checkpoint_charges"), lambda b: b, trigger
    )

    people_root = join_path(folder, "defendants")

    def add_new_pairs(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prev = storage.latest_before(session, people_root, batch_id)
        base = (
            session.read.parquet(storage.version_path(session, people_root, prev))
            if prev is not None
            else session.createDataFrame([], "offense_day date, defendants bigint")
        )
        added = batch.groupBy("offense_day").agg(F.count(F.lit(1)).alias("defendants"))
        merged = base.unionByName(added).groupBy("offense_day").agg(F.sum("defendants").cast("bigint").alias("defendants"))
        storage.write_version(merged, people_root, batch_id)

    pairs = rows.dropDuplicates(["offense_day", "Defendant_ID"])
    writer = pairs.writeStream.outputMode("append").foreachBatch(add_new_pairs).option(
        "checkpointLocation", join_path(folder, "checkpoint_defendants")
    )
    return count_query, _run(writer, trigger)


def read_daily_family_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest per-day charges and distinct defendants."""
    charges = storage.read_latest(spark, join_path(folder, "charges"), "offense_day date, charges bigint")
    people = storage.read_latest(spark, join_path(folder, "defendants"), "offense_day date, defendants bigint")
    return charges.join(people, "offense_day").select("offense_day", "charges", "defendants")


def stream_daily_family_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = storage.job_folder(spark, "daily_family_counts", source_dir)
    daily_family_stream(spark, source_dir, folder)
    return read_daily_family_counts(spark, folder)


# ---- related codes: per-defendant state ------------------------------------------------------


def related_counts_stream(spark, source_dir, folder, selection: Selection | None = None, trigger=None, files_per_batch=None):
    """Keep distinct-member counts per secondary code current as rows arrive.

    The stream's state holds one small entry per defendant: whether they are
    in the cohort, and the distinct secondary codes they hold. So a defendant
    counts for a code in whichever order the rows arrive. Every batch counts
    the codes of all members anew from that state.
    """
    selection = selection or Selection(DEFAULT_SELECTION)
    rows = selection.scope(charge_stream(spark, source_dir, files_per_batch=files_per_batch)).filter(
        F.col("Statute").isNotNull()
    ).select("Defendant_ID", "Statute", selection.primary().alias("is_primary"))
    people = rows.groupBy("Defendant_ID").agg(
        F.max("is_primary").alias("member"), F.collect_set(F.when(~F.col("is_primary"), F.col("Statute"))).alias("codes")
    )

    def finish(batch: DataFrame) -> DataFrame:
        codes = batch.filter("member").select(F.explode("codes").alias("Statute"))
        return codes.groupBy("Statute").agg(F.count(F.lit(1)).alias("Unique_Defendants"))

    return _complete_to_versions(people, join_path(folder, "result"), join_path(folder, "checkpoint"), finish, trigger)


def stream_related_charge_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = storage.job_folder(spark, "related_charge_counts", source_dir)
    related_counts_stream(spark, source_dir, folder)
    return storage.read_latest(spark, join_path(folder, "result"), "Statute string, Unique_Defendants bigint")


# ---- correction merge ------------------------------------------------------------------------

STATE_SCHEMA = (
    "row_id bigint, deleted boolean, "
    + ", ".join(
        f"new_{c} struct<amended_at: timestamp, amendment_id: bigint, value: string>" for c in am.AMENDED_FIELDS
    )
    + ", last_amended_at timestamp"
)


def amendment_merge_stream(spark, source_dir, folder, pattern=AMENDMENT_FILES, trigger=None, files_per_batch=None):
    """Fold each batch of messages into a delta of the stored correction state.

    Each micro-batch writes only its own folded messages (one row per
    corrected row_id) as a new version; the current state is the merge of
    all committed versions (``read_amendment_state``). The merge is
    order-independent and idempotent, so messages may arrive in any order and
    a replayed batch rewrites the same delta. Work per batch follows the
    batch, not the stored state.
    """
    reader = spark.readStream.schema(AMENDMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    messages = reader.parquet(join_path(source_dir, pattern))
    state_root = join_path(folder, "state")

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(am.fold_amendments(batch).select(*am.STATE_COLUMNS), state_root, batch_id)

    writer = messages.writeStream.foreachBatch(write_delta).option("checkpointLocation", join_path(folder, "checkpoint"))
    return _run(writer, trigger)


def read_amendment_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current correction state: all committed deltas merged."""
    root = join_path(folder, "state")
    versions = storage.committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    deltas = spark.read.parquet(*[storage.version_path(spark, root, v) for v in versions]).select(*am.STATE_COLUMNS)
    return am.merge_states(deltas)


def stream_amendment_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the arrived correction files into the stored charge table; returns that table."""
    folder = storage.job_folder(spark, "amendment_merge", source_dir)
    amendment_merge_stream(spark, source_dir, folder)
    state = read_amendment_state(spark, folder)
    return store_current_charges(raw_charges(spark, source_dir), state, join_path(folder, "charges"))
