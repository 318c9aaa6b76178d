"""The dashboard's main reports, kept right while corrections arrive.

A correction changes one charge, but it can bring its defendant into the
cohort or take them out, which changes the counts of all their other codes. So
the job keeps, beside the reports, how many charges every defendant has of each
code and label. A batch of corrections looks up the corrected charges and their
defendants only, compares what they count for before and after, and adds the
difference to the reports.

The charge table is read once, when the job starts for the first time. It is
then kept in slices, by charge and by defendant, and a batch reads the slices
that it touches. What batches changed is stored per batch; a batch that runs
again after a failure writes the same once more and counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION, NULL_TOKENS
from cohortlens.functions.text import null_tokens_to_null, strip
from cohortlens.operators import amendments as am
from cohortlens.operators.demographics import DIMENSIONS
from cohortlens.operators.prepare import family_flag, prepare_records
from cohortlens.plans.amendments import raw_charges
from cohortlens.plans.tables import read_table, write_table
from cohortlens.session import join_path
from cohortlens.sources.extract import map_null_tokens
from cohortlens.sources.tables import AMENDMENT_SCHEMA
from cohortlens.streaming import storage
from cohortlens.streaming.jobs import AMENDMENT_FILES, STATE_SCHEMA, _run

ROWS_IN_SLICE = 1_000_000
LABELS = [column for _, column in DIMENSIONS]
HOLDING = "Defendant_ID string, kind string, item string, n bigint"
COUNT = "report string, item string, measure string, value bigint"
BEFORE_ALL = -1  # the version that the charge table alone makes


def _holdings(charges: DataFrame, selection: str) -> DataFrame:
    """Charges per defendant and code, and per defendant and label of charges under the selected code."""
    code = F.struct(F.lit("code").alias("kind"), F.col("Statute").alias("item"))
    labels = [F.when(F.col("Statute") == selection, F.struct(F.lit(name).alias("kind"), F.col(column).alias("item"))) for name, column in DIMENSIONS]
    facts = charges.filter("Statute is not null").select("Defendant_ID", "sign", F.explode(F.array_compact(F.array(code, *labels))).alias("fact"))
    return facts.groupBy("Defendant_ID", "fact.kind", "fact.item").agg(F.sum("sign").alias("n")).filter("n != 0")


def _officer_counts(charges: DataFrame) -> DataFrame:
    """Coded charges and family charges per officer, as report rows."""
    counts = charges.filter("Statute is not null").groupBy(F.col("Lead_Officer").alias("item"))
    counts = counts.agg(F.sum("sign").alias("total"), F.sum(F.when(family_flag(F.col("Statute")), F.col("sign")).otherwise(0)).alias("family"))
    return counts.unpivot(["item"], ["total", "family"], "measure", "value").select(F.lit("officer_activity_report").alias("report"), "item", "measure", "value")


def _people_counts(holdings: DataFrame, selection: str) -> DataFrame:
    """Report rows that count defendants: per other code of cohort members, and per label of the cohort."""
    held = holdings.filter("n > 0")
    members = held.filter((F.col("kind") == "code") & (F.col("item") == selection)).select("Defendant_ID")
    others = held.filter((F.col("kind") == "code") & (F.col("item") != selection)).join(members, "Defendant_ID", "left_semi")
    rows = others.select(F.lit("related_charges_report").alias("report"), "item").union(
        held.filter("kind != 'code'").select(F.lit("cohort_demographics"), F.concat_ws("|", "kind", "item"))
    )
    return rows.groupBy("report", "item").agg(F.count(F.lit(1)).alias("value")).select("report", "item", F.lit("defendants").alias("measure"), "value")


def _summed(*signed: DataFrame) -> DataFrame:
    """Add up report rows; items that come to nothing go."""
    rows = reduce(DataFrame.unionByName, signed)
    return rows.groupBy("report", "item", "measure").agg(F.sum("value").alias("value")).filter("value != 0")


def _negative(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, -F.col(column))


def _stored(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What all batches before ``batch_id`` have written under ``root``."""
    paths = [storage.version_path(spark, root, v) for v in storage.committed_versions(spark, root) if v < batch_id]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _in_slices(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a sliced table for the given keys, which carry their slice; other slices are not read."""
    slices = [row.slice for row in keys.select("slice").distinct().collect()]
    return table.filter(F.col("slice").isin(slices)).join(keys.select(key), key, "left_semi").drop("slice")


class CorrectedReports:
    """Stored state of the job for one charge table, under ``folder``."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: str, selection: str = DEFAULT_SELECTION, rows_in_slice: int = ROWS_IN_SLICE):
        self.spark, self.selection, self.rows_in_slice = spark, selection, rows_in_slice
        self.charges, self.holdings = join_path(folder, "charges"), join_path(folder, "holdings")
        self.states, self.changes, self.counts = (join_path(folder, name) for name in ("states", "changes", "counts"))
        if storage.latest_before(spark, self.counts) is None:
            self._start(source_dir)
        self.people_slices = read_table(spark, self.holdings).agg(F.max("slices")).first()[0] or 1

    def _row_slice(self):
        return F.floor(F.col("row_id") / self.rows_in_slice)

    def _start(self, source_dir: str) -> None:
        """Read the charge table, the only time, and count everything."""
        raw = raw_charges(self.spark, source_dir)
        prepared = prepare_records(map_null_tokens(raw)).select("row_id", "Defendant_ID", "Lead_Officer", *LABELS)
        charges = prepared.join(raw.select("row_id", "Statute"), "row_id").withColumn("slice", self._row_slice())
        charges = write_table(charges.repartition("slice"), self.charges, ("slice",))
        counted = self._as_they_stand(charges, self.spark.createDataFrame([], STATE_SCHEMA)).withColumn("sign", F.lit(1))
        slices = charges.count() // self.rows_in_slice + 1
        holdings = _holdings(counted, self.selection).withColumns({"slices": F.lit(slices), "slice": F.pmod(F.xxhash64("Defendant_ID"), F.lit(slices))})
        holdings = write_table(holdings.repartition("slice"), self.holdings, ("slice",))
        storage.write_version(_summed(_people_counts(holdings, self.selection), _officer_counts(counted)), self.counts, BEFORE_ALL)

    @staticmethod
    def _as_they_stand(charges: DataFrame, state: DataFrame) -> DataFrame:
        """Charges after the corrections of ``state``, their codes as the preparation leaves them; deleted ones are gone."""
        corrections = state.select("row_id", "deleted", F.col("new_Statute.value").alias("given"))
        joined = charges.join(corrections, "row_id", "left").filter("not coalesce(deleted, false)")
        code = strip(null_tokens_to_null(F.coalesce("given", "Statute"), list(NULL_TOKENS)))
        return joined.select("Defendant_ID", "Lead_Officer", *LABELS, code.alias("Statute"))

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the reports up to date with a batch of corrections."""
        spark, selection = self.spark, self.selection
        storage.write_version(am.fold_amendments(batch).select(*am.STATE_COLUMNS), self.states, batch_id)
        new = spark.read.schema(STATE_SCHEMA).parquet(storage.version_path(spark, self.states, batch_id))
        old = am.merge_states(_stored(spark, self.states, batch_id, STATE_SCHEMA).join(new.select("row_id"), "row_id", "left_semi"))

        touched = new.select("row_id", self._row_slice().alias("slice"))
        charges = _in_slices(read_table(spark, self.charges), touched, "row_id")
        after = self._as_they_stand(charges, am.merge_states(old, new)).withColumn("sign", F.lit(1))
        signed = after.unionByName(self._as_they_stand(charges, old).withColumn("sign", F.lit(-1))).checkpoint()
        storage.write_version(_holdings(signed, selection), self.changes, batch_id)
        changes = spark.read.schema(HOLDING).parquet(storage.version_path(spark, self.changes, batch_id))

        people = changes.select("Defendant_ID").distinct().withColumn("slice", F.pmod(F.xxhash64("Defendant_ID"), F.lit(self.people_slices)))
        at_first = _in_slices(read_table(spark, self.holdings).drop("slices"), people, "Defendant_ID")
        since = _stored(spark, self.changes, batch_id, HOLDING).join(people, "Defendant_ID", "left_semi")

        def total(*parts: DataFrame) -> DataFrame:
            return reduce(DataFrame.unionByName, parts).groupBy("Defendant_ID", "kind", "item").agg(F.sum("n").alias("n"))

        before = total(at_first, since).checkpoint()
        counted_before = _negative(_people_counts(before, selection), "value")
        counted_after = _people_counts(total(before, changes), selection)
        last = spark.read.schema(COUNT).parquet(storage.version_path(spark, self.counts, storage.latest_before(spark, self.counts, batch_id)))
        storage.write_version(_summed(last, counted_before, counted_after, _officer_counts(signed)), self.counts, batch_id)

    def reports(self) -> DataFrame:
        """The reports after the last batch: report, item, measure, value. Officers without a family charge are not listed."""
        counts = storage.read_latest(self.spark, self.counts, COUNT)
        officers = F.col("report") == "officer_activity_report"
        listed = counts.filter(officers & (F.col("measure") == "family")).select("item")
        return counts.filter(~officers).union(counts.filter(officers).join(listed, "item", "left_semi").select(counts.columns))


def corrected_reports_stream(spark, source_dir, folder, pattern=AMENDMENT_FILES, trigger=None, files_per_batch=None, **options) -> CorrectedReports:
    """Take in the correction files that have arrived, in any order; returns the job's state with its reports."""
    reports = CorrectedReports(spark, source_dir, folder, **options)
    reader = spark.readStream.schema(AMENDMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    messages = reader.parquet(join_path(source_dir, pattern))
    _run(messages.writeStream.foreachBatch(reports.take_in).option("checkpointLocation", join_path(folder, "checkpoint")), trigger)
    return reports


def stream_corrected_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Related charges, cohort demographics and officer activity on corrected data, brought up to date with what has arrived."""
    return corrected_reports_stream(spark, source_dir, storage.job_folder(spark, "corrected_reports", source_dir)).reports()
