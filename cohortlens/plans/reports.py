"""Dashboard reports for one selection, and whole-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import ALL_AGENCIES, DEFAULT_SELECTION
from cohortlens.operators import demographics as demo
from cohortlens.operators import insights as ins
from cohortlens.operators import officers as off
from cohortlens.operators import related as rel
from cohortlens.operators import screening as scr
from cohortlens.operators import selectors as sel
from cohortlens.operators import timeline as tl
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import (
    Selection,
    cohort_charge_rows,
    cohort_members,
    cohort_size,
    primary_rows,
    secondary_charge_rows,
)
from cohortlens.sources import read_charge_extract, table_path


def load_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw charge extract with null tokens mapped, from the folder of tables or from a ``.csv`` path."""
    if source_dir.endswith(".csv"):
        return read_charge_extract(spark, source_dir, fmt="csv")
    return read_charge_extract(spark, table_path(source_dir, "charge_records"))


def load_prepared(spark: SparkSession, source_dir: str | DataFrame) -> DataFrame:
    """The prepared charge table: as given if it is a DataFrame, else computed lazily from the raw extract."""
    if isinstance(source_dir, DataFrame):
        return source_dir
    return prepare_records(load_raw(spark, source_dir))


# ---- one selection -------------------------------------------------------------------------


def related_charges_report(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return rel.related_charges(load_prepared(spark, source_dir), Selection(selection, agency))


def top_related_codes(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return rel.top_related_codes(related_charges_report(spark, source_dir, selection, agency))


def cohort_demographics(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return demo.cohort_demographics(load_prepared(spark, source_dir), Selection(selection, agency))


def cohort_age_race_counts(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return demo.cohort_age_race_counts(load_prepared(spark, source_dir), Selection(selection, agency))


def _keyed_demographics(prepared: DataFrame, s: Selection) -> DataFrame:
    return demo.cohort_demographics(prepared, s).withColumn("selection", F.lit(s.statute))


def race_breakdown(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    d = demo.cohort_demographics(load_prepared(spark, source_dir), Selection(selection, agency))
    return demo.race_breakdown(d)


def gender_breakdown(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    d = demo.cohort_demographics(load_prepared(spark, source_dir), Selection(selection, agency))
    return demo.gender_breakdown(d)


def age_breakdown(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    d = demo.cohort_demographics(load_prepared(spark, source_dir), Selection(selection, agency))
    return demo.age_breakdown(d)


def cohort_summary_of(prepared: DataFrame, s: Selection, totals: DataFrame | None = None) -> DataFrame:
    """One row: selection_label, total_defendants, related_codes (before any top-k), agency_label.

    The two scalars come from separate aggregates; they are combined by a
    union and one conditional aggregate, so an empty cohort still yields one row.
    ``totals`` are the selection's ``related_code_totals``, if they are there already.
    """
    totals = rel.related_code_totals(prepared, s) if totals is None else totals
    n = cohort_size(prepared, s).select(F.lit("n").alias("k"), F.col("total_defendants").alias("v"))
    codes = totals.agg(F.count(F.lit(1)).alias("v")).select(F.lit("codes").alias("k"), "v")
    both = n.unionByName(codes).agg(
        F.max(F.when(F.col("k") == "n", F.col("v"))).alias("total_defendants"),
        F.max(F.when(F.col("k") == "codes", F.col("v"))).alias("related_codes"),
    )
    return both.select(
        F.lit(s.statute).alias("selection_label"),
        F.col("total_defendants").cast("bigint"),
        F.col("related_codes").cast("bigint"),
        F.lit(s.agency_label).alias("agency_label"),
    )


def cohort_summary(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return cohort_summary_of(load_prepared(spark, source_dir), Selection(selection, agency))


def cohort_members_report(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return cohort_members(load_prepared(spark, source_dir), Selection(selection, agency))


def cohort_charge_rows_report(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return cohort_charge_rows(load_prepared(spark, source_dir), Selection(selection, agency))


def secondary_charge_rows_report(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return secondary_charge_rows(load_prepared(spark, source_dir), Selection(selection, agency))


def insight_inputs(counts: DataFrame, related: DataFrame):
    """Split the label counts (with the 'cohort' dimension) into the frames the insights read.

    ``counts`` and ``related`` carry a ``selection`` column; they are small
    (one row per label or code and selection) and are checkpointed by the
    callers, so every insight branch reads them instead of the charge rows.
    """
    d = counts.filter(F.col("dimension") != "cohort")
    race = demo.race_breakdown(d, ("selection",))
    age = d.filter(F.col("dimension") == "age")
    cohort = counts.filter(F.col("dimension") == "cohort").select(
        "selection", F.col("defendants").alias("total_defendants")
    )
    return race, age, cohort, related


def _insight_inputs(prepared: DataFrame, s: Selection, store: bool = False, related: DataFrame | None = None):
    """Inputs of the insights; ``store`` them when several are wanted, else a single one computes only what it uses."""
    from cohortlens.session import checkpoint_root

    checkpoint_root(prepared.sparkSession)
    key = F.lit(s.statute).alias("selection")
    counts = demo.label_counts(primary_rows(prepared, s).select(key, "Defendant_ID", *[c for _, c in demo.DIMENSIONS]))
    related = (rel.related_charges(prepared, s) if related is None else related).select(key, "*")
    return insight_inputs(counts.checkpoint(), related.checkpoint()) if store else insight_inputs(counts, related)


def top_race_shares(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    race, _, _, _ = _insight_inputs(load_prepared(spark, source_dir), Selection(selection, agency))
    return ins.top_race_shares(race).select("message", "groups")


def dominant_race_alert(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    race, _, _, _ = _insight_inputs(load_prepared(spark, source_dir), Selection(selection, agency))
    return ins.dominant_race_alert(race).select("label", "Percentage", "message")


def young_adult_share_alert(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    _, age, cohort, _ = _insight_inputs(load_prepared(spark, source_dir), Selection(selection, agency))
    return ins.young_adult_share_alert(age, cohort).select("young_defendants", "share", "message")


def marijuana_overlap_insight(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    _, _, cohort, related = _insight_inputs(load_prepared(spark, source_dir), Selection(selection, agency))
    return ins.marijuana_overlap_insight(related, cohort).select("defendants", "share", "message")


def top3_related_codes_insight(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    _, _, _, related = _insight_inputs(load_prepared(spark, source_dir), Selection(selection, agency))
    return ins.top3_related_codes_insight(related).select("position", "Statute", "message")


def dashboard_insights_of(prepared: DataFrame, s: Selection, related: DataFrame | None = None) -> DataFrame:
    """Ordered insight messages for one selection; empty when nothing is selected.

    ``related`` are the selection's ``related_charges``, if they are there already.
    """
    if s.is_empty:
        return prepared.sparkSession.createDataFrame([], "position int, kind string, message string")
    race, age, cohort, related = _insight_inputs(prepared, s, store=True, related=related)
    top = ins.top_officer_insight(off.top_officers(off.officer_activity(prepared))).checkpoint()
    selections = prepared.sparkSession.createDataFrame([(s.statute,)], "selection string")
    feed = ins.insight_feed(selections, race, age, cohort, related, top)
    return feed.select("position", "kind", "message")


def dashboard_insights(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return dashboard_insights_of(load_prepared(spark, source_dir), Selection(selection, agency))


# ---- whole table ---------------------------------------------------------------------------


def prepared_charges(spark, source_dir) -> DataFrame:
    return load_prepared(spark, source_dir)


def officer_activity_report(spark, source_dir) -> DataFrame:
    return off.officer_activity(load_prepared(spark, source_dir))


def top_officers(spark, source_dir) -> DataFrame:
    return off.top_officers(off.officer_activity(load_prepared(spark, source_dir)))


def top_officer_insight(spark, source_dir) -> DataFrame:
    return ins.top_officer_insight(top_officers(spark, source_dir))


def officer_activity_by_agency(spark, source_dir) -> DataFrame:
    return off.officer_activity(load_prepared(spark, source_dir), keys=("Lead_Agency",))


def family_officer_charge_rows(spark, source_dir) -> DataFrame:
    return off.family_officer_rows(load_prepared(spark, source_dir))


def statute_selector_values(spark, source_dir) -> DataFrame:
    return sel.statute_selector_values(load_prepared(spark, source_dir))


def agency_selector_values(spark, source_dir) -> DataFrame:
    return sel.agency_selector_values(load_prepared(spark, source_dir))


def keyword_screen_flags(spark, source_dir) -> DataFrame:
    return scr.keyword_flags(load_prepared(spark, source_dir))


def excluded_family_defendants(spark, source_dir) -> DataFrame:
    return scr.excluded_family_defendants(scr.defendant_screen(load_prepared(spark, source_dir)))


def topic_family_defendants(spark, source_dir) -> DataFrame:
    return scr.topic_family_defendants(scr.defendant_screen(load_prepared(spark, source_dir)))


def first_qualifying_defendants(spark, source_dir) -> DataFrame:
    return scr.first_qualifying_defendants(scr.defendant_screen(load_prepared(spark, source_dir)))


def screening_funnel(spark, source_dir) -> DataFrame:
    return scr.screening_funnel(scr.defendant_screen(load_prepared(spark, source_dir)))


TIMELINE_INPUT = ("Defendant_ID", "row_id", "OffenseDate", "Statute", "ChargeOffenseDescription", "Lead_Officer")


def screened_timelines_of(prepared: DataFrame) -> DataFrame:
    """Timelines of the first 50 qualifying defendants.

    The screen runs once: the 50-row list is checkpointed, the rows of those
    defendants are picked with a broadcast of the list (a bounded size) and
    checkpointed too, and the per-defendant pieces are built from them.
    """
    from cohortlens.session import checkpoint_root

    checkpoint_root(prepared.sparkSession)
    listed = scr.first_qualifying_defendants(scr.defendant_screen(prepared)).checkpoint()
    rows = (
        prepared.join(F.broadcast(listed.select("Defendant_ID")), "Defendant_ID", "left_semi")
        .select(*TIMELINE_INPUT)
        .checkpoint()
    )
    return tl.timelines(rows, listed, bounded=True)


def screened_defendant_timelines(spark, source_dir) -> DataFrame:
    return screened_timelines_of(load_prepared(spark, source_dir))


def screened_timelines_uncapped(spark, source_dir) -> DataFrame:
    prepared = load_prepared(spark, source_dir)
    return tl.timelines(prepared, scr.qualifying_defendants(scr.defendant_screen(prepared)))


def timeline_report_page(spark, source_dir, sort_column="Total_Charges", descending=True, page=0, size=tl.PAGE_SIZE) -> DataFrame:
    return tl.report_page(screened_defendant_timelines(spark, source_dir), sort_column, descending, page, size)


def defendant_modal_officer(spark, source_dir) -> DataFrame:
    return tl.modal_officer(load_prepared(spark, source_dir))


def defendant_charge_totals(spark, source_dir) -> DataFrame:
    return tl.charge_totals(load_prepared(spark, source_dir))


def defendant_first_codes(spark, source_dir) -> DataFrame:
    return tl.first_codes(load_prepared(spark, source_dir))


def defendant_event_sequence(spark, source_dir) -> DataFrame:
    return tl.event_sequence(load_prepared(spark, source_dir))


def timeline_event_labels(spark, source_dir) -> DataFrame:
    return tl.event_labels(load_prepared(spark, source_dir))


def defendant_timeline_pivot(spark, source_dir) -> DataFrame:
    return tl.timeline_pivot(load_prepared(spark, source_dir))


def statute_cooccurrence_pairs(spark, source_dir) -> DataFrame:
    return rel.statute_cooccurrence(load_prepared(spark, source_dir))


def codefendant_groups(spark, source_dir) -> DataFrame:
    """Co-defendant networks; labels are checkpointed under the session's checkpoint folder."""
    from cohortlens.operators.graph import codefendant_groups as groups
    from cohortlens.session import checkpoint_root

    checkpoint_root(spark)
    return groups(load_prepared(spark, source_dir))


def case_related_charges(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return rel.case_related_counts(load_prepared(spark, source_dir), Selection(selection, agency))


def family_charges_by_year(spark, source_dir) -> DataFrame:
    return off.family_charges_by_year(load_prepared(spark, source_dir))


def officer_agency_mix(spark, source_dir) -> DataFrame:
    return off.officer_agency_mix(load_prepared(spark, source_dir))


def family_charge_intervals(spark, source_dir) -> DataFrame:
    return tl.family_charge_intervals(load_prepared(spark, source_dir))


def agency_family_rates(spark, source_dir) -> DataFrame:
    return off.agency_family_rates(load_prepared(spark, source_dir))


def next_charge_after_family(spark, source_dir) -> DataFrame:
    """What follows a first family charge: Statute, defendants, share of all defendants with a dated family charge."""
    return tl.next_charges(load_prepared(spark, source_dir))


def repeat_family_defendants(spark, source_dir) -> DataFrame:
    """Defendants with family charges in two or more offence years: Defendant_ID, offense_year, family_charges, years."""
    return tl.repeat_years(load_prepared(spark, source_dir))
