"""What a dashboard selection means: agency scope, primary rows and the cohort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.constants import (
    ALL_AGENCIES,
    DEFAULT_SELECTION,
    FAMILY_CODE,
    FAMILY_REGEX,
    FAMILY_SELECTION,
)

# Every code matching the family pattern starts with this text.
FAMILY_PREFIX = FAMILY_CODE


@dataclass(frozen=True)
class Selection:
    """A statute selection and an agency scope.

    ``statute`` is one code, matched exactly, or ``family_label`` for the
    whole family (codes matching ``family_regex``). ``agency`` restricts every
    row used, primary and secondary alike; ``None``, '' or 'All Agencies'
    means every agency.
    """

    statute: str | None = DEFAULT_SELECTION
    agency: str | None = ALL_AGENCIES
    family_label: str = FAMILY_SELECTION
    family_regex: str = FAMILY_REGEX

    @property
    def is_family(self) -> bool:
        return self.statute == self.family_label

    @property
    def is_empty(self) -> bool:
        return not self.statute

    @property
    def all_agencies(self) -> bool:
        return self.agency in (None, "", ALL_AGENCIES)

    @property
    def agency_label(self) -> str:
        return ALL_AGENCIES if self.agency in (None, "") else self.agency

    def primary(self, statute: Column | None = None) -> Column:
        """True on rows of the selected code or family; false for a null code."""
        statute = F.col("Statute") if statute is None else statute
        if self.is_family:
            return F.coalesce(statute.rlike(self.family_regex), F.lit(False))
        return F.coalesce(statute == F.lit(self.statute), F.lit(False))

    def primary_filter(self) -> Column:
        """The primary test as a filter predicate that can reach the Parquet scan.

        In a filter a null test drops the row, so no ``coalesce`` is needed;
        the family adds a literal prefix test (implied by the pattern) that
        Parquet statistics can use.
        """
        statute = F.col("Statute")
        if self.is_family:
            prefix = FAMILY_PREFIX if self.family_regex == FAMILY_REGEX else None
            test = statute.rlike(self.family_regex)
            return statute.startswith(prefix) & test if prefix else test
        return statute == F.lit(self.statute)

    def scope(self, prepared: DataFrame) -> DataFrame:
        """The rows of the selected agency (all rows for every agency)."""
        if self.all_agencies:
            return prepared
        return prepared.filter(F.col("Lead_Agency") == F.lit(self.agency))


def primary_rows(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Scope rows of the selected code or family."""
    return selection.scope(prepared).filter(selection.primary_filter())


def cohort_size(prepared: DataFrame, selection: Selection) -> DataFrame:
    """One row ``(selection, total_defendants)``: distinct defendants with a primary row.

    Distinct keys are formed by a grouped aggregate (partial aggregation
    before the shuffle), then counted; never collected.
    """
    members = primary_rows(prepared, selection).groupBy("Defendant_ID").agg(F.lit(1).alias("one"))
    return members.agg(F.count(F.lit(1)).alias("total_defendants")).select(
        F.lit(selection.statute).alias("selection"), "total_defendants"
    )


def cohort_members(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Cohort members in order of their first primary row in the file.

    Columns: position, Defendant_ID, first_row_id, primary_rows. Positions
    come from a distributed ranking (range partitions plus offsets), so a
    cohort of any size is never sorted in one task.
    """
    from cohortlens.operators.ranking import positions

    members = primary_rows(prepared, selection).groupBy("Defendant_ID").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("primary_rows")
    )
    ranked = positions(members, [F.col("first_row_id").asc(), F.col("Defendant_ID").asc()])
    return ranked.select("position", "Defendant_ID", "first_row_id", "primary_rows")


def cohort_charge_rows(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Every scope row of a cohort member, with ``is_primary``.

    A left-semi join on the defendant key; adaptive execution broadcasts the
    cohort when it is small at run time and splits a skewed key otherwise.
    """
    scoped = selection.scope(prepared)
    members = scoped.filter(selection.primary_filter()).select("Defendant_ID").distinct()
    return scoped.join(members, "Defendant_ID", "left_semi").select(
        "row_id", "Defendant_ID", "Statute", selection.primary().alias("is_primary")
    )


def secondary_charge_rows(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Scope rows of cohort members that are not primary; null codes included."""
    return (
        cohort_charge_rows(prepared, selection)
        .filter(~F.col("is_primary"))
        .select("row_id", "Defendant_ID", "Statute")
    )
