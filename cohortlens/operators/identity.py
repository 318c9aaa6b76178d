"""Resolve charge rows to persons across spelling variants and placeholder identities.

1. Each written identity is normalised: name upper-cased with whitespace
   collapsed, birth date read as a calendar date (either layout).
2. Identities are linked when they share a blocking key: the same name, year
   and {month, day} pair (covers swapped month and day); or the same court
   case, the same date and names one letter apart (substituted, inserted or
   dropped). Names alone would join strangers born on one day. Persons are
   the connected components of identities through those keys - no pairwise
   comparison inside a block, so a large block costs one grouped aggregate.
3. Rows of placeholder identities (no name, no usable birth date, or a
   listed placeholder date) are given the person of their court case when
   the case's other rows belong to exactly one person.

Output per row: row_id, Defendant_ID, person_id (the least Defendant_ID of
the person's keys; a token, never a raw value), and how it was resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import collapse_spaces
from cohortlens.operators.graph import connected_components
from cohortlens.operators.prepare import pseudonym_columns
from cohortlens.session import checkpoint_root

PLACEHOLDER_DATES = ("1900-01-01",)


def _token(text: Column) -> Column:
    """Half a SHA-256: tells no name or birth date when stored, and texts do not share one in practice."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _birth_date(c: Column) -> Column:
    """The date in either layout; a '/' can only parse as one, so no text is tried (and fails) in both."""
    return F.when(c.contains("/"), F.try_to_date(c, "M/d/yyyy")).otherwise(F.try_to_date(c, "yyyy-MM-dd"))


def _identities(raw: DataFrame, placeholder_dates=PLACEHOLDER_DATES) -> DataFrame:
    dob = _birth_date(F.col("DOB"))
    name = collapse_spaces(F.upper(F.col("Defendant")))
    rows = raw.select(
        "row_id",
        "CaseNumber",
        pseudonym_columns()["Defendant_ID"].alias("Defendant_ID"),
        name.alias("norm_name"),
        dob.alias("norm_dob"),
    )
    return rows.withColumn("placeholder", F.col("norm_name").isNull() | F.col("norm_dob").isNull() | F.col("norm_dob").cast("string").isin(list(placeholder_dates)))


def _identity() -> Column:
    return _token(F.concat_ws("|", "norm_name", F.col("norm_dob").cast("string")))


def _case_token() -> Column:
    # Names are in upper case, so no identity has the text of a case.
    return _token(F.concat(F.lit("case|"), F.col("CaseNumber")))


def _members(rows: DataFrame) -> DataFrame:
    """Who stands in which case: identity, Defendant_ID, CaseNumber and the identity's blocking keys there.

    Placeholders are left out. Names are needed for the keys only, so the
    result holds tokens and can be stored.
    """
    in_case = rows.filter(~F.col("placeholder")).select("CaseNumber", "norm_dob", "norm_name", "Defendant_ID").distinct()
    # Few cases name two people born on one day; only their names are compared.
    same_day = Window.partitionBy("CaseNumber", "norm_dob")
    several = F.col("CaseNumber").isNotNull() & (F.min("norm_name").over(same_day) != F.max("norm_name").over(same_day))
    prefix = [F.lit("del"), F.col("CaseNumber"), F.col("norm_dob").cast("string")]
    # The whole name and each one-letter deletion share one key space: a
    # substituted letter gives a common deletion, an inserted or dropped
    # letter makes one name equal to a deletion of the other.
    exact = F.array(_token(F.concat_ws("|", *prefix, "norm_name")))
    one_deleted = F.transform(
        F.when(F.col("norm_name") != "", F.sequence(F.lit(1), F.length("norm_name"))).otherwise(F.array().cast("array<int>")),
        lambda i: _token(F.concat_ws("|", *prefix, F.overlay(F.col("norm_name"), F.lit(""), i, F.lit(1)))),
    )
    swapped = _token(
        F.concat_ws(
            "|",
            F.lit("swap"),
            "norm_name",
            F.year("norm_dob").cast("string"),
            F.least(F.month("norm_dob"), F.dayofmonth("norm_dob")).cast("string"),
            F.greatest(F.month("norm_dob"), F.dayofmonth("norm_dob")).cast("string"),
        )
    )
    return in_case.withColumn("several", several).select(
        _identity().alias("identity"),
        "Defendant_ID",
        "CaseNumber",
        F.when(F.col("several"), F.concat(F.array(swapped), exact, one_deleted)).otherwise(F.array(swapped)).alias("keys"),
    )


def resolve_persons(raw: DataFrame, placeholder_dates=PLACEHOLDER_DATES) -> DataFrame:
    """Columns: row_id, Defendant_ID, person_id, resolved_by ('identity', 'case', 'unresolved').

    The extract is read twice: for who stands in which case, and for the rows
    that are given their person.
    """
    checkpoint_root(raw.sparkSession)
    rows = _identities(raw, placeholder_dates)
    members = _members(rows).checkpoint()
    comps = connected_components(members.select("identity", F.explode("keys").alias("key")), "identity", "key").checkpoint()
    # A person's id: the least defendant key among its identities' rows.
    written = members.select("identity", "Defendant_ID").distinct().join(comps, "identity")
    person_of_component = written.groupBy("component").agg(F.min("Defendant_ID").alias("person_id"))
    persons = comps.join(person_of_component, "component").select("identity", "person_id").checkpoint()
    # Placeholder rows take the person of their case when that case has exactly one person.
    case_person = (
        members.filter(F.col("CaseNumber").isNotNull())
        .select("CaseNumber", "identity")
        .join(persons, "identity")
        .groupBy("CaseNumber")
        .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("last"))
        .filter("person_id = last")
    )
    known = persons.select(F.col("identity").alias("key"), "person_id", F.lit("identity").alias("resolved_by")).unionByName(
        case_person.select(_case_token().alias("key"), "person_id", F.lit("case").alias("resolved_by"))
    )
    # Rows without a case have nothing to look up; their own key keeps them from meeting in one task.
    alone = _token(F.concat(F.lit("row|"), F.col("row_id").cast("string")))
    key = F.when(F.col("placeholder"), F.coalesce(_case_token(), alone)).otherwise(_identity())
    return (
        rows.select("row_id", "Defendant_ID", key.alias("key"))
        .join(known, "key", "left")
        .select(
            "row_id",
            "Defendant_ID",
            F.coalesce("person_id", "Defendant_ID").alias("person_id"),
            F.coalesce("resolved_by", F.lit("unresolved")).alias("resolved_by"),
        )
    )
