"""Preparation of raw charge rows: pseudonymise, conform, decode, band and flag.

The whole preparation is one projection over the scan: no shuffle, every
expression a built-in, so it stays inside one whole-stage-codegen span and
Catalyst prunes the columns a report does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.constants import (
    AGE_EDGES,
    AGE_LABELS,
    CHAPTER_PREFIX,
    DEFENDANT_SALT,
    DOB_SALT,
    FAMILY_REGEX,
    GENDER_LABELS,
    NO_CHARGE_DESCRIPTION,
    NO_STATUTE_DESCRIPTION,
    RACE_LABELS,
    TOKEN_HEX_DIGITS,
    UNKNOWN,
    UNKNOWN_AGENCY,
    UNKNOWN_OFFICER,
)
from cohortlens.functions.dates import parse_date
from cohortlens.functions.hashing import pseudonym
from cohortlens.functions.numbers import decimal_value
from cohortlens.functions.text import strip

DATE_COLUMNS = ("OffenseDate", "ArrestDate", "FileDate", "DispositionDate")

# Column order of the prepared charge table.
PREPARED_COLUMNS = (
    "row_id", "CaseNumber", "Defendant_Obscured", "DOB_Obscured", "Defendant_ID",
    "Statute", "Statute_Description", "ChargeOffenseDescription", "Lead_Agency",
    "Lead_Officer", "Race_Tier_1", "Race_Display", "Gender", "Gender_Display",
    "Age_At_Offense", "Age_Group", "OffenseDate", "ArrestDate", "FileDate",
    "DispositionDate", "extracted_at", "Is_790_Charge", "Is_790_07_Any",
)


def pseudonym_columns(
    name: str = "Defendant",
    dob: str = "DOB",
    name_salt: str = DEFENDANT_SALT,
    dob_salt: str = DOB_SALT,
    hex_digits: int = TOKEN_HEX_DIGITS,
) -> dict[str, Column]:
    """Token columns and the defendant key built from the raw name and birth date."""
    name_token = pseudonym(name, name_salt, hex_digits)
    dob_token = pseudonym(dob, dob_salt, hex_digits)
    return {
        "Defendant_Obscured": name_token,
        "DOB_Obscured": dob_token,
        "Defendant_ID": F.concat_ws("_", name_token, dob_token),
    }


def pseudonymize(df: DataFrame, name: str = "Defendant", dob: str = "DOB", **kwargs) -> DataFrame:
    """Add ``Defendant_Obscured``, ``DOB_Obscured`` and ``Defendant_ID``; drop the raw name and birth date."""
    return df.withColumns(pseudonym_columns(name, dob, **kwargs)).drop(name, dob)


def conform_schema(df: DataFrame) -> DataFrame:
    """Add absent optional columns with their defaults.

    Absent descriptions, agency and officer get their placeholders; an absent
    race column gets code 'U'; absent gender, age and date columns are null
    (so their display labels become 'Unknown').
    """
    defaults: dict[str, Column] = {
        "CaseNumber": F.lit(None).cast(T.StringType()),
        "Statute_Description": F.lit(NO_STATUTE_DESCRIPTION),
        "ChargeOffenseDescription": F.lit(NO_CHARGE_DESCRIPTION),
        "Lead_Agency": F.lit(UNKNOWN_AGENCY),
        "Lead_Officer": F.lit(UNKNOWN_OFFICER),
        "Race_Tier_1": F.lit("U"),
        "Gender": F.lit(None).cast(T.StringType()),
        "Age_At_Offense": F.lit(None).cast(T.StringType()),
        "extracted_at": F.lit(None).cast(T.TimestampType()),
    }
    for c in DATE_COLUMNS:
        defaults[c] = F.lit(None).cast(T.StringType())
    absent = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def decode(c: Column, mapping: dict[str, str]) -> Column:
    """Label of an already upper-cased, stripped code; 'Unknown' when unmapped or null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(UNKNOWN))


def age_band(age: Column, edges=AGE_EDGES, labels=AGE_LABELS) -> Column:
    """Left-closed bands ``[edges[i], edges[i+1])``; outside all bands or null gives 'Unknown'."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def family_flag(statute: Column, regex: str = FAMILY_REGEX) -> Column:
    """True when the code matches the family pattern; false for null."""
    return F.coalesce(statute.rlike(regex), F.lit(False))


def prepare_records(raw: DataFrame) -> DataFrame:
    """The prepared charge table: one row per raw row, 23 columns plus any extra input columns.

    ``raw`` is the output of ``read_charge_extract`` (text columns, tokens
    already null). The raw name and birth date are dropped here, so they are
    never part of any table written from the result.
    """
    df = conform_schema(raw)
    statute = strip(F.col("Statute"))
    race = strip(F.upper(F.col("Race_Tier_1")))
    gender = strip(F.upper(F.col("Gender")))
    age = decimal_value("Age_At_Offense")
    cols: dict[str, Column] = {"row_id": F.col("row_id"), "CaseNumber": F.col("CaseNumber")}
    cols.update(pseudonym_columns())
    cols.update(
        {
            "Statute": statute,
            "Statute_Description": F.coalesce(F.col("Statute_Description"), F.lit(NO_STATUTE_DESCRIPTION)),
            "ChargeOffenseDescription": F.coalesce(
                F.col("ChargeOffenseDescription"), F.lit(NO_CHARGE_DESCRIPTION)
            ),
            "Lead_Agency": F.coalesce(strip(F.col("Lead_Agency")), F.lit(UNKNOWN_AGENCY)),
            "Lead_Officer": F.coalesce(strip(F.col("Lead_Officer")), F.lit(UNKNOWN_OFFICER)),
            "Race_Tier_1": race,
            "Race_Display": decode(race, RACE_LABELS),
            "Gender": gender,
            "Gender_Display": decode(gender, GENDER_LABELS),
            "Age_At_Offense": age,
            "Age_Group": age_band(age),
        }
    )
    for c in DATE_COLUMNS:
        dtype = df.schema[c].dataType
        cols[c] = parse_date(F.col(c)) if isinstance(dtype, T.StringType) else F.col(c).cast(T.TimestampType())
    cols["extracted_at"] = F.col("extracted_at")
    cols["Is_790_Charge"] = F.coalesce(statute.startswith(CHAPTER_PREFIX), F.lit(False))
    cols["Is_790_07_Any"] = family_flag(statute)
    extras = [c for c in df.columns if c not in cols and c not in ("Defendant", "DOB")]
    return df.select([cols[c].alias(c) for c in PREPARED_COLUMNS] + [F.col(c) for c in extras])
