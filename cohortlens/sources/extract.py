"""Reader of the raw charge extract.

Every text column is read as text under an explicit schema (type inference
would turn '790.10' into 790.1), and the missing-value tokens become null.
Nothing else changes: blanks, case and Unicode are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.constants import NULL_TOKENS
from cohortlens.functions.text import null_tokens_to_null

ORDER_COLUMN = "row_id"
EXTRACTED_COLUMN = "extracted_at"

# Text columns of the extract, in file order.
CHARGE_TEXT_COLUMNS = (
    "CaseNumber", "Defendant", "DOB", "Statute", "Statute_Description",
    "ChargeOffenseDescription", "Lead_Agency", "Lead_Officer", "Race_Tier_1",
    "Gender", "Age_At_Offense", "OffenseDate", "ArrestDate", "FileDate",
    "DispositionDate",
)
REQUIRED_COLUMNS = ("Defendant", "DOB", "Statute")

CHARGE_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(ORDER_COLUMN, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CHARGE_TEXT_COLUMNS]
    + [T.StructField(EXTRACTED_COLUMN, T.TimestampType())]
)


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def require_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"required column(s) missing: {', '.join(missing)}")


def map_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn exact missing-value tokens into null in every string column."""
    tokens = list(tokens)
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        [null_tokens_to_null(F.col(c), tokens).alias(c) if c in string_cols else F.col(c) for c in df.columns]
    )


def stored_schema(spark: SparkSession, path: str, required: Iterable[str] = REQUIRED_COLUMNS) -> T.StructType:
    """How to read a stored extract: declared columns as declared, as far as they are there, others as stored.

    Batch jobs, streams and correction merges all read by it, so they treat
    absent and extra columns alike.
    """
    stored = spark.read.parquet(path).schema
    require_columns(stored.names, required)
    declared = [f for f in CHARGE_EXTRACT_SCHEMA if f.name in stored.names]
    return T.StructType(declared + [f for f in stored if f.name not in CHARGE_EXTRACT_SCHEMA.names])


def conform_types(df: DataFrame) -> DataFrame:
    """Cast known columns to the extract schema; extra ones become text."""
    declared = {f.name: f.dataType for f in CHARGE_EXTRACT_SCHEMA.fields}
    out = []
    for c in df.columns:
        if c in declared:
            out.append(F.col(c).cast(declared[c]).alias(c))
        else:
            out.append(F.col(c).cast(T.StringType()).alias(c))
    return df.select(out)


def read_charge_extract(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    tokens: Iterable[str] = NULL_TOKENS,
    required: Iterable[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Read a raw charge extract (Parquet or CSV) with text columns and null tokens mapped.

    Only the columns present in the input are returned; absent optional
    columns are added later, with their defaults, by ``conform_schema``.
    Raises ``MissingColumnError`` when a required column is absent.

    For CSV the header names the columns and every value is read as text
    (``inferSchema`` off), with doubled-quote escaping and quoted newlines.
    A quoted newline can stand anywhere, so one task reads a whole file:
    deliver a large extract as a folder of files, each with the header.
    A CSV without ``row_id`` gets ``monotonically_increasing_id()`` at the
    scan, which follows file order only for a single input split; supply an
    explicit order column for split or multi-file input.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        if ORDER_COLUMN not in raw.columns:
            raw = raw.withColumn(ORDER_COLUMN, F.monotonically_increasing_id())
            raw = raw.select([ORDER_COLUMN] + [c for c in raw.columns if c != ORDER_COLUMN])
    elif fmt == "parquet":
        raw = spark.read.schema(stored_schema(spark, path, required)).parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    require_columns(raw.columns, required)
    return map_null_tokens(conform_types(raw), tokens)
