"""Readers of the correction feed and the statute catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMENDMENT_SCHEMA = T.StructType(
    [
        T.StructField("amendment_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("amended_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("Statute", T.StringType()),
        T.StructField("ChargeOffenseDescription", T.StringType()),
        T.StructField("DispositionDate", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("Statute", T.StringType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("Statute_Description", T.StringType()),
        T.StructField("offense_level", T.StringType()),
        T.StructField("effective_from", T.DateType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_amendments(spark: SparkSession, path: str) -> DataFrame:
    """Correction messages, read with their declared schema."""
    return spark.read.schema(AMENDMENT_SCHEMA).parquet(path)


def read_statute_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The statute catalog, read with its declared schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)
