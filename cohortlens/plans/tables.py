"""Report tables stored as versioned folders.

A write never deletes: it creates a new folder ``<table>/version=<id>``
(time-ordered, unique) and fails if that folder exists. Spark's committer
writes ``_SUCCESS`` last, so a version counts only once complete; readers
take the newest complete version. Rewriting a table therefore replaces it
for every reader without removing the earlier versions, which stay
available until an operator prunes them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import join_path, output_root

TABLE_FOLDER = "cohortlens"
VERSION = "version="


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """``<root>/cohortlens/<name>``; ``root`` defaults to the session warehouse folder."""
    return join_path(root or output_root(spark), TABLE_FOLDER, name)


def new_version_id() -> str:
    """Sortable by time, unique across writers."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object (any store Spark can write to)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix``."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` that hold ``_SUCCESS``, sorted."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the new current version of the table at ``path``; return it as stored."""
    version = join_path(path, VERSION + new_version_id())
    write_new(df, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def current_version(spark: SparkSession, path: str) -> str | None:
    names = complete_children(spark, path, VERSION)
    return join_path(path, names[-1]) if names else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(version)
