"""Result tables versioned by micro-batch id.

A micro-batch writes its result to a new folder
``<root>/batch_id=<n>/attempt=<id>``; nothing is ever overwritten or
deleted. Spark's committer writes ``_SUCCESS`` last, so an attempt counts
only when complete. A batch replayed after a failure writes another attempt
with the same content (results are deterministic functions of the batch and
the newest earlier version), and readers take the newest complete attempt.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.tables import child_folders, complete_children, new_version_id, write_new
from cohortlens.session import checkpoint_root, join_path

PREFIX = "batch_id="
ATTEMPT = "attempt="


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete attempt under ``root``, ascending."""
    out = [
        int(name[len(PREFIX):])
        for name in child_folders(spark, root, PREFIX)
        if complete_children(spark, join_path(root, name), ATTEMPT)
    ]
    return sorted(out)


def version_path(spark: SparkSession, root: str, batch_id: int) -> str:
    """Folder of the newest complete attempt of ``batch_id``."""
    folder = join_path(root, f"{PREFIX}{batch_id}")
    return join_path(folder, complete_children(spark, folder, ATTEMPT)[-1])


def latest_before(spark: SparkSession, root: str, batch_id: int | None = None) -> int | None:
    """Newest batch id with a complete attempt (strictly below ``batch_id`` when given)."""
    ids = [i for i in committed_versions(spark, root) if batch_id is None or i < batch_id]
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version, or an empty frame of ``schema``."""
    v = latest_before(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(spark, root, v))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    write_new(df, join_path(root, f"{PREFIX}{batch_id}", ATTEMPT + new_version_id()))


# Version of the checkpoint and state layout of the streaming jobs. A change
# to a job's state or output folders gets a new number, so a restart never
# resumes from a checkpoint written for another layout.
STATE_LAYOUT = "layout-2"


def job_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """Checkpoint and state folder of a streaming job over one source folder."""
    tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    return join_path(checkpoint_root(spark), "streams", name, STATE_LAYOUT, tag)
