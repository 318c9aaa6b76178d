"""Every version that a charge has had, with its period of validity.

Only corrected charges take part in the replay; all others have one version,
straight from the extract, without a shuffle. A correction moves only the
fields that it carries, so a charge's state after each moment is the last
value given for each field so far, or the extract's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.amendments import AMENDED_FIELDS, action

VERSION_COLUMNS = ("row_id", "version", *AMENDED_FIELDS, "valid_from", "valid_to")


def _steps(messages: DataFrame) -> DataFrame:
    """What the messages of one moment change together, per charge: the last value of each field, and deletion."""
    act = action()
    values = [
        F.max(F.when((act == "UPDATE") & F.col(c).isNotNull(), F.struct("amendment_id", F.col(c).alias("value")))).alias(f"new_{c}")
        for c in AMENDED_FIELDS
    ]
    known = messages.filter(act.isin("UPDATE", "DELETE"))
    return known.groupBy("row_id", "amended_at").agg(F.bool_or(act == "DELETE").alias("gone"), *values)


def version_history(charges: DataFrame, messages: DataFrame) -> DataFrame:
    """Versions of every charge: row_id, version (1, 2, ...), the corrected fields, valid_from, valid_to.

    A version lasts from ``valid_from`` up to, but not including,
    ``valid_to``, null if it still stands. A charge exists from its export
    (``extracted_at``); corrections dated before it count from then. A deleted
    charge's last version ends with the deletion, and one deleted by the time
    of its export has none. Messages that change nothing start no version.
    """
    columns = charges.select("row_id", "extracted_at", *AMENDED_FIELDS)
    steps = _steps(messages)
    corrected = steps.select("row_id").distinct()
    whole = columns.join(corrected, "row_id", "left_anti").select(
        "row_id", F.lit(1).alias("version"), *AMENDED_FIELDS, F.col("extracted_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )

    # The export itself is the step before all messages.
    steps = steps.unionByName(corrected, allowMissingColumns=True).join(columns, "row_id")
    order = Window.partitionBy("row_id").orderBy(F.col("amended_at").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def state(c: str) -> Column:
        return F.coalesce(F.last(F.col(f"new_{c}.value"), ignorenulls=True).over(so_far), F.col(c))

    states = steps.select(
        "row_id",
        "amended_at",
        F.greatest("extracted_at", "amended_at").alias("valid_from"),
        F.coalesce(F.max("gone").over(so_far), F.lit(False)).alias("gone"),
        *[state(c).alias(c) for c in AMENDED_FIELDS],
    )
    # Of several steps that count from one moment, the last says how the charge stands.
    final = states.withColumn("next", F.lead("valid_from").over(order)).filter("next is null or next > valid_from")
    held = F.struct("gone", *AMENDED_FIELDS)
    changes = final.withColumn("before", F.lag(held).over(order)).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(held))
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn("version", F.row_number().over(order))
    return whole.unionByName(periods.filter("not gone").select(*VERSION_COLUMNS))
