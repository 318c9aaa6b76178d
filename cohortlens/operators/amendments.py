"""Correction messages: classify, fold into per-row state, apply to the charges.

Replaying a row's messages in (amended_at, amendment_id) order has a closed
form: the row is gone if any DELETE names it (a later UPDATE does not bring
it back), and each corrected field takes the non-null value of the latest
UPDATE that carries one. The fold below computes that form with one grouped
aggregate. Its state merges with max / or, which are associative,
commutative and idempotent: folding messages in any order, in any batches,
or twice, gives the same state. Streaming merges rely on exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import strip

AMENDED_FIELDS = ("Statute", "ChargeOffenseDescription", "DispositionDate")
STATE_COLUMNS = ("row_id", "deleted", *[f"new_{c}" for c in AMENDED_FIELDS], "last_amended_at")


def action(c: Column | str = "action") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(strip(c))


def classify_amendments(amendments: DataFrame, charges: DataFrame) -> DataFrame:
    """All messages with ``reason``: null when usable, else the first failing check.

    'unknown_action' (not UPDATE/DELETE after strip and upper-case), then
    'missing_row' (row_id not in the charges), then 'empty_update' (UPDATE
    with all three values null). The row_id check is a left join against the
    distinct charge row_ids.
    """
    known = charges.select(F.col("row_id").alias("_rid")).distinct().withColumn("_known", F.lit(True))
    joined = amendments.join(known, amendments["row_id"] == known["_rid"], "left")
    act = action()
    empty = F.col("Statute").isNull() & F.col("ChargeOffenseDescription").isNull() & F.col("DispositionDate").isNull()
    reason = (
        F.when(~act.isin("UPDATE", "DELETE") | act.isNull(), F.lit("unknown_action"))
        .when(F.col("_known").isNull(), F.lit("missing_row"))
        .when((act == "UPDATE") & empty, F.lit("empty_update"))
    )
    return joined.select(*amendments.columns, reason.alias("reason"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Unusable messages: amendment_id, row_id, reason."""
    return classified.filter(F.col("reason").isNotNull()).select("amendment_id", "row_id", "reason")


def usable(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason")


def fold_amendments(messages: DataFrame) -> DataFrame:
    """Per row_id state: deleted, new_<field> (struct of stamp and value, or null), last_amended_at."""
    act = action()
    stamp = [F.col("amended_at"), F.col("amendment_id")]
    aggs = [F.bool_or(act == "DELETE").alias("deleted")]
    for c in AMENDED_FIELDS:
        carries = (act == "UPDATE") & F.col(c).isNotNull()
        aggs.append(
            F.max(F.when(carries, F.struct(*stamp, F.col(c).alias("value")))).alias(f"new_{c}")
        )
    any_value = F.lit(False)
    for c in AMENDED_FIELDS:
        any_value = any_value | F.col(c).isNotNull()
    aggs.append(F.max(F.when((act == "UPDATE") & any_value, F.col("amended_at"))).alias("last_amended_at"))
    known = messages.filter(act.isin("UPDATE", "DELETE"))
    return known.groupBy("row_id").agg(*aggs)


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine folded states (same result as folding all their messages together)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    aggs = [F.bool_or("deleted").alias("deleted")]
    aggs += [F.max(f"new_{c}").alias(f"new_{c}") for c in AMENDED_FIELDS]
    aggs.append(F.max("last_amended_at").alias("last_amended_at"))
    return union.groupBy("row_id").agg(*aggs)


def apply_state(charges: DataFrame, state: DataFrame) -> DataFrame:
    """Charges with the state applied: deleted rows removed, corrected fields replaced.

    Adds ``last_amended_at``. State for row_ids absent from the charges is
    ignored by the left join.
    """
    s = state.select(*STATE_COLUMNS)
    joined = charges.join(s, "row_id", "left").filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    replaced = {c: F.coalesce(F.col(f"new_{c}.value"), F.col(c)) for c in AMENDED_FIELDS}
    cols = [replaced.get(c, F.col(c)).alias(c) for c in charges.columns]
    return joined.select(*cols, "last_amended_at")
