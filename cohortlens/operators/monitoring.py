"""What late exports and changed coding do to the reports: an estimate of charges still to come, and drift by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import strip
from cohortlens.operators.prepare import family_flag, prepare_records
from cohortlens.sources.extract import EXTRACTED_COLUMN, ORDER_COLUMN

JUDGED_COLUMNS = ("Statute", "Lead_Agency", "Lead_Officer", "Race_Tier_1", "Gender", "Age_At_Offense")


def _month(moment: Column) -> Column:
    return F.to_date(F.date_trunc("month", moment))


def family_nowcast(raw: DataFrame) -> DataFrame:
    """Family charges per offence month, as known and as expected once late exports are in.

    Columns: offense_month, known, expected. Charges exported more than once
    count from their first export. How much the count of a month grows from
    one age to the next is taken from all months that have passed that age
    (the chain-ladder method), so the oldest month is complete.
    """
    newest = raw.agg(_month(F.max("extracted_at")).alias("newest"))
    same = [c for c in raw.columns if c not in (ORDER_COLUMN, EXTRACTED_COLUMN)]
    once = raw.filter(family_flag(strip(F.col("Statute")))).groupBy(*same).agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN), F.min(EXTRACTED_COLUMN).alias(EXTRACTED_COLUMN))
    dated = prepare_records(once).filter("OffenseDate is not null").select(_month(F.col("OffenseDate")).alias("offense_month"), _month(F.col("extracted_at")).alias("exported"))

    def months(later: str, earlier: str) -> Column:
        return F.round(F.months_between(later, earlier)).cast("int")

    # From here on there is a row per offence month and delay at most.
    cells = dated.groupBy("offense_month", "exported").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(newest))
    cells = cells.select("offense_month", months("newest", "offense_month").alias("age"), F.greatest(months("exported", "offense_month"), F.lit(0)).alias("delay"), "n")
    cells = cells.filter("age >= 0")
    known = cells.groupBy("offense_month", "age").agg(F.sum("n").alias("known"))
    passed = cells.withColumn("at", F.explode(F.expr("filter(sequence(delay, age), at -> at > 0)")))
    growth = passed.groupBy("at").agg(F.sum("n").alias("up_to"), F.sum(F.when(F.col("delay") < F.col("at"), F.col("n"))).alias("before"))
    ages = known.agg(F.max("age").alias("oldest")).filter("oldest > 0").select(F.explode(F.sequence(F.lit(1), F.col("oldest"))).alias("at"))
    factor = F.coalesce(F.col("up_to") / F.col("before"), F.lit(1.0))
    to_come = ages.join(growth, "at", "left").select((F.col("at") - 1).alias("age"), F.product(factor).over(Window.orderBy(F.desc("at"))).alias("factor"))
    return known.join(to_come, "age", "left").select("offense_month", "known", (F.col("known") * F.coalesce("factor", F.lit(1.0))).alias("expected"))


def extract_drift(raw: DataFrame, columns: tuple[str, ...] = JUDGED_COLUMNS) -> DataFrame:
    """How differently each month's exports are coded from all earlier ones, per column.

    Columns: column_name, export_month, rows, drift (from 0, the same shares,
    to 1, no value in common), new_value_rows (rows whose value is new). The
    first month has nothing to be compared with and is left out. Values count
    exactly as exported, null among them.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    rows = raw.filter("extracted_at is not null").select(_month(F.col("extracted_at")).alias("export_month"), F.explode(values).alias("cell"))
    counts = rows.groupBy("cell.column_name", "export_month", "cell.value").agg(F.count(F.lit(1)).alias("n"))

    def earlier(*group: str) -> Column:
        so_far = Window.partitionBy(*group).orderBy("export_month").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(so_far), F.lit(0))

    months = counts.groupBy("column_name", "export_month").agg(F.sum("n").alias("n"))
    months = months.select("column_name", "export_month", F.col("n").alias("rows"), earlier("column_name").alias("rows_before")).filter("rows_before > 0")
    compared = counts.withColumn("before", earlier("column_name", "value")).join(months, ["column_name", "export_month"])
    # Shares sum to one on both sides, so what some values gain is half of all differences.
    gain = F.greatest(F.col("n") / F.col("rows") - F.col("before") / F.col("rows_before"), F.lit(0.0))
    return compared.groupBy("column_name", "export_month", "rows").agg(
        F.sum(gain).alias("drift"), F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)).alias("new_value_rows")
    )
