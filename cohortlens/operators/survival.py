"""How long charges stay open, estimated from closed and pending ones.

Pending charges say that they lasted at least until today. Leaving them out
would make the courts look faster than they are, the more so the newer the
charges; the Kaplan-Meier estimate counts each for as long as it was watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def disposition_survival(prepared: DataFrame) -> DataFrame:
    """Per code and duration at which charges closed: Statute, days, at_risk, closed, still_open.

    Charges without a code or filing date are left out, and so are negative
    durations. Pending charges last until the newest export of the table.
    ``still_open`` estimates the share of charges that take longer.
    """
    today = prepared.agg(F.to_date(F.max("extracted_at")).alias("today"))
    rows = prepared.filter(F.col("Statute").isNotNull() & F.col("FileDate").isNotNull()).select("Statute", "FileDate", "DispositionDate")
    days = F.datediff(F.coalesce(F.to_date("DispositionDate"), F.col("today")), F.to_date("FileDate"))
    lasted = rows.crossJoin(F.broadcast(today)).select("Statute", days.alias("days"), F.col("DispositionDate").isNotNull().alias("done"))
    # However many charges a code has, it has no more rows here than there are days.
    counts = lasted.filter("days >= 0").groupBy("Statute", "days").agg(F.count(F.lit(1)).alias("charges"), F.count_if("done").alias("closed"))
    longer = Window.partitionBy("Statute").orderBy(F.desc("days"))
    shorter = Window.partitionBy("Statute").orderBy("days")
    risks = counts.withColumn("at_risk", F.sum("charges").over(longer)).filter("closed > 0")
    return risks.select("Statute", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter).alias("still_open"))
