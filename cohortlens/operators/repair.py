"""Mistyped charge codes brought back to the form that the statute catalog gives them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.constants import WHITESPACE_CHARS
from cohortlens.operators.prepare import family_flag


def plain_code(code: Column) -> Column:
    """What is left of a code without blanks, letter case and the choice between dash and dot."""
    # Blanks come last and have no counterpart, so they are left out.
    return F.translate(code, ascii_lowercase + "-" + WHITESPACE_CHARS, ascii_uppercase + ".")


def repair_codes(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """The prepared table with ``repaired_statute``, ``was_repaired`` and the family flag of the repaired code.

    A code becomes the one catalog code with the same plain form; if there is
    none, or more than one, it stays. So catalog codes stay, and repairing a
    repaired code again changes nothing. Charges are looked up where they are
    read: dealt by code, those of the commonest one would all meet in one task.
    """
    listed = catalog.filter(F.col("Statute").isNotNull()).select("Statute").distinct()
    forms = listed.groupBy(plain_code(F.col("Statute")).alias("plain")).agg(F.count(F.lit(1)).alias("codes"), F.min("Statute").alias("meant"))
    meant = F.broadcast(forms.filter("codes = 1").select("plain", "meant"))
    repaired = prepared.join(meant, plain_code(prepared["Statute"]) == meant["plain"], "left").withColumn("repaired_statute", F.coalesce("meant", "Statute"))
    return repaired.select(
        *[c for c in prepared.columns if c != "Is_790_07_Any"],
        "repaired_statute",
        F.coalesce(F.col("meant") != F.col("Statute"), F.lit(False)).alias("was_repaired"),
        family_flag(F.col("repaired_statute")).alias("Is_790_07_Any"),
    )
