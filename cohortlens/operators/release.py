"""A charge table fit for publication: nobody in it stands out by agency, race, gender and age.

Traits are hidden in stages. A group of rows with equal visible traits is
released as soon as it covers enough different people; what is too small for
that goes on to the next stage with one trait less, and what is too small even
with all traits hidden is withheld. Whether a row is released depends only on
its traits, so the stages run over distinct (traits, person) pairs and the
charges themselves are read once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

TRAITS = ("Lead_Agency", "Race_Display", "Gender_Display", "Age_Group")
HIDING_ORDER = ("Lead_Agency", "Age_Group", "Gender_Display", "Race_Display")
HIDDEN = "*"
PEOPLE = 5


def public_charges(prepared: DataFrame, people: int = PEOPLE) -> DataFrame:
    """The rows that can be published, with the four traits as far as they may be shown, and the code.

    Every group of rows released together covers ``people`` defendants or
    more. Nothing else about a row is published, not even its place in the
    table: rows come out sorted by what they show.
    """
    checkpoint_root(prepared.sparkSession)
    left = prepared.select(*TRAITS, "Defendant_ID").distinct().checkpoint()
    released = []
    for stage in range(len(HIDING_ORDER) + 1):
        hidden = HIDING_ORDER[:stage]
        shown = [(F.lit(HIDDEN) if trait in hidden else F.col(trait)).alias(f"shown_{trait}") for trait in TRAITS]
        names = [f"shown_{trait}" for trait in TRAITS]
        groups = left.select(*shown, "Defendant_ID").distinct().groupBy(*names).agg(F.count(F.lit(1)).alias("people"))
        large = groups.filter(F.col("people") >= people).drop("people")
        released.append(left.select(*TRAITS, *shown).distinct().join(large, names, "left_semi").checkpoint())
        left = left.join(released[-1], list(TRAITS), "left_anti").checkpoint()
    views = reduce(DataFrame.union, released)
    public = prepared.select(*TRAITS, "Statute").join(views, list(TRAITS))
    out = public.select(*[F.col(f"shown_{trait}").alias(trait) for trait in TRAITS], "Statute")
    return out.sortWithinPartitions(*out.columns)
