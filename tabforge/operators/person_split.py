"""A split that keeps all rows of a person together and the label balanced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.hashing import unit_hash
from tabforge.operators.ranking import ranked_in_groups

#: One person in so many is held out.
ONE_IN = 5


def split_persons(rows: DataFrame, person: Column, label: str = "label", seed: int = 42) -> DataFrame:
    """``rows`` with ``split``: ``valid`` for about a fifth of the persons, else ``train``.

    Persons are lined up by how many of their rows have label 1, by their number of
    rows and then by a hash, and every fifth is held out.  So both sides get the same
    share of each kind of person, and the split depends on the rows alone, not on
    their order or partitioning.  ``person`` must hold no nulls.
    """
    keyed = rows.withColumn("_person", person.cast("string"))
    persons = keyed.groupBy("_person").agg(F.coalesce(F.sum(label), F.lit(0)).alias("_ones"), F.count(label).alias("_labelled"), F.count("*").alias("_rows"))
    order = [F.col("_ones"), F.col("_labelled"), F.col("_rows"), unit_hash("_person", seed), F.col("_person")]
    placed = ranked_in_groups(persons.withColumn("_all", F.lit(1)), "_all", order, "_place")
    split = F.when(F.col("_place") % ONE_IN == ONE_IN // 2 + 1, F.lit("valid")).otherwise(F.lit("train"))
    return keyed.join(placed.select("_person", split.alias("split")), "_person").drop("_person")
