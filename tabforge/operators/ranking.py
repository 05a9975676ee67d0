"""Exact ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import shared_dir


def ranked_in_groups(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, their place from 1 in their group by ``order``.

    Rows are dealt out by ranges of group and order, so a group that holds most
    of the table spreads over many tasks.  A row's place is its place in its
    range, after the sizes of the group's earlier ranges.  Rows without a group
    are left out; those that ``order`` cannot tell apart follow in any order.
    """
    shared_dir(rows.sparkSession)
    # Ranges come from a sample, so they are fixed before anything counts them.
    dealt = rows.where(F.col(group).isNotNull()).repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_range").agg(F.count("*").alias("_size"))
    offsets = sizes.select(group, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = dealt.withColumn("_place", inside).join(offsets, [group, "_range"])
    return placed.select(*rows.columns, (F.col("_before") + F.col("_place")).alias(name))
