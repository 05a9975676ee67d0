"""Connected components of a table of links, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import shared_dir


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest id it reaches, for each linked id.

    Each pass hangs larger neighbours below the smallest one, first from every
    node's view, then from the larger end of every link, until only stars are
    left.  Ids may be of any type that has an order.  Passes grow with the logarithm of the longest path.  Links to a null
    id or to itself are ignored; ids without links are not in the result.
    """
    shared_dir(links.sparkSession)
    found = links.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("component")
    ).where(f"`{first}` <> `{second}`")
    found, before = found.distinct().checkpoint(), None
    while (now := _fingerprint(found)) != before:
        before = now
        found = _smaller_ends(_larger_neighbours(found)).distinct().checkpoint()
    return found


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first())


def _larger_neighbours(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node"))
    least = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("root"))
    return (
        both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("root").alias("component"))
    ).distinct()


def _smaller_ends(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("component").alias("root"))
    moved = links.join(least, "node").where("component <> root").select(F.col("component").alias("node"), F.col("root").alias("component"))
    return least.select("node", F.col("root").alias("component")).union(moved)
