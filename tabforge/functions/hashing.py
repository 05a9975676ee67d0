"""Reproducible keyed splitting.

A row's split depends only on its key: ``u`` is the first 8 hex digits of
``md5('<seed>:' || key)`` read as an unsigned integer and divided by 2^32.
Unlike ``randomSplit``, the result does not change with partitioning, row
order, repeated rows or the other rows of the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def hash_number(text: Column) -> Column:
    """The first 8 hex digits of the text's md5, read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(key: Column | str, seed: int = 42) -> Column:
    """A uniform value in [0, 1) computed from ``key`` alone."""
    k = F.col(key) if isinstance(key, str) else key
    return hash_number(F.concat(F.lit(f"{seed}:"), k.cast("string"))) / F.lit(TWO_POW_32)


def keyed_split_col(key: Column | str, train_fraction: float = 0.8, seed: int = 42) -> Column:
    """``'train'`` when the key's hash is below ``train_fraction``, else ``'valid'``."""
    return F.when(unit_hash(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("valid"))
