"""Category vocabularies learned from training rows.

The counts are one distributed aggregation over all indexed columns at
once (the columns are stacked into ``(column_name, category)`` pairs, so
the table is scanned once, and partial aggregation collapses a hot
category on the map side).  Ranks follow the count, most frequent first,
ties by code point order, from 0.0.

The ranked vocabulary becomes a ``StringIndexerModel``: a model has to
hold its labels, so the vocabulary is collected to the driver, after its
size is checked against ``max_categories``.  A column with more categories
gets a :class:`StoredVocabulary`, a table that rows are joined with.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.ranking import ranked_in_groups
from tabforge.spec import TableSpec

# Above this many categories in one column a vocabulary no longer fits a
# tree model's bins; fitting stops with an error instead of collecting it.
MAX_CATEGORIES = 100_000


def stacked_categories(
    df: DataFrame, columns: list[str], name_col: str = "column_name", value_col: str = "category", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (input row, column) with the column's name and value, after the ``keep`` columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def category_counts(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, column_name, category, n_records)`` over non-null values."""
    return (
        stacked_categories(df, columns, keep=keep)
        .where(F.col("category").isNotNull())
        .groupBy(*keep, "column_name", "category")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Adds ``idx``: rank by ``n_records`` descending, ties by category, from 0."""
    w = Window.partitionBy("column_name").orderBy(F.col("n_records").desc(), F.col("category").asc())
    return counts.select(
        "column_name",
        "category",
        (F.row_number().over(w) - 1).cast("double").alias("idx"),
        "n_records",
    )


def vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, category, idx, n_records)`` learned from ``df``."""
    return rank_vocabulary(category_counts(df, columns))


def collect_labels(vocab: DataFrame, columns: list[str], max_categories: int = MAX_CATEGORIES) -> dict[str, list[str]]:
    """Labels of each column in index order, in one job.

    At most ``max_categories + 1`` ranks per column reach the driver; a
    column that has more than ``max_categories`` categories is an error.
    """
    rows = vocab.where(F.col("idx") <= float(max_categories)).select("column_name", "category", "idx").collect()
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["idx"])):
        labels.setdefault(r["column_name"], []).append(r["category"])
    too_big = [c for c, v in labels.items() if len(v) > max_categories]
    if too_big:
        raise ValueError(f"more than {max_categories} categories in {too_big}")
    return labels


def indexer_from_labels(
    labels: dict[str, list[str]], spec: TableSpec, handle_invalid: str = "keep"
) -> list[StringIndexerModel]:
    """Fitted indexers, one per indexed column, writing ``<column>_Idx``.

    ``keep`` gives null and unseen values the index ``len(labels)`` of their
    own column; ``skip`` drops such rows; ``error`` fails on them.  One
    model per column keeps each column's extra bucket and its nominal
    metadata exact (a multi-column model does not size them per column).
    """
    return [
        StringIndexerModel.from_labels(
            labels.get(c, []), inputCol=c, outputCol=spec.index_col(c), handleInvalid=handle_invalid
        )
        for c in spec.indexed
    ]


def labels_of(models: list[StringIndexerModel]) -> dict[str, list[str]]:
    """The vocabulary held by fitted single-column indexers, per input column."""
    return {m.getInputCol(): list(m.labels) for m in models}


class StoredVocabulary:
    """The vocabulary of one column as a table in ``folder``, with no limit on its size.

    Indexes are those of :func:`rank_vocabulary`, but ranked by many tasks, and rows
    are indexed by a join, so no task and no model holds all categories.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = spark.read.schema("category string, idx double, n_records long").parquet(folder)

    @classmethod
    def learn(cls, rows: DataFrame, column: str, folder: str) -> StoredVocabulary:
        """Count the values of ``column`` and write them, ranked, to the new ``folder``."""
        ranked = ranked_in_groups(category_counts(rows, [column]), "column_name", [F.col("n_records").desc(), F.col("category").asc()], "place")
        ranked.select("category", (F.col("place") - 1).cast("double").alias("idx"), "n_records").write.parquet(folder)
        return cls(rows.sparkSession, folder)

    def index(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """``rows`` with ``output``, the index of ``column``; null and unseen values get the vocabulary's size."""
        found = self.table.select(F.col("category").alias("_category"), F.col("idx").alias("_idx"))
        joined = rows.join(found, rows[column].cast("string") == F.col("_category"), "left")
        return joined.select(*(rows[name] for name in rows.columns if name != output), F.coalesce("_idx", F.lit(float(self.table.count()))).alias(output))
