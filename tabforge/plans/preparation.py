"""Preparing labelled records for training and rows for scoring.

:class:`Preparation` is built once per job from a labelled table.  It adds
the label, the keyed split and the first blocking column to every record,
learns the category vocabulary from usable training records only, and
turns that into the fitted stage list that training and scoring share.
Nothing here refits on the rows being scored: a row's vector depends only
on the row and the training vocabulary.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.hashing import keyed_split_col
from tabforge.operators.features import features_array, max_bins_for, preparation_stages
from tabforge.operators.usability import blocking, label_col
from tabforge.operators.vocabulary import MAX_CATEGORIES, collect_labels, indexer_from_labels, vocabulary
from tabforge.sources.tables import distinct_copies
from tabforge.spec import ATTRITION, TableSpec

UNLABELLED = "unlabelled"


class Preparation:
    """Labels, split, usability, vocabulary and stages of one labelled table.

    ``table`` must hold one row per ``key``, or, if it is ``repeated``, whole
    copies of rows besides.
    """

    def __init__(
        self,
        table: DataFrame,
        codes: dict[str, dict[str, int]],
        spec: TableSpec = ATTRITION,
        key: str = "record_id",
        seed: int = 42,
        train_fraction: float = 0.8,
        max_categories: int = MAX_CATEGORIES,
        repeated: bool = False,
    ):
        self.spec = spec
        self.codes = codes
        self.key = key
        self.seed = seed
        self.train_fraction = train_fraction
        self.max_categories = max_categories
        self.table = table
        self.repeated = repeated
        self.records = distinct_copies(table) if repeated else table
        self._persisted: list[DataFrame] = []

    # -- record level ---------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        """Every record with ``label``, ``split`` and ``block`` (null when usable)."""
        return self._judged(self.records)

    def _judged(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "*",
            label_col(self.spec, self.codes).alias("label"),
            keyed_split_col(F.col(self.key), self.train_fraction, self.seed).alias("split"),
            blocking(self.spec, self.codes).alias("block"),
        )

    def usable(self) -> Column:
        return F.col("label").isNotNull() & F.col("block").isNull()

    def cache_records(self) -> "Preparation":
        """Keep the labelled records for the several passes of a training job."""
        self.__dict__["labelled"] = self.labelled.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(self.labelled)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def training_records(self) -> DataFrame:
        """Usable records of the training split; only these shape the vocabulary."""
        return self.labelled.where(self._trains())

    def _trains(self) -> Column:
        return self.usable() & (F.col("split") == "train")

    # -- vocabulary -----------------------------------------------------
    @cached_property
    def vocabulary(self) -> DataFrame:
        """``(column_name, category, idx, n_records)`` from training records."""
        columns = list(self.spec.indexed)
        if self._persisted or not self.repeated:
            return vocabulary(self.training_records, columns)
        # Copies are judged alike, so only the key and the categories need to be shuffled.
        return vocabulary(distinct_copies(self._judged(self.table).where(self._trains()).select(self.key, *columns)), columns)

    @cached_property
    def labels(self) -> dict[str, list[str]]:
        return collect_labels(self.vocabulary, list(self.spec.indexed), self.max_categories)

    def indexer(self, handle_invalid: str = "keep"):
        return indexer_from_labels(self.labels, self.spec, handle_invalid)

    @cached_property
    def stages(self) -> list:
        return preparation_stages(self.spec, self.codes, self.indexer("keep"))

    @cached_property
    def model(self) -> PipelineModel:
        """The fitted preparation as one pipeline model (no forest)."""
        return PipelineModel(self.stages)

    @property
    def max_bins(self) -> int:
        return max_bins_for(self.labels)

    def full_block(self) -> Column:
        """First blocking column, the vocabulary included."""
        return blocking(self.spec, self.codes, self.labels)

    # -- outcomes -------------------------------------------------------
    @cached_property
    def outcome(self) -> DataFrame:
        """Every record with ``status``: its split when prepared, else ``quarantined``,
        plus ``reason`` and ``blocking_column`` for quarantined records."""
        block = self.full_block()
        reason = F.when(F.col("label").isNull(), F.lit(UNLABELLED)).otherwise(block.getField("reason"))
        column = F.when(F.col("label").isNull(), F.lit(self.spec.target)).otherwise(block.getField("column"))
        out = self.labelled.select(
            "*",
            reason.alias("reason"),
            column.alias("blocking_column"),
        ).withColumn("status", F.when(F.col("reason").isNull(), F.col("split")).otherwise(F.lit("quarantined")))
        # Records come out of a generator, so filters on the outcome stay
        # above it rather than being rewritten into copies of the row check.
        return out.select(F.inline(F.array(F.struct(*out.columns))))

    def quarantine(self) -> DataFrame:
        """``(key, split, reason, blocking_column)`` of records left out."""
        return self.outcome.where(F.col("status") == "quarantined").select(self.key, "split", "reason", "blocking_column")

    def prepared(self) -> DataFrame:
        """``(key, split, features, label)`` of usable records in the vocabulary."""
        rows = self.outcome.where(F.col("reason").isNull()).drop("block", "reason", "blocking_column", "status")
        return self.model.transform(rows).select(self.key, "split", "features", "label")

    def prepared_arrays(self) -> DataFrame:
        return self.prepared().select(self.key, "split", features_array().alias("features"), "label")
