"""Training jobs: fit the preparation and the forest, evaluate, publish.

The forest is fitted on training records only.  Training rows are sorted
by key within their partitions before fitting, so the bootstrap samples,
and therefore the trees, are the same whenever the seed and the input are.
Evaluation is a single aggregation over training and validation rows
together (no join, no second pass for the baseline).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.forest import SEED, describe_trees, forest
from tabforge.plans.preparation import Preparation

#: Narrow training rows in a partition, whatever the session's shuffle settings.
ROWS_PER_PARTITION = 25_000


@dataclass
class FittedModel:
    """A fitted pipeline (preparation + forest) with the rows it was fitted on."""

    model: PipelineModel
    forest: RandomForestRegressionModel
    preparation: Preparation
    prepared: DataFrame

    @property
    def key(self) -> str:
        return self.preparation.key

    def train_rows(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "train")

    def valid_rows(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "valid")

    def scored_splits(self) -> DataFrame:
        """``(split, label, prediction)``: validation rows scored, training rows with a null prediction."""
        train = self.train_rows().select("split", "label", F.lit(None).cast("double").alias("prediction"))
        valid = self.forest.transform(self.valid_rows()).select("split", "label", "prediction")
        return train.unionByName(valid)

    def metrics(self) -> DataFrame:
        """One row: ``n_train, n_valid, train_mean, baseline_rmse, rmse``."""
        return split_metrics(self.scored_splits())

    def trees(self) -> list[tuple[int, int, int, int]]:
        return describe_trees(self.forest)

    def release(self) -> None:
        self.prepared.unpersist()
        self.preparation.release()


def in_fixed_order(rows: DataFrame, key: str) -> DataFrame:
    """Partitions and places that follow from the rows alone, as bootstrap samples are drawn by both."""
    return rows.repartition(1 + rows.count() // ROWS_PER_PARTITION, key).sortWithinPartitions(key)


def fit_model(
    prep: Preparation,
    seed: int = SEED,
    num_trees: int = 10,
    max_depth: int = 5,
) -> FittedModel:
    """Fit the forest on the prepared training records of ``prep``."""
    return next(fit_depths(prep, (max_depth,), seed, num_trees))


def fit_depths(prep: Preparation, depths: Sequence[int], seed: int = SEED, num_trees: int = 10) -> Iterator[FittedModel]:
    """Forests of several depths, one after another, each as :func:`fit_model` gives it.

    The records are prepared and put in order once for all of them, so only the
    last one is to be released.
    """
    prepared = prep.prepared().persist(StorageLevel.MEMORY_AND_DISK)
    train = in_fixed_order(prepared.where(F.col("split") == "train"), prep.key)
    for depth in depths:
        fitted = forest(max_bins=prep.max_bins, seed=seed, num_trees=num_trees, max_depth=depth).fit(train)
        yield FittedModel(model=PipelineModel([*prep.stages, fitted]), forest=fitted, preparation=prep, prepared=prepared)


def split_metrics(scored: DataFrame) -> DataFrame:
    """Baseline and model error from ``(split, label, prediction)`` in one pass.

    ``baseline_rmse`` predicts the training mean for every validation row:
    with ``m`` that mean, ``sum((y - m)^2) = S2 - 2 m S1 + n m^2`` over the
    validation rows, so both errors come from one aggregation.  Fails when
    either split is empty or a label is null.
    """
    is_train = F.col("split") == "train"
    is_valid = F.col("split") == "valid"
    y = F.col("label").cast("double")
    agg = scored.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(F.col("label").isNull()).alias("_null"),
        F.sum(F.when(is_train, y)).alias("_t1"),
        F.sum(F.when(is_valid, y)).alias("_v1"),
        F.sum(F.when(is_valid, y * y)).alias("_v2"),
        F.sum(F.when(is_valid, F.pow(y - F.col("prediction"), 2))).alias("_se"),
    )
    mean = F.col("_t1") / F.col("n_train")
    base_sse = F.col("_v2") - 2 * mean * F.col("_v1") + F.col("n_valid") * mean * mean
    guard = (
        F.when(F.col("n_train") == 0, F.raise_error(F.lit("no training rows")))
        .when(F.col("n_valid") == 0, F.raise_error(F.lit("no validation rows")))
        .when(F.col("_null") > 0, F.raise_error(F.lit("null label")))
    )
    return agg.select(
        "n_train",
        "n_valid",
        F.coalesce(guard.cast("double"), mean).alias("train_mean"),
        F.sqrt(F.greatest(base_sse, F.lit(0.0)) / F.col("n_valid")).alias("baseline_rmse"),
        F.sqrt(F.col("_se") / F.col("n_valid")).alias("rmse"),
    )
