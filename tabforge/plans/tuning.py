"""Choosing the forest's depth, and training from a saved recipe."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.hashing import hash_number
from tabforge.operators.features import assembler, encoding_stages
from tabforge.operators.forest import forest
from tabforge.plans.models import staff_store, train_and_publish
from tabforge.plans.preparation import Preparation
from tabforge.plans.scoring import OK, score_rows
from tabforge.plans.staff_reports import staff_preparation
from tabforge.plans.training import fit_depths, in_fixed_order
from tabforge.session import fresh_name, work_dir
from tabforge.spec import TableSpec

DEPTHS = (3, 5, 8)
FOLDS = 3


def tune_forest_depth(spark: SparkSession, root: str) -> DataFrame:
    """Errors of forests of several depths under cross-validation, and the depth chosen.

    Only training records take part.  Each fold is scored by models whose
    vocabulary and trees come from the others; records with a category that
    those lack are left out.  A model of the chosen depth is then trained on all
    training records and published as a new version.
    """
    prep = staff_preparation(spark, root).cache_records()
    fold = hash_number(F.concat(F.lit("fold:"), F.col(prep.key).cast("string"))) % FOLDS
    records = prep.training_records.select(prep.key, "label", *prep.spec.names, fold.alias("fold"))
    sums = {depth: [0, 0.0, 0.0] for depth in DEPTHS}
    for number in range(FOLDS):
        others, held = records.where(F.col("fold") != number), records.where(F.col("fold") == number)
        mean = others.agg(F.avg("label")).first()[0]
        for depth, fitted in zip(DEPTHS, fit_depths(Preparation(others.drop("label", "fold"), prep.codes, prep.spec, prep.key), DEPTHS)):
            scored = score_rows(fitted.model, held, prep.key, ("label",), prep.spec).where(F.col("status") == OK)
            errors = scored.agg(F.count("*"), F.sum((F.col("label") - F.col("prediction")) ** 2), F.sum((F.col("label") - F.lit(mean)) ** 2)).first()
            sums[depth] = [total + (found or 0) for total, found in zip(sums[depth], errors)]
        fitted.release()
    if not sums[DEPTHS[0]][0]:
        raise ValueError("no training records to compare depths on")
    chosen = min(DEPTHS, key=lambda depth: (sums[depth][1], depth))
    best, _ = train_and_publish(prep, staff_store(spark, root, "tuned"), max_depth=chosen)
    best.release()
    rows = [(depth, n, (error / n) ** 0.5, (base / n) ** 0.5, depth == chosen) for depth, (n, error, base) in sums.items()]
    return spark.createDataFrame(rows, "max_depth int, n_scored bigint, rmse double, baseline_rmse double, chosen boolean")


def untrained_pipeline(spec: TableSpec, codes: dict[str, dict[str, int]], max_bins: int) -> Pipeline:
    """The recipe from raw records to scores: the preparation, a pipeline of its own, then the forest."""
    indexers = [StringIndexer(inputCol=c, outputCol=spec.index_col(c), handleInvalid="keep") for c in spec.indexed]
    preparation = Pipeline(stages=[*encoding_stages(spec, codes), *indexers, assembler(spec)])
    return Pipeline(stages=[preparation, forest(max_bins=max_bins)])


def refit_saved_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the validation records from a pipeline trained as built, and from
    the same one saved untrained, read back in a new session and trained there."""
    prep = staff_preparation(spark, root).cache_records()
    recipe = untrained_pipeline(prep.spec, prep.codes, prep.max_bins)
    path = work_dir(spark, "recipes", fresh_name("forest"))
    recipe.write().save(path)
    other = spark.newSession()
    reloaded = Pipeline.read().session(other).load(path)

    def trained(pipeline: Pipeline, source: Preparation):
        return pipeline.fit(in_fixed_order(source.training_records.drop("block", "split"), source.key))

    valid = prep.outcome.where(F.col("status") == "valid").select(prep.key, "label", *prep.spec.names)
    before = trained(recipe, prep).transform(valid).select(prep.key, "label", F.col("prediction").alias("original"))
    after = trained(reloaded, staff_preparation(other, root)).transform(valid).select(prep.key, F.col("prediction").alias("reloaded"))
    prep.release()
    return before.join(after, prep.key)
