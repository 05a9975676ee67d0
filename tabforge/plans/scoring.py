"""Scoring jobs: saved models applied to tables of rows to score.

Whether a row can be scored is decided before the model runs, from the
dictionaries and vocabulary stored in the model itself.  The model is
applied to every row in one pass (its indexer and assembler keep invalid
values rather than failing), and the score of a blocked row is masked to
null.  Scoring is a chain of projections: no shuffle, no Python worker.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.features import features_array
from tabforge.operators.forest import describe_trees
from tabforge.operators.persistence import find_stages
from tabforge.operators.stages import DictionaryEncoder, DropColumns, dictionary_encoders
from tabforge.operators.usability import blocking
from tabforge.operators.vocabulary import labels_of
from tabforge.plans import duckdb_sql as _sql
from tabforge.plans.models import ensure_staff_model
from tabforge.plans.staff_reports import check_scoring_schema, staff_preparation
from tabforge.plans.training import fit_model
from tabforge.session import fresh_name, work_dir
from tabforge.sources.tables import read_codes, rows_to_score, staff_records
from tabforge.spec import ATTRITION, TableSpec

OK = "ok"
UNSCORABLE = "unscorable"


def model_codes(model: PipelineModel) -> dict[str, dict[str, int]]:
    """The dictionaries stored in a fitted pipeline's encoder stages."""
    out = {}
    for stage in model.stages:
        if isinstance(stage, DictionaryEncoder):
            out.update(stage.codes())
        elif isinstance(stage, PipelineModel):
            out.update(model_codes(stage))
    return out


def model_labels(model: PipelineModel, spec: TableSpec = ATTRITION) -> dict[str, list[str]]:
    """The vocabulary stored in a fitted pipeline's indexer stages."""
    return labels_of(find_stages(model, StringIndexerModel))


def score_rows(
    model: PipelineModel,
    rows: DataFrame,
    key: str = "row_id",
    keep: tuple[str, ...] = (),
    spec: TableSpec = ATTRITION,
) -> DataFrame:
    """``(key, *keep, status, prediction)`` for every row.

    ``status`` is ``ok`` or ``unscorable``; the prediction of an unscorable
    row is null.  The schema is checked before anything runs.
    """
    check_scoring_schema(rows.schema, spec)
    block = blocking(spec, model_codes(model), model_labels(model, spec))
    flagged = rows.withColumn("_block", block)
    scored = model.transform(flagged)
    ok = F.col("_block").isNull()
    return scored.select(
        key,
        *keep,
        F.when(ok, F.lit(OK)).otherwise(F.lit(UNSCORABLE)).alias("status"),
        F.when(ok, F.col("prediction")).alias("prediction"),
    )


def write_keyed(df: DataFrame, path: str) -> None:
    """Write a keyed result table (a new folder per run)."""
    df.write.mode("errorifexists").parquet(path)


def score_staff_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every row to score with the published model; written as a table keyed by ``row_id``."""
    store = ensure_staff_model(spark, root)
    model = store.load()
    scored = score_rows(model, rows_to_score(spark, root), "row_id", ("batch_id",))
    out = work_dir(spark, "scores", fresh_name("staff"))
    write_keyed(scored, out)
    return spark.read.parquet(out)


def prepare_scoring_features(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """``(row_id, features)`` of scorable rows, with the training dictionaries and vocabulary."""
    prep = staff_preparation(spark, root, spec)
    rows = rows_to_score(spark, root)
    scorable = rows.where(prep.full_block().isNull())
    return prep.model.transform(scorable).select("row_id", features_array().alias("features"))


def unscorable_rows(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Rows to score that cannot be scored, with the first blocking column and the reason."""
    prep = staff_preparation(spark, root, spec)
    block = prep.full_block()
    return (
        rows_to_score(spark, root)
        .select("row_id", "batch_id", block.alias("b"))
        .where(F.col("b").isNotNull())
        .select("row_id", "batch_id", F.col("b.column").alias("blocking_column"), F.col("b.reason").alias("reason"))
    )


def batch_scoring_summary(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Per submission batch: rows, scorable rows and rows blocked by each reason."""
    prep = staff_preparation(spark, root, spec)
    reason = prep.full_block().getField("reason")
    return (
        rows_to_score(spark, root)
        .select("batch_id", "submitted_at", reason.alias("reason"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("reason").isNull()).alias("n_scorable"),
            F.count_if(F.col("reason") == "null").alias("n_null"),
            F.count_if(F.col("reason") == "unknown_code").alias("n_unknown_code"),
            F.count_if(F.col("reason") == "unseen_category").alias("n_unseen"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
    )


def score_with_bare_forest(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Features prepared from the training dictionaries and vocabulary, scored by the bare saved forest."""
    store = ensure_staff_model(spark, root)
    forest = store.load_forest()
    prep = staff_preparation(spark, root, spec)
    rows = rows_to_score(spark, root)
    prepared = prep.model.transform(rows.where(prep.full_block().isNull()))
    return forest.transform(prepared).select("row_id", "prediction")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the attrition forest on training records and describe its trees."""
    prep = staff_preparation(spark, root).cache_records()
    fitted = fit_model(prep)
    rows = describe_trees(fitted.forest)
    fitted.release()
    return spark.createDataFrame(rows, "tree int, depth int, n_nodes int, n_leaves int")


def forest_feature_importance(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Share of the forest's variance reduction credited to each feature slot.

    One row per slot: its source column, role and importance (non-negative,
    summing to 1 over the slots), fitted exactly as :func:`fit_forest`.  A
    column that never varies among training records is never split on and
    gets 0.
    """
    prep = staff_preparation(spark, root, spec).cache_records()
    fitted = fit_model(prep)
    weights = fitted.forest.featureImportances.toArray()
    fitted.release()
    rows = [(i, c, spec.role(c), float(weights[i])) for i, c in enumerate(spec.slot_columns)]
    return spark.createDataFrame(rows, "slot int, column_name string, role string, importance double")


def holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Validation error of the fitted forest beside the constant-mean baseline."""
    prep = staff_preparation(spark, root).cache_records()
    fitted = fit_model(prep)
    m = fitted.metrics().first()
    fitted.release()
    return spark.createDataFrame([(m["n_valid"], m["rmse"], m["baseline_rmse"])], "n_valid bigint, rmse double, baseline_rmse double")


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Error on validation records of always predicting the training mean."""
    from tabforge.plans.training import split_metrics

    prepared = staff_preparation(spark, root).prepared()
    scored = prepared.select("split", "label", F.lit(None).cast("double").alias("prediction"))
    return split_metrics(scored).select("n_train", "n_valid", "train_mean", F.col("baseline_rmse").alias("rmse"))


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the in-memory model and of the same model saved and loaded in a new session."""
    prep = staff_preparation(spark, root).cache_records()
    fitted = fit_model(prep)
    path = work_dir(spark, "models", fresh_name("roundtrip"))
    fitted.model.write().save(path)
    fitted.release()
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    rows = rows_to_score(spark, root)
    scorable = rows.where(prep.full_block().isNull())
    # The encoders rewrite columns in place, so the raw values ride along
    # under other names and are restored for the second model.
    raw = [F.col(c).alias(f"_raw_{i}") for i, c in enumerate(rows.columns)]
    before = fitted.model.transform(scorable.select("*", *raw))
    restored = before.select(
        F.col("prediction").alias("before"), *[F.col(f"_raw_{i}").alias(c) for i, c in enumerate(rows.columns)]
    )
    after = reloaded.transform(restored)
    return after.select("row_id", "before", F.col("prediction").alias("after"))


def encoder_stage_roundtrip(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Drop and dictionary stages saved alone, reloaded in a new session, applied to the records."""
    codes = read_codes(spark, root, spec)
    stages = [DropColumns(columns=list(spec.ignored)), *dictionary_encoders(codes, spec.dictionary)]
    path = work_dir(spark, "stages", fresh_name("encoders"))
    PipelineModel(stages).write().save(path)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    records = staff_records(spark, root, ["record_id", *spec.ignored, *spec.dictionary])
    return reloaded.transform(records).select("record_id", *spec.dictionary)


# -- DuckDB statements of the results above ----------------------------------

UNSCORABLE_SQL = _sql.scoring_sql("SELECT row_id, batch_id, blocking_column, reason FROM checked WHERE reason IS NOT NULL")

BATCH_BLOCKING_COUNTS_SQL = _sql.scoring_sql(
    """SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE reason IS NULL) AS n_scorable,
       count(*) FILTER (WHERE reason = 'null') AS n_null,
       count(*) FILTER (WHERE reason = 'unknown_code') AS n_unknown_code,
       count(*) FILTER (WHERE reason = 'unseen_category') AS n_unseen,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM checked GROUP BY batch_id"""
)

SCORING_FEATURES_SQL = _sql.scoring_sql(
    "SELECT row_id, [" + ", ".join(_sql.slot_values()) + "]::DOUBLE[] AS features FROM checked WHERE reason IS NULL"
)


MEAN_BASELINE_SQL = _sql.staff_sql(
    f"""SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'valid') AS n_valid,
       avg(label) FILTER (WHERE split = 'train') AS train_mean,
       sqrt(avg(power(label - (SELECT avg(label) FROM usable WHERE split = 'train'), 2)) FILTER (WHERE split = 'valid')) AS rmse
FROM (SELECT u.* FROM usable u {" ".join(f"JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = u.{c}" for c in _sql.INDEXED)})"""
)
