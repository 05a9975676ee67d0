"""A forest on one categorical column, with closed-form answers.

With no bootstrap, every feature at every node and one unordered
categorical feature, a fitted regression tree has a closed form: at depth
1 it is the best cut of the categories ordered by mean label, and deep
enough it predicts each category's mean label.  These jobs fit the real
trainer on Department alone, so training, saving, loading, scoring and
serving can each be checked exactly.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.features import assembler
from tabforge.operators.forest import exact_forest
from tabforge.operators.persistence import ModelStore
from tabforge.plans import duckdb_sql as _sql
from tabforge.plans.models import staff_store
from tabforge.plans.preparation import Preparation
from tabforge.plans.staff_reports import staff_preparation
from tabforge.sources.tables import rows_to_score

COLUMN = "Department"


def category_model(prep: Preparation, depth: int, column: str = COLUMN) -> PipelineModel:
    """Indexer, assembler and exact forest on ``column``, fitted on training records."""
    labels = prep.labels[column]
    indexer = StringIndexerModel.from_labels(
        labels, inputCol=column, outputCol=prep.spec.index_col(column), handleInvalid="keep"
    )
    vec = assembler(prep.spec, "features", [prep.spec.index_col(column)])
    train = prep.training_records.select(column, "label", prep.key).sortWithinPartitions(prep.key)
    prepared = vec.transform(indexer.transform(train))
    fitted = exact_forest(max_depth=depth, max_bins=max(32, len(labels) + 1)).fit(prepared)
    return PipelineModel([indexer, vec, fitted])


def category_predictions(prep: Preparation, model: PipelineModel, column: str = COLUMN) -> DataFrame:
    """``(category, n_records, prediction)`` for each category of the training records."""
    vocab = prep.vocabulary.where(F.col("column_name") == column).select(F.col("category").alias(column), "n_records")
    return model.transform(vocab).select(F.col(column).alias("category"), "n_records", "prediction")


def category_mean_forest(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 exact forest on Department: each category's mean training label."""
    prep = staff_preparation(spark, root)
    return category_predictions(prep, category_model(prep, 5))


def depth1_forest_split(spark: SparkSession, root: str) -> DataFrame:
    """Depth-1 exact forest on Department: the mean label of each category's side of the best cut."""
    prep = staff_preparation(spark, root)
    preds = category_predictions(prep, category_model(prep, 1))
    return preds.select("category", F.round("prediction", 6).alias("prediction"))


def category_store(spark: SparkSession, root: str) -> ModelStore:
    return staff_store(spark, root, kind="department-mean")


def ensure_category_model(spark: SparkSession, root: str) -> ModelStore:
    """The store of the Department-only model, trained and published when empty."""
    store = category_store(spark, root)
    if store.current() is None:
        prep = staff_preparation(spark, root)
        store.publish(category_model(prep, 5), {"column": COLUMN, "depth": 5})
    return store


def category_scores(model: PipelineModel, rows: DataFrame, key: str, keep: tuple[str, ...] = (), column: str = COLUMN) -> DataFrame:
    """``(key, *keep, status, prediction)``: ``ok`` when the category is in the model's vocabulary."""
    indexer = model.stages[0]
    labels = list(indexer.labels)
    ok = F.col(column).isNotNull() & F.col(column).isin(labels) if labels else F.lit(False)
    scored = model.transform(rows.withColumn("_ok", ok))
    return scored.select(
        key,
        *keep,
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("unscorable")).alias("status"),
        F.when(F.col("_ok"), F.col("prediction")).alias("prediction"),
    )


def score_category_mean_model(spark: SparkSession, root: str) -> DataFrame:
    """Every row to score, scored by the Department-only model loaded in a new session."""
    store = ensure_category_model(spark, root)
    other = spark.newSession()
    model = PipelineModel.read().session(other).load(store.model_path(store.current()))
    return category_scores(model, rows_to_score(spark, root), "row_id")


def rmse_of_category_means(spark: SparkSession, root: str) -> DataFrame:
    """Error of the Department-only forest on usable validation records."""
    prep = staff_preparation(spark, root)
    model = category_model(prep, 5)
    valid = prep.labelled.where(prep.usable() & (F.col("split") == "valid")).select(prep.key, COLUMN, "label")
    scored = category_scores(model, valid, prep.key, ("label",))
    ok = F.col("status") == "ok"
    agg = scored.agg(
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_unseen"),
        F.avg(F.when(ok, F.pow(F.col("label") - F.col("prediction"), 2))).alias("_mse"),
    )
    return agg.select("n_scored", "n_unseen", F.sqrt("_mse").alias("rmse"))


# -- DuckDB statements of the results above ----------------------------------

_MEANS = "means AS (SELECT Department AS category, count(*) AS n_records, avg(label) AS prediction FROM usable WHERE split = 'train' GROUP BY Department)"

CATEGORY_MEANS_SQL = _sql.staff_sql("SELECT category, n_records, prediction FROM (SELECT Department AS category, count(*) AS n_records, avg(label) AS prediction FROM usable WHERE split = 'train' GROUP BY Department)")

BEST_CUT_SQL = f"""WITH {_sql.STAFF_CTES},
g AS (SELECT Department AS k, count(*) AS n, sum(label) AS y FROM usable WHERE split = 'train' GROUP BY 1),
c AS (
  SELECT k, y / n AS m, sum(n) OVER w AS ln, sum(y) OVER w AS ly, sum(n) OVER () AS tn, sum(y) OVER () AS ty
  FROM g WINDOW w AS (ORDER BY y / n, k)
),
b AS (SELECT * FROM c WHERE ln < tn ORDER BY ly * ly / ln + (ty - ly) * (ty - ly) / (tn - ln) DESC LIMIT 1)
SELECT c.k AS category,
       round(CASE WHEN c.m <= b.m THEN b.ly / b.ln ELSE (b.ty - b.ly) / (b.tn - b.ln) END, 6) AS prediction
FROM c, b"""

CATEGORY_MEAN_SCORES_SQL = f"""WITH {_sql.STAFF_CTES},
{_MEANS}
SELECT s.row_id, CASE WHEN m.category IS NULL THEN 'unscorable' ELSE 'ok' END AS status, m.prediction
FROM staff_to_score s LEFT JOIN means m ON m.category = s.Department"""

CATEGORY_MEAN_ERROR_SQL = f"""WITH {_sql.STAFF_CTES},
{_MEANS}
SELECT count(m.category) AS n_scored, count(*) - count(m.category) AS n_unseen,
       sqrt(avg(power(u.label - m.prediction, 2))) AS rmse
FROM usable u LEFT JOIN means m ON m.category = u.Department
WHERE u.split = 'valid'"""
