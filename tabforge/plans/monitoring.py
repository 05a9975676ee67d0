"""Reports on the published attrition model: who is at risk, whether what is
sent for scoring drifts, and whether scores match what happened later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.ranking import ranked_in_groups
from tabforge.plans.models import ensure_staff_model
from tabforge.plans.scoring import OK, UNSCORABLE, score_rows
from tabforge.sources.tables import read_table, rows_to_score, utc_day


def scored_staff(spark: SparkSession, root: str, *keep: str) -> tuple[DataFrame, float]:
    """Scores of all rows to score, with the columns ``keep``, and the mean
    label of the records that the model was trained on."""
    store = ensure_staff_model(spark, root)
    version = store.current()
    return score_rows(store.load(version), rows_to_score(spark, root), "row_id", keep), store.info(version)["train_mean"]


def rank_staff_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """Employees of each department by attrition score, highest first.

    An employee submitted more than once counts with the latest scored row.
    """
    scored, _ = scored_staff(spark, root, "EmployeeNumber", "Department", "submitted_at")
    last = F.max(F.struct("submitted_at", "row_id", "Department", "prediction")).alias("last")
    latest = scored.where(F.col("status") == OK).groupBy("EmployeeNumber").agg(last)
    staff = latest.select("EmployeeNumber", "last.row_id", "last.Department", "last.prediction")
    return ranked_in_groups(staff, "Department", [F.desc("prediction"), F.asc("EmployeeNumber")], "risk_rank")


def score_drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and share of blocked rows of each batch, beside the label rate in training."""
    scored, train_mean = scored_staff(spark, root, "batch_id")
    return scored.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("prediction").alias("mean_score"),
        F.avg((F.col("status") == UNSCORABLE).cast("int")).alias("blocked_share"),
        F.lit(train_mean).alias("train_label_rate"),
    )


def live_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Scores compared with the attrition observed later, by month of submission.

    The latest observation of a row counts; one that is neither Yes nor No says
    nothing about the row.
    """
    scored, train_mean = scored_staff(spark, root, "submitted_at")
    observed = (
        read_table(spark, root, "staff_outcomes")
        .groupBy("row_id")
        .agg(F.max_by("Attrition", "observed_at").alias("seen"))
        .select("row_id", F.expr("CASE seen WHEN 'Yes' THEN 1.0D WHEN 'No' THEN 0.0D END").alias("seen"))
    )
    day = utc_day("submitted_at")
    rows = scored.join(observed, "row_id", "left").select(
        F.format_string("%04d%02d", F.year(day), F.month(day)).alias("submitted_month"),
        "status",
        "prediction",
        F.when(F.col("status") == OK, F.col("seen")).alias("outcome"),
    )
    return rows.groupBy("submitted_month").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("status") == OK).alias("n_scored"),
        F.count("outcome").alias("n_observed"),
        F.avg("outcome").alias("positive_rate"),
        F.sqrt(F.avg(F.pow(F.col("outcome") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("outcome") - F.lit(train_mean), 2))).alias("baseline_rmse"),
    )
