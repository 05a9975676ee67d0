"""Training jobs that publish models, and the stores scoring jobs read.

A store is tied to its input tables: its folder name carries a digest of
the tables' paths, sizes and modification times, so a scoring job picks up
the model trained on exactly those tables, and trains one first when none
is published yet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.persistence import ModelStore
from tabforge.plans.preparation import Preparation
from tabforge.plans.staff_reports import staff_preparation
from tabforge.plans.training import FittedModel, fit_model
from tabforge.session import work_dir

STAFF_TABLES = ("staff_attrition", "code_maps")


def input_digest(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """Short digest of the tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        h.update(str(qualified).encode())
        it = fs.listFiles(qualified, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def staff_store(spark: SparkSession, root: str, kind: str = "forest") -> ModelStore:
    """The model store for models of ``kind`` trained on the staff tables under ``root``."""
    return ModelStore(spark, work_dir(spark, "models", f"{kind}-{input_digest(spark, root, STAFF_TABLES)}"))


def train_and_publish(prep: Preparation, store: ModelStore, seed: int = 42, max_depth: int = 5) -> tuple[FittedModel, dict]:
    """Fit, evaluate and publish a new version; returns the model and its metrics."""
    prep.cache_records()
    fitted = fit_model(prep, seed=seed, max_depth=max_depth)
    counts = prep.outcome.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("status") == "quarantined").alias("n_quarantined"),
    ).first()
    m = fitted.metrics().first()
    metrics = {
        "n_records": int(counts["n_records"]),
        "n_quarantined": int(counts["n_quarantined"]),
        "n_train": int(m["n_train"]),
        "n_valid": int(m["n_valid"]),
        "train_mean": float(m["train_mean"]),
        "rmse": float(m["rmse"]),
        "baseline_rmse": float(m["baseline_rmse"]),
    }
    metrics["version"] = store.publish(fitted.model, metrics)
    prep.quarantine().write.parquet(store.quarantine_path(metrics["version"]))
    return fitted, metrics


def train_on_staff_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole training run from the labelled table; publishes a new model version.

    Returns one row of metrics.
    """
    prep = staff_preparation(spark, root)
    fitted, m = train_and_publish(prep, staff_store(spark, root))
    fitted.release()
    return spark.createDataFrame(
        [(m["n_records"], m["n_quarantined"], m["n_train"], m["n_valid"], m["rmse"], m["baseline_rmse"])],
        "n_records bigint, n_quarantined bigint, n_train bigint, n_valid bigint, rmse double, baseline_rmse double",
    )


def ensure_staff_model(spark: SparkSession, root: str) -> ModelStore:
    """The staff model store, with a model trained first when none is published."""
    store = staff_store(spark, root)
    if store.current() is None:
        prep = staff_preparation(spark, root)
        fitted, _ = train_and_publish(prep, store)
        fitted.release()
    return store


def publish_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Train and publish a new version; list every published version afterwards.

    The new version becomes current only once it is completely written, so
    readers always find a complete model.
    """
    store = staff_store(spark, root)
    prep = staff_preparation(spark, root)
    fitted, _ = train_and_publish(prep, store)
    fitted.release()
    versions = store.versions()
    current = versions[-1] if versions else None
    rows = []
    for v in versions:
        info = store.info(v)
        rows.append((v, v == current, info.get("n_train"), info.get("n_valid"), info.get("rmse")))
    return spark.createDataFrame(rows, "version string, is_current boolean, n_train bigint, n_valid bigint, rmse double")
