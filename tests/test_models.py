"""Training, evaluation, persistence and scoring laws on the sf0.001 and sf0.01 tables."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.operators.persistence import ModelStore
from tabforge.plans.category_mean import category_mean_forest, score_category_mean_model
from tabforge.plans.exports import csv_line_quarantine, read_attrition_csv, train_attrition_model
from tabforge.plans.models import ensure_staff_model, train_on_staff_table
from tabforge.plans.order_risk import order_risk_entry
from tabforge.plans.scoring import (
    encoder_stage_roundtrip,
    fit_forest,
    forest_feature_importance,
    holdout_rmse,
    save_and_reload_model,
    score_rows,
    score_staff_batch,
    score_with_bare_forest,
)
from tabforge.plans.staff_reports import encode_fixed_categories, staff_preparation
from tabforge.plans.training import fit_model
from tabforge.session import work_dir
from tabforge.sources.tables import read_codes, rows_to_score
from tabforge.spec import ATTRITION


def test_order_risk_learns_planted_rule(spark, sf0001):
    r = order_risk_entry(spark, sf0001).collect()[0]
    assert (r.n_train, r.n_valid) == (1189, 311)
    assert r.rmse < 0.5 * r.baseline_rmse


def test_forest_shape_and_reproducibility(spark, sf0001):
    a = fit_forest(spark, sf0001).orderBy("tree").collect()
    b = fit_forest(spark, sf0001).orderBy("tree").collect()
    assert a == b and len(a) == 10
    for t in a:
        assert 0 <= t.depth <= 5 and t.n_nodes == 2 * t.n_leaves - 1


def test_feature_importance_shares(spark, sf0001):
    rows = forest_feature_importance(spark, sf0001).orderBy("slot").collect()
    assert [r.column_name for r in rows] == ATTRITION.slot_columns
    assert all(r.importance >= 0.0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    # EmployeeCount is 1 on every record, so no tree can split on it.
    assert next(r.importance for r in rows if r.column_name == "EmployeeCount") == 0.0


def test_holdout_quality_band(spark, sf001):
    r = holdout_rmse(spark, sf001).collect()[0]
    assert r.n_valid >= 500
    assert 0.85 * r.baseline_rmse <= r.rmse <= 0.97 * r.baseline_rmse


def test_training_from_exports(spark, sf01):
    r = train_attrition_model(spark, sf01).collect()[0]
    assert r.n_lines == read_attrition_csv(spark, sf01).count()
    assert r.n_quarantined == csv_line_quarantine(spark, sf01).count()
    assert 0 < r.n_train + r.n_valid <= r.n_lines - r.n_quarantined
    assert r.n_valid >= 500
    assert 0.85 * r.baseline_rmse <= r.rmse <= 0.97 * r.baseline_rmse


def test_training_run_counts_add_up(spark, sf0001):
    r = train_on_staff_table(spark, sf0001).collect()[0]
    assert r.n_records == r.n_quarantined + r.n_train + r.n_valid


def test_scores_in_unit_interval_and_stable(spark, sf0001):
    first = {r.row_id: (r.status, r.prediction) for r in score_staff_batch(spark, sf0001).collect()}
    again = {r.row_id: (r.status, r.prediction) for r in score_staff_batch(spark, sf0001).collect()}
    assert first == again
    assert all(p is None or 0.0 <= p <= 1.0 for _, p in first.values())
    assert all((s == "ok") == (p is not None) for s, p in first.values())
    bare = {r.row_id: r.prediction for r in score_with_bare_forest(spark, sf0001).collect()}
    assert bare == {k: p for k, (s, p) in first.items() if s == "ok"}


def test_row_scores_alone_as_in_batch(spark, sf0001):
    model = ensure_staff_model(spark, sf0001).load()
    rows = rows_to_score(spark, sf0001)
    batch = {r.row_id: r.prediction for r in score_rows(model, rows).collect()}
    some = [r.row_id for r in rows.select("row_id").limit(5).collect()]
    for rid in some:
        alone = score_rows(model, rows.where(F.col("row_id") == rid)).collect()[0]
        assert alone.prediction == batch[rid]


def test_save_and_reload_keeps_predictions(spark, sf0001):
    rows = save_and_reload_model(spark, sf0001).collect()
    assert rows and all(r.before == r.after and 0.0 <= r.before <= 1.0 for r in rows)


def test_encoder_stages_round_trip(spark, sf0001):
    a = sorted(encoder_stage_roundtrip(spark, sf0001).collect())
    b = sorted(encode_fixed_categories(spark, sf0001).collect())
    assert a == b


def test_category_model_scores_are_category_means(spark, sf0001):
    means = {r.category: r.prediction for r in category_mean_forest(spark, sf0001).collect()}
    rows = rows_to_score(spark, sf0001).select("row_id", "Department").collect()
    dept = {r.row_id: r.Department for r in rows}
    for r in score_category_mean_model(spark, sf0001).collect():
        d = dept[r.row_id]
        if d in means:
            assert r.status == "ok" and abs(r.prediction - means[d]) < 1e-12
        else:
            assert r.status == "unscorable" and r.prediction is None


def test_publishing_keeps_previous_version(spark, sf0001):
    prep = staff_preparation(spark, sf0001)
    fitted = fit_model(prep)
    store = ModelStore(spark, work_dir(spark, "models", "publish-test"))
    v1 = store.publish(fitted.model, {"n": 1})
    assert store.current() == v1
    # A version folder without its marker (a save in progress) is never current.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{store.root}/v-99999999T999999999-unfinished/model")
    assert store.current() == v1
    v2 = store.publish(fitted.model, {"n": 2})
    assert store.versions() == [v1, v2] and store.current() == v2
    assert store.load(v1) is not None and store.info(v1) == {"n": 1}
    fitted.release()


def test_saved_model_loads_in_new_process(spark, sf0001, tmp_path):
    store = ensure_staff_model(spark, sf0001)
    path = store.model_path(store.current())
    rows = rows_to_score(spark, sf0001)
    want = {r.row_id: r.prediction for r in score_rows(store.load(), rows).where("status = 'ok'").collect()}
    out = tmp_path / "scores"
    script = textwrap.dedent(
        f"""
        from pyspark.sql import SparkSession
        from pyspark.ml import PipelineModel
        from tabforge.plans.scoring import score_rows
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        model = PipelineModel.load({path!r})
        rows = spark.read.parquet({sf0001 + "/staff_to_score.parquet"!r})
        score_rows(model, rows).where("status = 'ok'").write.parquet({str(out)!r})
        """
    )
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    subprocess.run([sys.executable, "-c", script], check=True, env=env, timeout=600, capture_output=True)
    got = {r.row_id: r.prediction for r in spark.read.parquet(str(out)).collect()}
    assert got == want


def test_published_version_is_read_once(spark, sf0001):
    store = ensure_staff_model(spark, sf0001)
    first = store.load()
    assert store.load() is first
    assert store.load(store.current()) is first


def test_stage_types_in_saved_model(spark, sf0001):
    store = ensure_staff_model(spark, sf0001)
    model = PipelineModel.load(store.model_path(store.current()))
    names = [type(s).__name__ for s in model.stages]
    assert names[:2] == ["DropColumns", "DictionaryEncoder"]
    assert names[2:5] == ["StringIndexerModel"] * 3
    assert names[-2:] == ["VectorAssembler", "RandomForestRegressionModel"]
    assert model.stages[1].codes() == {c: read_codes(spark, sf0001)[c] for c in ATTRITION.dictionary}
    meta = " ".join(r.value for r in spark.read.text(f"{store.model_path(store.current())}/stages/*/metadata").collect())
    assert '"mappings"' in meta and "dill" not in meta and "pickle" not in meta


@pytest.mark.parametrize("bad", ["drop", "retype"])
def test_scoring_schema_is_checked_first(spark, sf0001, bad):
    model = ensure_staff_model(spark, sf0001).load()
    rows = rows_to_score(spark, sf0001)
    rows = rows.drop("JobRole") if bad == "drop" else rows.withColumn("Age", F.col("Age").cast("string"))
    with pytest.raises(ValueError):
        score_rows(model, rows)
