"""Depth tuning and recipes that are saved before training."""

from pyspark.ml import Pipeline

from tabforge.operators.stages import DropColumns
from tabforge.plans.models import staff_store
from tabforge.plans.staff_reports import staff_preparation
from tabforge.plans.training import fit_depths, fit_model
from tabforge.plans.tuning import DEPTHS, refit_saved_pipeline, tune_forest_depth, untrained_pipeline
from tabforge.spec import ATTRITION


def test_a_recipe_read_back_trains_the_same_model(spark, sf0001):
    rows = refit_saved_pipeline(spark, sf0001).collect()
    assert len(rows) == staff_preparation(spark, sf0001).outcome.where("status = 'valid'").count() > 0
    assert all(r.original == r.reloaded and 0 <= r.original <= 1 for r in rows)


def test_nested_stages_keep_their_settings(spark, tmp_path):
    untrained_pipeline(ATTRITION, ATTRITION.default_codes, 64).write().save(str(tmp_path / "recipe"))
    preparation, forest = Pipeline.load(str(tmp_path / "recipe")).getStages()
    assert forest.getMaxBins() == 64
    first = preparation.getStages()[0]
    assert isinstance(first, DropColumns) and first.getOrDefault("columns") == list(ATTRITION.ignored)


def test_tuning_publishes_a_model_of_the_least_error(spark, sf0001):
    rows = tune_forest_depth(spark, sf0001).collect()
    assert [r.max_depth for r in rows] == list(DEPTHS) and len({r.n_scored for r in rows}) == 1
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.rmse == min(r.rmse for r in rows)
    model = staff_store(spark, sf0001, "tuned").load_forest()
    assert model.getMaxDepth() == chosen.max_depth


def test_forests_of_several_depths_share_their_prepared_rows(spark, sf0001):
    prep = staff_preparation(spark, sf0001)
    shallow, deep = fit_depths(prep, (2, 4))
    assert shallow.prepared is deep.prepared
    alone = fit_model(prep, max_depth=4)
    assert deep.forest.toDebugString.split("\n")[1:] == alone.forest.toDebugString.split("\n")[1:]
    assert [max(depth for _, depth, _, _ in fitted.trees()) for fitted in (shallow, deep)] == [2, 4]
    deep.release()
    alone.release()
