"""Physical plans: column pruning at the scan, shuffles only where needed, no Python workers."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tabforge.plans import category_mean, scoring, staff_reports
from tabforge.plans.models import ensure_staff_model
from tabforge.plans.scoring import score_rows
from tabforge.sources.tables import rows_to_score


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(df))


def exchanges(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if re.match(r"^\(\d+\) Exchange", line)]


@pytest.mark.parametrize(
    "job, columns",
    [
        (staff_reports.keyed_split, {"record_id"}),
        (staff_reports.derive_attrition_label, {"record_id", "Attrition"}),
        (staff_reports.encode_fixed_categories, {"record_id", "BusinessTravel", "Gender", "MaritalStatus", "OverTime"}),
    ],
)
def test_narrow_jobs_read_only_their_columns(spark, sf0001, job, columns):
    (schema,) = read_schemas(job(spark, sf0001))
    read = {f.split(":")[0] for f in schema[len("struct<") : -1].split(",")}
    assert read == columns


def test_vocabulary_shuffles_only_key_and_categories(spark, sf0001):
    plan = plan_text(staff_reports.category_vocabulary(spark, sf0001))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", plan)
    columns = {re.sub(r"#.*", "", c).strip() for text in shuffled for c in text.split(",")}
    assert columns and columns <= {"record_id", "Department", "EducationField", "JobRole", "column_name", "category", "count", "n_records"}


def test_scoring_is_projections_only(spark, sf0001):
    model = ensure_staff_model(spark, sf0001).load()
    plan = plan_text(score_rows(model, rows_to_score(spark, sf0001), "row_id", ("batch_id",)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "job",
    [
        staff_reports.prepare_training_features,
        staff_reports.feature_quality_report,
        scoring.prepare_scoring_features,
        scoring.batch_scoring_summary,
        category_mean.score_category_mean_model,
    ],
)
def test_no_python_worker_in_jobs(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan
