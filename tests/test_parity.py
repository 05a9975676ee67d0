"""Feature vectors worked out by hand for two invented employees.

The vocabularies are fitted on the two rows alone (ties in code-point
order).  Scoring a row alone with that fitted preparation gives the same
vector as scoring it in the batch: the batch never refits the indexers.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tabforge.operators.features import features_array, preparation_stages
from tabforge.operators.vocabulary import collect_labels, indexer_from_labels, vocabulary
from tabforge.spec import ATTRITION, ATTRITION_CODES

# Two invented employees, in scoring-column order (Age ... YearsWithCurrManager).
ROW_A = (28, "Non-Travel", 600, "Legal", 15, 3, "History", 1, 501, 4, "Female", 40, 1, 5, "Clerk",
         1, "Divorced", 2500, 7100, 0, "Y", "Yes", 14, 4, 2, 80, 2, 3, 6, 2, 1, 0, 0, 1)
ROW_B = (55, "Travel_Frequently", 905, "Finance", 2, 5, "History", 1, 502, 1, "Male", 77, 4, 3, "Auditor",
         3, "Single", 8800, 12000, 6, "Y", "No", 19, 3, 3, 80, 0, 30, 1, 4, 12, 9, 5, 8)

# Their feature vectors, slot 0 to 32: 30 numbers and codes in column order, then the indexes of
# department (Finance 0, Legal 1), field (History 0) and role (Auditor 0, Clerk 1).
VECTOR_A = [28, 0, 600, 15, 3, 1, 501, 4, 1, 40, 1, 5, 1, 1, 2500, 7100, 0, 1, 14, 4, 2, 80, 2, 3, 6, 2, 1, 0, 0, 1, 1, 0, 1]
VECTOR_B = [55, 2, 905, 2, 5, 1, 502, 1, 0, 77, 4, 3, 3, 0, 8800, 12000, 6, 0, 19, 3, 3, 80, 0, 30, 1, 4, 12, 9, 5, 8, 0, 0, 0]


def _schema() -> str:
    return ", ".join(f"{n} {t}" for n, t in ATTRITION.scoring_columns)


def _preparation(rows_df) -> PipelineModel:
    labels = collect_labels(vocabulary(rows_df, list(ATTRITION.indexed)), list(ATTRITION.indexed))
    stages = preparation_stages(ATTRITION, ATTRITION_CODES, indexer_from_labels(labels, ATTRITION, "error"))
    return PipelineModel(stages)


def _vectors(model: PipelineModel, rows_df) -> list[list[float]]:
    return [list(r[0]) for r in model.transform(rows_df).select(features_array()).collect()]


def test_rows_give_the_vectors_worked_out_by_hand(spark):
    both = spark.createDataFrame([ROW_A, ROW_B], _schema())
    model = _preparation(both)
    assert _vectors(model, both) == [[float(x) for x in VECTOR_A], [float(x) for x in VECTOR_B]]


def test_row_alone_keeps_its_training_vector(spark):
    both = spark.createDataFrame([ROW_A, ROW_B], _schema())
    model = _preparation(both)
    alone = spark.createDataFrame([ROW_A], _schema())
    assert _vectors(model, alone) == [[float(x) for x in VECTOR_A]]
    # Refitting on the lone row would have moved its three indexed slots to 0.
    refit = _preparation(alone)
    assert _vectors(refit, alone)[0][-3:] == [0.0, 0.0, 0.0]
