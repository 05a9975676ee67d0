"""The table of current scores, compared with one worked out row by row in Python."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabforge.plans.models import ensure_staff_model
from tabforge.plans.score_refresh import refresh_scores, refresh_staff_scores, stored_scores
from tabforge.plans.scoring import prepare_scoring_features, score_staff_batch
from tabforge.sources.tables import rows_to_score


def test_scores_equal_those_of_a_full_run(spark, sf0001):
    features = {r.row_id: r.features for r in prepare_scoring_features(spark, sf0001).collect()}
    scores = {r.row_id: r.prediction for r in score_staff_batch(spark, sf0001).collect()}
    months = {}
    for row in rows_to_score(spark, sf0001).where(F.col("row_id").isin(list(features))).collect():
        months.setdefault(f"{row.submitted_at:%Y%m}", []).append((row.submitted_at, row.row_id, row.EmployeeNumber))
    current, scored = {}, {}
    for month in sorted(months):
        before = dict(current)
        for at, row_id, employee in months[month]:
            current[employee] = max(current.get(employee, (at, row_id)), (at, row_id))
        for employee, (_, row_id) in current.items():
            if employee not in before or features[before[employee][1]] != features[row_id]:
                scored.setdefault(employee, []).append(month)
    want = {(e, row_id, scores[row_id], scored[e][-1], len(scored[e])) for e, (_, row_id) in current.items()}
    assert {tuple(r) for r in refresh_staff_scores(spark, sf0001).collect()} == want


def test_only_new_and_changed_employees_are_scored(spark, sf0001, tmp_path):
    store, target = ensure_staff_model(spark, sf0001), str(tmp_path / "current")
    usable = [r.row_id for r in prepare_scoring_features(spark, sf0001).limit(3).collect()]
    start = rows_to_score(spark, sf0001).where(F.col("row_id").isin(usable)).withColumn("EmployeeNumber", F.rank().over(Window.orderBy("row_id")))

    def sent(day: str, first_id: int, employee: int):
        later = start.where(F.col("EmployeeNumber") == employee)
        return later.withColumns({"submitted_at": F.lit(day).cast("timestamp"), "row_id": F.lit(first_id).cast("bigint")})

    def table():
        return {r.EmployeeNumber: (r.sent.row_id, r.months, r.model) for r in stored_scores(spark, target).collect()}

    january = start.withColumn("submitted_at", F.lit("2030-01-05").cast("timestamp"))
    refresh_scores(january, "203001", store, target)
    first = table()
    assert sorted(first) == [1, 2, 3] and all(months == ["203001"] for _, months, _ in first.values())

    # Employee 1 comes again unchanged, employee 2 with another age; a late row of employee 3 is older than the stored one.
    february = sent("2030-02-01", 10_001, 1).union(sent("2030-02-01", 10_002, 2).withColumn("Age", F.col("Age") + 1)).union(sent("2029-12-01", 10_003, 3))
    refresh_scores(february, "203002", store, target)
    second = table()
    assert second[1][:2] == (10_001, ["203001"])
    assert second[2][:2] == (10_002, ["203001", "203002"])
    assert second[3] == first[3]

    refresh_scores(february, "203002", store, target)
    refresh_scores(january, "203001", store, target)
    assert table() == second

    # The same model published again is another version, so everyone is scored with it.
    other = type(store)(spark, str(tmp_path / "models"))
    version = other.publish(store.load())
    refresh_scores(february.limit(0), "203003", other, target)
    assert {e: (months[-1], model) for e, (_, months, model) in table().items()} == dict.fromkeys([1, 2, 3], ("203003", version))


def test_a_refresh_writes_only_employees_with_new_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("tabforge.plans.score_refresh.FOLDERS", 3)
    monkeypatch.setattr("tabforge.plans.score_refresh.SMALL", 0)
    store, target = ensure_staff_model(spark, sf0001), tmp_path / "current"
    usable = [r.row_id for r in prepare_scoring_features(spark, sf0001).limit(3).collect()]
    start = rows_to_score(spark, sf0001).where(F.col("row_id").isin(usable)).withColumn("EmployeeNumber", F.rank().over(Window.orderBy("row_id")))
    written = []
    for month in range(1, 5):
        sent = start.where((F.col("EmployeeNumber") == month) | (F.lit(month) == 1)).withColumn("submitted_at", F.lit(f"2030-0{month}-05").cast("timestamp"))
        old = set(target.glob("scores-*"))
        refresh_scores(sent, f"20300{month}", store, str(target))
        (new,) = set(target.glob("scores-*")) - old
        written.append(spark.read.parquet(str(new)).count())
        assert stored_scores(spark, str(target)).count() == 3
    # The fourth refresh finds three folders and writes the whole table as one.
    assert written == [3, 1, 1, 3]
    assert {(r.EmployeeNumber, r.sent.submitted_at.month) for r in stored_scores(spark, str(target)).collect()} == {(1, 1), (2, 2), (3, 3)}
