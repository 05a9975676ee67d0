"""Reports on the published model, compared with the same figures worked out in Python."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tabforge.operators.ranking import ranked_in_groups
from tabforge.plans.monitoring import live_model_accuracy, rank_staff_by_risk, score_drift_by_batch
from tabforge.plans.scoring import baseline_rmse, score_staff_batch


def test_ranks_of_a_large_group_with_ties(spark):
    rows = [("big", n % 7, n) for n in range(3000)] + [("small", 1, -1), (None, 1, -2)]
    table = spark.createDataFrame(rows, "team string, score int, id int").repartition(5)
    found = ranked_in_groups(table, "team", [F.desc("score"), F.asc("id")], "place").collect()
    big = sorted((r for r in rows if r[0] == "big"), key=lambda r: (-r[1], r[2]))
    assert {r.id: r.place for r in found} == {r[2]: n for n, r in enumerate(big, 1)} | {-1: 1}
    assert ranked_in_groups(table.limit(0), "team", [F.asc("id")], "place").count() == 0


def test_reports_follow_from_the_scores(spark, sf0001):
    scores = {r.row_id: r for r in score_staff_batch(spark, sf0001).collect()}
    staff = {r.row_id: r for r in spark.read.parquet(f"{sf0001}/staff_to_score.parquet").collect()}
    mean = baseline_rmse(spark, sf0001).first().train_mean

    latest = {}
    for key, score in scores.items():
        if score.status == "ok":
            row = staff[key]
            latest[row.EmployeeNumber] = max(latest.get(row.EmployeeNumber, (row.submitted_at, key)), (row.submitted_at, key))
    teams = defaultdict(list)
    for number, (_, key) in latest.items():
        teams[staff[key].Department].append((-scores[key].prediction, number, key))
    want = {(number, key, team, -score, n) for team, rows in teams.items() for n, (score, number, key) in enumerate(sorted(rows), 1)}
    assert {tuple(r) for r in rank_staff_by_risk(spark, sf0001).collect()} == want

    for r in score_drift_by_batch(spark, sf0001).collect():
        batch = [s for s in scores.values() if s.batch_id == r.batch_id]
        given = [s.prediction for s in batch if s.status == "ok"]
        assert r.n_rows == len(batch) and math.isclose(r.blocked_share, 1 - len(given) / len(batch), abs_tol=1e-12)
        assert math.isclose(r.mean_score, sum(given) / len(given)) if given else r.mean_score is None
        assert math.isclose(r.train_label_rate, mean)

    seen = {}
    for r in spark.read.parquet(f"{sf0001}/staff_outcomes.parquet").collect():
        seen[r.row_id] = max(seen.get(r.row_id, (r.observed_at, r.Attrition)), (r.observed_at, r.Attrition), key=lambda x: x[0])
    months = defaultdict(list)
    for key, row in staff.items():
        outcome = {"Yes": 1, "No": 0}.get(seen.get(key, (None, None))[1])
        months[f"{row.submitted_at:%Y%m}"].append((scores[key].prediction, outcome))
    found = {r.submitted_month: r for r in live_model_accuracy(spark, sf0001).collect()}
    assert set(found) == set(months)
    for month, rows in months.items():
        both = [(p, o) for p, o in rows if p is not None and o is not None]
        r = found[month]
        assert (r.n_rows, r.n_scored, r.n_observed) == (len(rows), sum(p is not None for p, _ in rows), len(both))
        if both:
            assert math.isclose(r.rmse, math.sqrt(sum((o - p) ** 2 for p, o in both) / len(both)))
            assert math.isclose(r.baseline_rmse, math.sqrt(sum((o - mean) ** 2 for _, o in both) / len(both)))
        else:
            assert r.rmse is r.baseline_rmse is r.positive_rate is None
