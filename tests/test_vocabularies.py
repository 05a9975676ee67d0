"""Stored vocabularies and the split by person."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.operators.vocabulary import StoredVocabulary
from tabforge.plans.staff_reports import category_vocabulary, split_by_person


def test_many_categories_are_indexed_by_a_join(spark, tmp_path):
    rows = spark.range(300_000).withColumn("c", F.expr("if(id % 3 = 0, 7, id)")).union(spark.createDataFrame([(-1, None)], "id long, c long"))
    vocabulary = StoredVocabulary.learn(rows.where("id < 200000"), "c", str(tmp_path / "v"))
    found = {r.id: r.i for r in vocabulary.index(rows, "c", "i").where("id in (-1, 0, 1, 10, 100, 299999)").collect()}
    size = vocabulary.table.count()
    assert size > 130_000 and found == {-1: size, 0: 0.0, 1: 1.0, 10: 2.0, 100: 3.0, 299999: size}


def test_persons_stay_on_one_side_and_leavers_are_balanced(spark, sf001):
    rows = split_by_person(spark, sf001).collect()
    assert len({r.record_id for r in rows}) == len(rows) > 3000
    sides, labels = {}, {"train": [], "valid": []}
    for r in rows:
        sides.setdefault(r.EmployeeNumber if r.EmployeeNumber is not None else f"r{r.record_id}", set()).add(r.split)
        labels[r.split].append(r.label)
    assert all(len(found) == 1 for found in sides.values())
    assert 0.78 <= len(labels["train"]) / len(rows) <= 0.82
    means = [sum(x or 0 for x in side) / sum(x is not None for x in side) for side in labels.values()]
    assert abs(means[0] - means[1]) <= 0.01
    assert sorted(rows, key=str) == sorted(split_by_person(spark, sf001).repartition(3).collect(), key=str)
