import math

import numpy as np

from tabforge.llm import near_vectors as module
from tabforge.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def all_pairs(rows, threshold=0.93):
    fit = {
        i: np.array(v, float)
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    labels = {i: label for i, _, label in rows}
    links = {i: [] for i, _, _ in rows}
    for a in fit:
        for b in fit:
            if a != b and labels[a] == labels[b] and len(fit[a]) == len(fit[b]):
                if fit[a] @ fit[b] / np.sqrt((fit[a] @ fit[a]) * (fit[b] @ fit[b])) >= threshold:
                    links[a].append(b)
    top = {i: i for i in links if i is not None}
    while any(top[b] < top[a] for a in top for b in links[a]):
        for a in top:
            top[a] = min([top[a], *(top[b] for b in links[a])])
    return {i: (len(links[i]), top[i], top[i] == i) for i in top}


def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 40)
    rnd = np.random.default_rng(4)
    rows = []
    for label in (1, 1, 1, 1, 2):
        centre = rnd.normal(size=16)
        rows += [(centre + rnd.normal(size=16) * rnd.choice([0.1, 0.35]), label) for _ in range(40)]
    rows += [(rows[0][0], 1)] * 3 + [(rows[0][0] * 8, 1), (rows[0][0], None), ([0.0] * 16, 1), ([], 1), (None, 1), ([1.0], 1), ([2.0], 1)]
    rows += [([float("nan")] * 16, 1), ([float("inf")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1)]
    given = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    found = near_vectors(spark.createDataFrame([(*r, "x") for r in given], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == all_pairs(given)


def test_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, "")], SCHEMA)
    assert sorted(map(tuple, near_vectors(rows).collect()), key=str) == [(4, 0, 4, True), (None, 0, None, False)]
    assert near_vectors(rows.limit(0)).count() == 0


def test_vectors_that_share_an_id_are_judged_apart(spark):
    given = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.02]), (3, [0.02, 1.0]), (3, [-1.0, 0.0])]
    found = near_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in given], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (3, 1, 1, False)
    ]
    alone = near_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in given[:3]], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links) for r in alone) == [(1, 0), (1, 1), (2, 1)]
