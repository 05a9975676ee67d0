import random
import re

import pytest

from tabforge.llm.mixing import hypergeometric, laid_out, mix_sources, source_targets, split_quotas
from pyspark.sql import functions as F


def shared_out(sizes, weights=(3, 1, 2)):
    """Targets by handing the excess round until nobody is above the limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[n % 3] for n, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if s in full else share * weight[s] for s in full or open_}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full or open_
    return target


def test_targets(spark):
    rnd = random.Random(1)
    for sizes in ({"a": 5}, {"a": 0, None: 0}, {None: 900, "b": 10, "É": 7, "c": 0, "Z": 5000}, {f"s{n}": rnd.randrange(1000) for n in range(40)}):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(shared_out(sizes))


def test_hypergeometric_draws_have_their_mean_and_range(spark):
    draws = spark.range(4000).select(
        *(hypergeometric(*(F.lit(x).cast("long") for x in case), F.rand(5)).alias(f"c{n}") for n, case in enumerate([(50, 20, 10), (10**6, 3000, 5 * 10**5), (9, 9, 4), (5, 0, 5)]))
    )
    row = draws.agg(*(f(f"c{n}") for n in range(4) for f in (F.avg, F.min, F.max, F.var_samp))).first()
    assert row[0] == pytest.approx(4, abs=0.15) and 0 <= row[1] and row[2] <= 10 and row[3] == pytest.approx(1.96, abs=0.2)
    assert row[4] == pytest.approx(1500, abs=3) and row[7] == pytest.approx(747.8, rel=0.1)
    assert row[8:11] == (4, 4, 4) and row[12:15] == (0, 0, 0)


def test_shards_share_out_all_blocks(spark):
    quotas = [700, 0, 31, 2]
    rows = split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 5, 1).collect()
    assert [sum(column) for column in zip(*(r.quotas for r in rows))] == quotas
    assert sorted(r.shard for r in rows) == [0, 1, 2, 3, 4]
    assert all(abs(sum(r.quotas) - 733 / 5) <= 3 for r in rows)


def test_sources_come_near_their_targets(spark):
    rnd = random.Random(8)
    docs = [(n, " ".join("w" * rnd.choice([1, 3, 40, 900])), rnd.choice(["a", "a", "a", "b", "c", None]), "x") for n in range(600)]
    docs += [(900, None, "b", "x"), (901, "", "d", "x"), (None, "é\x0bü\x85ö", "a", "x"), (0, docs[0][1], docs[0][2], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, target string")
    mix = mix_sources(table)
    rows = mix.collect()
    assert len(rows) == len(docs)
    sizes = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, own, _ in docs if own == s) for s in ("a", "b", "c", "d", None)}
    want = shared_out(sizes)
    source = {i: s for i, _, s, _ in docs}
    for name, target in want.items():
        own = [r for r in rows if source[r.doc_id] == name]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[name], round(target, 6))}
        assert all(len(r.shards) <= 2 for r in own)
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(target, rel=0.003)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(table.repartition(3)).collect()))
    assert laid_out(mix).count() == sum(len(r.shards) for r in rows)
    assert mix_sources(table.limit(0)).count() == 0


def test_documents_of_one_size_do_not_stand_together(spark):
    docs = spark.createDataFrame([(n, "w " * (1 + n % 7), "a") for n in range(3000)], "doc_id long, text string, source string")
    rows = docs.select("*", F.struct("*").alias("document"))

    def read(table):
        return [(r.shard, r.size, r.document.doc_id) for r in laid_out(mix_sources(table, keep=("document",), shards=2)).collect()]

    order = read(rows)
    together = sum(a[1] == b[1] for a, b in zip(order, order[1:])) / len(order)
    assert together < 0.25  # a seventh by chance
    assert order == read(rows.repartition(5))
