"""Tables and models in numbered versions, with several writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.operators.persistence import ModelStore, Outdated
from tabforge.operators.stages import DropColumns
from tabforge.plans.exports import concurrent_export_ingest, ingest_lines, ingested_files
from tabforge.sources import committed
from tabforge.sources.committed import CommittedTables, VersionLog


def rows(spark, *keys):
    return spark.createDataFrame([(key, f"p{key % 3}") for key in keys], "k int, p string")


def test_a_number_is_taken_once(spark, tmp_path):
    logs = [VersionLog(spark, str(tmp_path / "log")) for _ in range(8)]
    for number in range(1, 12):
        with ThreadPoolExecutor(8) as pool:
            taken = list(pool.map(lambda pair: pair[1].add(number, {"by": pair[0]}), enumerate(logs)))
        assert sum(taken) == 1 and logs[0].read(number) == {"by": taken.index(True)}
        assert VersionLog(spark, str(tmp_path / "log")).latest() == number


def test_the_latest_version_is_found_in_few_steps(spark, tmp_path, monkeypatch):
    log, asked = VersionLog(spark, str(tmp_path / "log")), []
    for last in (0, 1, 2, 3, 7, 8, 9_999, 10_000):
        log._seen = 0
        monkeypatch.setattr(log.files, "exists", lambda path: asked.append(path) or 0 < int(path[-17:-5]) <= last)
        asked.clear()
        assert log.latest() == last and len(asked) < 30


def test_staged_rows_are_invisible_and_versions_stay_readable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(committed, "MERGED", 3)
    tables, schema = CommittedTables(spark, str(tmp_path / "t")), rows(spark, 1).schema
    kept = tables.stage("x", rows(spark, 1, 2), ("p",))
    assert tables.read("x", schema).count() == 0
    versions = {tables.commit({"x": kept}): [1, 2]}
    for key in range(3, 30):
        versions[tables.commit({"x": tables.stage("x", rows(spark, key), ("p",))})] = list(range(1, key + 1))
    for version, keys in versions.items():
        assert sorted(r.k for r in tables.read("x", schema, version).collect()) == keys
    # 28 writes are listed as 1 + 0 * 3 + 0 * 9 + 1 * 27 folders, and read from as many.
    folders = tables._note(tables.log.latest())["tables"]["x"]["folders"]
    assert [level for _, level, _ in folders] == [3, 0]
    assert tables.read("x", schema).where("p = 'p1'").count() == 10


def test_an_overtaken_writer_leaves_out_what_the_other_stored(spark, tmp_path):
    tables, schema = CommittedTables(spark, str(tmp_path / "t")), rows(spark, 1).schema
    since = tables.log.latest()
    staged = [tables.stage("x", rows(spark, *keys)) for keys in ((1, 2, 3), (2, 3, 4), (1, 4))]
    for part in staged:
        tables.commit({"x": part}, ["k"], since)
    assert sorted(r.k for r in tables.read("x", schema).collect()) == [1, 2, 3, 4]


def test_two_ingests_at_once_and_a_third_store_each_line_once(spark, sf0001, tmp_path):
    found = concurrent_export_ingest(spark, sf0001).collect()
    lines = spark.read.parquet(f"{sf0001}/attrition_csv.parquet")
    data = lines.where("line_no > 1 and line not in ('', '\r')").groupBy("file_name").count().collect()
    assert {r.file_name: r.n_typed + r.n_quarantined for r in found if r.n_typed + r.n_quarantined} == {r.file_name: r["count"] for r in data}
    target = str(tmp_path / "one")
    for _ in range(2):
        ingest_lines(spark, lines, target)
    assert {tuple(r) for r in ingested_files(spark, target).collect()} == {(r.file_name, r.n_typed, r.n_quarantined) for r in found if r.n_typed + r.n_quarantined}


def test_a_model_replaces_only_the_one_it_was_compared_with(spark, tmp_path):
    store, model = ModelStore(spark, str(tmp_path / "models")), PipelineModel([DropColumns(columns=["x"])])
    first = store.publish(model, {"n": 1})
    second = store.publish(model, {"n": 2}, replaces=first)
    with pytest.raises(Outdated):
        store.publish(model, replaces=first)
    assert store.versions() == [first, second] and store.current() == second and store.info(first) == {"n": 1}
    assert store.load().transform(spark.range(1).withColumn("x", F.lit(1))).columns == ["id"]
