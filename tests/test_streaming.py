"""Exactly-once sinks and streaming jobs on small files landed by the test.

Request bodies and export lines below are made up for the test.
"""

from __future__ import annotations

import json
from pyspark.sql import functions as F

from tabforge.plans.exports import ingest_lines, ingested_files, ingested_quarantine, ingested_rows
from tabforge.sources.committed import CommittedTables
from tabforge.sources.csv_exports import clean_rows, parse_lines, quarantine_rows
from tabforge.spec import ATTRITION
from tabforge.streaming.jobs import ingest_stream, request_validation

CODES = {c: dict(v) for c, v in ATTRITION.default_codes.items()}
LABELS = {"Department": ["Sales"], "EducationField": ["Medical"], "JobRole": ["Manager"]}
ROW = [30, "Non-Travel", 100, "Sales", 1, 2, "Medical", 1, 7, 2, "Male", 50, 3, 1, "Manager", 4, "Single",
       4000, 9000, 1, "Y", "No", 11, 3, 1, 80, 0, 5, 1, 1, 3, 2, 0, 1]
SCHEMA = "request_id long, client_id string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"


def _requests(spark, ids, bad=()):
    rows = []
    for i in ids:
        data = json.dumps([ROW[:-1]] if i in bad else [ROW, ROW])
        rows.append((i, f"c{i % 2}", None, None, json.dumps({"data": data})))
    return spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.localtimestamp())


def _lines(spark, files):
    header = ",".join(ATTRITION.names)
    good = ",".join(str(v) for v in [30, "No"] + ROW[1:])
    rows = []
    for f in files:
        rows += [(f, 1, header), (f, 2, good), (f, 3, good + ",extra,cells"), (f, 4, "")]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_ingest_rerun_and_interrupted_run_add_nothing_twice(spark, tmp_path):
    target = str(tmp_path / "ingest")
    lines = _lines(spark, ["exports/hr_attrition_202401_000001.csv", "exports/hr_attrition_202402_000002.csv"])
    # An interrupted run: rows written but never committed.
    tables = CommittedTables(spark, target)
    parsed = parse_lines(lines)
    tables.stage("typed", clean_rows(parsed), ("export_month",))
    tables.stage("quarantine", quarantine_rows(parsed))
    ingest_lines(spark, lines, target)
    ingest_lines(spark, lines, target)
    rows = ingested_rows(spark, target).collect()
    assert sorted((r.file_name[-10:], r.line_no, r.export_month) for r in rows) == [
        ("000001.csv", 2, "202401"),
        ("000002.csv", 2, "202402"),
    ]
    assert ingested_quarantine(spark, target).count() == 2
    assert ingested_files(spark, target).count() == 2


def test_ingest_stream_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    names = ["exports/hr_attrition_202401_000001.csv", "exports/hr_attrition_202402_000002.csv"]
    lines = _lines(spark, names)
    lines.where(F.col("file_name") == names[0]).coalesce(1).write.parquet(landing)
    ingest_stream(spark, landing, lines.schema, str(tmp_path / "s"), str(tmp_path / "ck")).awaitTermination()
    lines.where(F.col("file_name") == names[1]).coalesce(1).write.mode("append").parquet(landing)
    ingest_stream(spark, landing, lines.schema, str(tmp_path / "s"), str(tmp_path / "ck")).awaitTermination()
    ingest_lines(spark, lines, str(tmp_path / "b"))
    stream_rows = sorted(ingested_rows(spark, str(tmp_path / "s")).collect())
    batch_rows = sorted(ingested_rows(spark, str(tmp_path / "b")).collect())
    assert stream_rows == batch_rows and len(batch_rows) == 2


def test_an_export_in_pieces_over_several_batches_loses_no_line(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / x) for x in ("landing", "s", "ck"))
    lines = _lines(spark, ["exports/hr_attrition_202401_000001.csv"])
    good = lines.where("line_no = 2").first().line
    more = spark.createDataFrame([("exports/hr_attrition_202401_000001.csv", n, good) for n in range(10, 20)], lines.schema)
    for piece in (lines.unionByName(more.limit(3)), more, more):  # the last two carry lines again
        piece.repartition(3).write.mode("append").parquet(landing)
        ingest_stream(spark, landing, lines.schema, target, ckpt).awaitTermination()
    assert sorted(r.line_no for r in ingested_rows(spark, target).collect()) == [2, *range(10, 20)]
    assert [r.line_no for r in ingested_quarantine(spark, target).collect()] == [3]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    lines = _lines(spark, [f"exports/hr_attrition_202401_{n:06d}.csv" for n in range(6)])
    lines.repartitionByRange(6, "file_name").write.parquet(landing)

    def versions(name, **limit):
        target = str(tmp_path / name)
        ingest_stream(spark, landing, lines.schema, target, str(tmp_path / f"{name}-ck"), **limit).awaitTermination()
        assert ingested_rows(spark, target).count() == ingested_quarantine(spark, target).count() == 6
        return CommittedTables(spark, target).log.latest()

    assert versions("all") == 1
    assert versions("single", bytes_per_batch=1) == 6


def _files(folder):
    return len(list(folder.rglob("*.parquet")))


def test_a_small_batch_of_export_lines_writes_one_file_a_month(spark, tmp_path):
    landing, target = tmp_path / "landing", tmp_path / "ingest"
    lines = _lines(spark, [f"exports/hr_attrition_20240{1 + i % 2}_{i:06d}.csv" for i in range(20)])
    lines.coalesce(1).write.parquet(str(landing))
    ingest_stream(spark, str(landing), lines.schema, str(target), str(tmp_path / "ckpt")).awaitTermination()
    assert ingested_rows(spark, str(target)).count() == ingested_quarantine(spark, str(target)).count() == 20
    assert _files(target / "typed") == _files(target / "quarantine") == 2


def test_state_has_no_more_partitions_than_a_full_batch_needs(spark, tmp_path):
    requests = _requests(spark, [1, 2, 3])
    requests.write.parquet(str(tmp_path / "landing"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = request_validation(spark, str(tmp_path / "landing"), requests.schema, CODES, LABELS, str(tmp_path / "to"), str(tmp_path / "ckpt"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 32
