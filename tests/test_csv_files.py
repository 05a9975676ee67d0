"""CSV files with line breaks in cells, cut into blocks of all sizes."""

from __future__ import annotations

import csv
import random

import pytest

from tabforge.sources.csv_exports import write_csv_file, write_csv_files
from tabforge.sources.csv_files import read_csv

SCHEMA = "a string, n int, b string"


def invented(count):
    rnd = random.Random(count)
    parts = ["x", '"', ",", "\n", "\r", "\r\n", "é", " ", "\\", "#", "\n\n", '""', "\t", "\x0b", " "]
    texts = [None, "", " ", '"', "\n", "\n" * 900, '"\n' * 300, "#", "\\N", "\\", "null"]
    texts += ["".join(rnd.choices(parts, k=rnd.choice([1, 3, 9, 200]))) for _ in range(count)]
    return [(rnd.choice(texts), rnd.choice([None, 0, -5, 2**31 - 1]), rnd.choice(texts)) for _ in range(count)]


@pytest.mark.parametrize("block_bytes", [64 << 20, 997, 64])
def test_written_rows_are_read_back_whatever_the_blocks(spark, tmp_path, block_bytes):
    rows = invented(300)
    write_csv_files(spark.createDataFrame(rows, SCHEMA).coalesce(2), str(tmp_path / "csv"))
    found = read_csv(spark, str(tmp_path / "csv"), spark.createDataFrame([], SCHEMA).schema, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_many_tasks_write_one_file(spark, tmp_path):
    rows = invented(300)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    write_csv_file(table, str(tmp_path / "csv"))
    (file,) = (tmp_path / "csv").iterdir()
    assert [file.parent] == list(tmp_path.iterdir())
    write_csv_files(table.coalesce(1), str(tmp_path / "whole"))
    (whole,) = (tmp_path / "whole").glob("*.csv")
    assert file.read_bytes().startswith(b"a,n,b\n") and sorted(file.read_bytes()) == sorted(whole.read_bytes())
    found = read_csv(spark, str(tmp_path / "csv"), table.schema, block_bytes=997)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_many_tasks_read_one_file(spark, tmp_path):
    rows = invented(400)
    with open(tmp_path / "one.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\r\n").writerows([("a", "n", "b"), *(("" if x is None else x for x in row) for row in rows)])
    found = read_csv(spark, str(tmp_path / "one.csv"), spark.createDataFrame([], SCHEMA).schema, block_bytes=5000)
    # This writer leaves empty strings unquoted, so they come back as null.
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((a or None, n, b or None) for a, n, b in rows), key=str)
    assert spark.read.parquet(*(f.rsplit('/', 1)[0] for f in found.inputFiles())).where('piece is not null').count() > 5


def test_odd_records(spark, tmp_path):
    (tmp_path / "odd.csv").write_bytes(b'a,n,b\n\n1\nx,12.5,y,more\nx, 7,"y"\r\nx,-007,""')
    found = read_csv(spark, str(tmp_path / "odd.csv"), spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(tuple, found.collect()), key=str) == [("1", None, None), ("x", -7, ""), ("x", None, "y"), ("x", None, "y")]
    (tmp_path / "empty.csv").write_text("")
    assert read_csv(spark, str(tmp_path / "empty.csv"), found.schema).count() == 0
