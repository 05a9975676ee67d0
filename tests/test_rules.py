"""Rules of the encoding, parsing and splitting operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.functions.hashing import keyed_split_col, unit_hash
from tabforge.functions.lookup import code_lookup, strict_int
from tabforge.operators.stages import DictionaryEncoder, DropColumns
from tabforge.operators.usability import blocking
from tabforge.operators.vocabulary import collect_labels, indexer_from_labels, vocabulary
from tabforge.sources.csv_exports import header_check, parse_lines, quarantine_rows, read_csv_files, typed_rows
from tabforge.spec import ATTRITION, INT, STRING, TableSpec

TINY = TableSpec(columns=(("a", INT), ("b", STRING)), target="b", dictionary=(), indexed=())
CAT = TableSpec(columns=(("c", STRING), ("y", STRING)), target="y", dictionary=(), indexed=("c",))


def test_lookup_is_exact(spark):
    df = spark.createDataFrame([("a",), ("A",), (" a",), (None,), ("z",)], "v string")
    got = [r[0] for r in df.select(code_lookup("v", {"a": 1})).collect()]
    assert got == [1, None, None, None, None]


# Made-up category values with quotes, backslashes, Unicode, a line break and an empty string.
AWKWARD = ["it's", "back\\slash", "naïve, “quoted”", "line\nbreak", "a`b", "50%_x", ""]


@pytest.mark.parametrize("escaped_literals", ["false", "true"])
def test_lookup_and_blocking_keep_awkward_values_exact(spark, escaped_literals):
    spark.conf.set("spark.sql.parser.escapedStringLiterals", escaped_literals)
    try:
        _check_awkward_values(spark)
    finally:
        spark.conf.unset("spark.sql.parser.escapedStringLiterals")


def _check_awkward_values(spark):
    codes = {k: i for i, k in enumerate(AWKWARD)}
    df = spark.createDataFrame([(k,) for k in AWKWARD + ["IT'S", None]], "v string")
    assert [r[0] for r in df.select(code_lookup("v", codes)).collect()] == [*range(len(AWKWARD)), None, None]
    spec = TableSpec(columns=(("v", STRING), ("w", STRING), ("y", STRING)), target="y", dictionary=("v",), indexed=("w",))
    rows = [(k, k) for k in AWKWARD] + [("x", "it's"), ("it's", "zz"), (None, "x")]
    df = spark.createDataFrame(rows, "v string, w string")
    got = [r[0] and tuple(r[0]) for r in df.select(blocking(spec, {"v": codes}, {"w": AWKWARD})).collect()]
    assert got == [None] * len(AWKWARD) + [("v", "unknown_code"), ("w", "unseen_category"), ("v", "null")]


def test_strict_int(spark):
    texts = ["12", "-3", "+3", " 4", "12.5", "1,200", "NA", "∞", "99999999999", "-2147483648", "2147483648", "007", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == [12, -3, None, None, None, None, None, None, None, -2147483648, None, 7, None]


def test_drop_ignores_case_and_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "Abc int, d int")
    assert DropColumns(columns=["abc", "nope"]).transform(df).columns == ["d"]


def test_encoder_in_place_keeps_position(spark):
    df = spark.createDataFrame([("x", "Yes", 1), ("y", "yes", 2)], "k string, OverTime string, n int")
    out = DictionaryEncoder(mapping={"No": 0, "Yes": 1}, inputCol="OverTime", outputCol="OverTime").transform(df)
    assert out.columns == ["k", "OverTime", "n"]
    assert [r.OverTime for r in out.orderBy("k").collect()] == [1, None]


def test_vocabulary_order_and_invalid_handling(spark):
    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "c string")
    labels = collect_labels(vocabulary(train, ["c"]), ["c"])
    assert labels == {"c": ["b", "a", "c"]}
    rows = spark.createDataFrame([(1, "a"), (2, "q"), (3, None)], "id int, c string")
    keep = PipelineModel(indexer_from_labels(labels, CAT, "keep")).transform(rows)
    assert [r.c_Idx for r in keep.orderBy("id").collect()] == [1.0, 3.0, 3.0]
    skip = PipelineModel(indexer_from_labels(labels, CAT, "skip")).transform(rows)
    assert [r.id for r in skip.collect()] == [1]
    with pytest.raises(Exception):
        PipelineModel(indexer_from_labels(labels, CAT, "error")).transform(rows).collect()


def test_vocabulary_ties_by_code_point(spark):
    train = spark.createDataFrame([(v,) for v in ["é", "Z", "a", "z", "Z", "a"]], "c string")
    labels = collect_labels(vocabulary(train, ["c"]), ["c"])
    assert labels["c"] == ["Z", "a", "z", "é"]


def test_csv_lines(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "a,b\r"),
            ("f", 2, "bad,y"),
            ("f", 3, "3"),
            ("f", 4, "4,z,extra"),
            ("f", 5, ""),
            ("f", 6, '"1,200",x'),
            ("f", 7, '5,"q""uote, with comma"\r'),
            ("f", 8, ",w"),
        ],
        "file_name string, line_no int, line string",
    )
    parsed = parse_lines(lines, TINY)
    typed = {r.line_no: (r.a, r.b) for r in typed_rows(parsed, TINY).collect()}
    assert typed == {2: (None, "y"), 3: (3, None), 4: (4, "z"), 6: (None, "x"), 7: (5, 'q"uote, with comma'), 8: (None, "w")}
    bad = {r.line_no: (r.reason, r.n_cells, r.bad_column) for r in quarantine_rows(parsed).collect()}
    assert bad == {2: ("bad_value", 2, "a"), 3: ("short", 1, None), 4: ("long", 3, None), 6: ("bad_value", 2, "a")}
    check = header_check(lines, TINY).collect()[0]
    assert check.header_ok is True and check.n_data_lines == 6


def test_csv_files_read_under_declared_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("x,y\nbad,y\n3\n4,z,extra\n", encoding="utf-8")
    rows = read_csv_files(spark, str(path), TINY).collect()
    assert [tuple(r) for r in rows] == [(None, "y"), (3, None), (4, "z")]


def test_header_missing_or_swapped(spark):
    lines = spark.createDataFrame(
        [("g", 1, "b,a"), ("g", 2, "1,x"), ("h", 2, "1,x")], "file_name string, line_no int, line string"
    )
    got = {r.file_name: r.header_ok for r in header_check(lines, TINY).collect()}
    assert got == {"g": False, "h": False}


def test_keyed_split_depends_only_on_key(spark):
    keys = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = keys.select("k", keyed_split_col("k").alias("s"))
    b = keys.repartition(7, F.col("k") % 3).union(keys.limit(100)).select("k", keyed_split_col("k").alias("s")).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("s = 'train'").count() / 5000
    assert 0.77 < share < 0.83
    # md5("42:1") starts with 590dd1ac
    u = spark.createDataFrame([(1,)], "k long").select(unit_hash("k")).first()[0]
    assert abs(u - 0x590DD1AC / 2**32) < 1e-12


def test_blocking_reports_first_column(spark):
    codes = {c: dict(v) for c, v in ATTRITION.default_codes.items()}
    labels = {"Department": ["Sales"], "EducationField": ["Medical"], "JobRole": ["Manager"]}
    base = {n: (1 if k == INT else "x") for n, k in ATTRITION.scoring_columns}
    base.update(BusinessTravel="Non-Travel", Gender="Male", MaritalStatus="Single", OverTime="No",
                Department="Sales", EducationField="Medical", JobRole="Manager", Over18=None)
    variants = [
        dict(base),
        dict(base, Age=None),
        dict(base, Gender="male"),
        dict(base, JobRole="Chef"),
        dict(base, DailyRate=None, BusinessTravel="Travel Rarely"),
    ]
    schema = ATTRITION.scoring_schema()
    df = spark.createDataFrame([tuple(v[f.name] for f in schema.fields) for v in variants], schema)
    got = [r[0] for r in df.select(blocking(ATTRITION, codes, labels).alias("b")).collect()]
    assert got[0] is None
    assert [(g.column, g.reason) for g in got[1:]] == [
        ("Age", "null"),
        ("Gender", "unknown_code"),
        ("JobRole", "unseen_category"),
        ("BusinessTravel", "unknown_code"),
    ]
