"""Parsing CSV export lines under a declared schema.

Exports arrive as a table of raw lines ``(file_name, line_no, line)``.
Line 1 of each file is its header; empty lines are skipped; every other
line is a data line whose cells fill the declared columns by position.
Parsing is a chain of native projections (regular expressions and casts),
so it runs in whole-stage code generation with no shuffle.

A data line is quarantined when it has fewer or more cells than the schema
or an INT cell that is not an optional minus sign and digits within 32
bits.  Typed rows keep every data line; an unparsable INT cell is null.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.csvtext import csv_cells, strip_one_cr, unquote_cell_sql
from tabforge.functions.lookup import sql_name, sql_string, strict_int_sql
from tabforge.session import Files, fresh_name
from tabforge.sources.csv_files import read_csv
from tabforge.spec import ATTRITION, INT, TableSpec

SHORT = "short"
LONG = "long"
BAD_VALUE = "bad_value"


def parse_lines(lines: DataFrame, spec: TableSpec = ATTRITION) -> DataFrame:
    """Every line with ``kind`` (header, empty, data), cell count, typed columns and quarantine reason."""
    n = len(spec.columns)
    text = lines.select("file_name", "line_no", strip_one_cr(F.col("line")).alias("_text"))
    split = text.select("file_name", "line_no", "_text", csv_cells(F.col("_text")).alias("_cells"))
    # The wide steps are written as SQL: one call into the JVM per step
    # however many columns the schema has.
    cells = split.selectExpr(
        "file_name",
        "line_no",
        "_text",
        "size(_cells) AS n_cells",
        *[f"{unquote_cell_sql(f'get(_cells, {i})')} AS _c{i}" for i in range(n)],
    )
    typed: list[str] = []
    bad: list[str] = []
    for i, (name, kind) in enumerate(spec.columns):
        if kind == INT:
            value = strict_int_sql(f"_c{i}")
            bad.append(f"CASE WHEN _c{i} IS NOT NULL AND ({value}) IS NULL THEN {sql_string(name)} END")
        else:
            value = f"_c{i}"
        typed.append(f"{value} AS {sql_name(name)}")
    bad_column = f"coalesce({', '.join(bad)})" if bad else "CAST(NULL AS STRING)"
    kind = "CASE WHEN line_no = 1 THEN 'header' WHEN _text = '' THEN 'empty' ELSE 'data' END"
    parsed = cells.selectExpr("file_name", "line_no", "_text", f"{kind} AS kind", "n_cells", f"{bad_column} AS bad_column", *typed)
    reason = (
        F.when(F.col("n_cells") < n, F.lit(SHORT))
        .when(F.col("n_cells") > n, F.lit(LONG))
        .when(F.col("bad_column").isNotNull(), F.lit(BAD_VALUE))
    )
    out = parsed.withColumn("reason", F.when(F.col("kind") == "data", reason))
    # The parsed lines come out of a generator, so a filter on any derived
    # column (the quarantine reason, say) stays above it.  Pushed into the
    # projections instead, it would be rewritten into copies of the cell
    # splitting and typing, evaluated again for every reference.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def typed_rows(parsed: DataFrame, spec: TableSpec = ATTRITION) -> DataFrame:
    """``(file_name, line_no, <declared columns>)`` for every data line."""
    return parsed.where(F.col("kind") == "data").select("file_name", "line_no", *spec.names)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """``(file_name, line_no, reason, n_cells, bad_column)`` of data lines that do not parse cleanly."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "n_cells", "bad_column")


def export_month() -> Column:
    """The month in an export file's name."""
    return F.regexp_extract(F.col("file_name"), r"hr_attrition_([0-9]{6})", 1)


def clean_rows(parsed: DataFrame, spec: TableSpec = ATTRITION) -> DataFrame:
    """Typed rows of clean data lines, with ``export_month`` from the file name."""
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "file_name", "line_no", export_month().alias("export_month"), *spec.names
    )


def header_check(lines: DataFrame, spec: TableSpec = ATTRITION) -> DataFrame:
    """Per file: whether line 1 is exactly the declared header, and its count of non-empty data lines."""
    expected = ",".join(spec.names)
    text = strip_one_cr(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, text == F.lit(expected))), F.lit(False)).alias("header_ok"),
        F.count_if((F.col("line_no") != 1) & (text != F.lit(""))).alias("n_data_lines"),
    )


def read_csv_files(spark: SparkSession, path: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Headered CSV files under the declared schema, each read by many tasks.

    The header's names are not used (see :func:`tabforge.sources.csv_files.read_csv`).
    """
    return read_csv(spark, path, spec.training_schema())


def write_csv_files(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV files, headered unless told otherwise, that :func:`tabforge.sources.csv_files.read_csv`
    reads back exactly: blanks at either end, line breaks, nulls and empty strings included."""
    (
        df.write.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .mode("errorifexists")
        .csv(path)
    )


def _put(part: tuple[str, str, int]) -> None:
    """Copies a file to its place in another one."""
    source, target, start = part
    with open(source, "rb") as old, os.fdopen(os.open(target, os.O_CREAT | os.O_WRONLY, 0o644), "wb") as new:
        new.seek(start)
        shutil.copyfileobj(old, new, 1 << 20)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headered CSV file in the new folder ``path``, as :func:`write_csv_files` does.

    Every task writes its own rows, then copies them to their place in the file.  That
    takes a local or mounted disk; other file systems fill a file from one task only.
    """
    spark = df.sparkSession
    files = Files(spark, path)
    target = files.local(f"{path}/rows.csv")
    if target is None:
        return write_csv_files(df.coalesce(1), path)
    parts = f"{path}-{fresh_name('parts')}"
    write_csv_files(df.limit(0), f"{parts}/1-header")
    write_csv_files(df, f"{parts}/2-rows", header=False)
    places, start = [], 0
    for folder in files.children(parts):
        for name in files.children(f"{parts}/{folder}"):
            part = f"{parts}/{folder}/{name}"
            places.append((files.local(part), target, start))
            start += files.size(part)
    files.mkdirs(path)
    spark.sparkContext.parallelize(places, len(places)).foreach(_put)
    files.remove(parts)
