"""Jobs over raw CSV export lines: parse, check headers, quarantine, ingest,
and train straight from the exports.

Ingest lands clean typed rows and, in a quarantine table, bad lines, both
partitioned by export month and committed as one version (see
:mod:`tabforge.sources.committed`).  Lines that either table holds are
skipped, so a rerun, a restart after a stop at any point, or a second
ingest at the same time adds nothing twice and loses nothing.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.plans import duckdb_sql as _sql
from tabforge.plans.models import train_and_publish
from tabforge.plans.preparation import Preparation
from tabforge.plans.requests import written_answers
from tabforge.session import fresh_name, work_dir
from tabforge.sources.committed import CommittedTables
from tabforge.sources.csv_exports import (
    clean_rows,
    export_month,
    header_check,
    parse_lines,
    quarantine_rows,
    read_csv_files,
    typed_rows,
    write_csv_files,
)
from tabforge.sources.tables import load_codes, read_table, staff_records
from tabforge.spec import ATTRITION, TableSpec
from tabforge.operators.persistence import ModelStore

TYPED = "typed"
QUARANTINE = "quarantine"
KEY = "line_key"
LINE = ["file_name", "line_no"]


def typed_schema(spec: TableSpec = ATTRITION) -> T.StructType:
    fields = [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("export_month", T.StringType()),
    ]
    return T.StructType(fields + list(spec.training_schema().fields))


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_cells", T.IntegerType()),
        T.StructField("bad_column", T.StringType()),
        T.StructField("export_month", T.StringType()),
    ]
)

def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attrition_csv")


def read_attrition_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every data line typed under the declared 35-column schema."""
    return typed_rows(parse_lines(export_lines(spark, root)))


def csv_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that do not parse cleanly, with the reason."""
    return quarantine_rows(parse_lines(export_lines(spark, root)))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: whether its header is the declared one, and its data-line count."""
    return header_check(export_lines(spark, root))


def staff_csv_round_trip(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Labelled staff records exported as headered CSV files in the training
    layout, then read back under the declared schema.

    The export is what a CSV-fed training run reads; reading it back gives every
    record unchanged: nulls, empty strings, blanks, quotes, commas and line breaks.
    """
    path = work_dir(spark, "csv", fresh_name("staff"))
    write_csv_files(staff_records(spark, root, ["record_id", *spec.names]).select(*spec.names), path)
    return read_csv_files(spark, path, spec)


def ingest_lines(spark: SparkSession, lines: DataFrame, target: str, spec: TableSpec = ATTRITION) -> int:
    """Ingest the lines of export files that ``target`` does not hold yet.

    A file's lines may come in any number of calls, again, and from several writers
    at once: a line is known by its file and number, and only the months at hand are
    read for comparison.  Returns the version of the tables that has all lines.
    """
    tables = CommittedTables(spark, target)
    since = tables.log.latest()
    months = [row[0] for row in lines.select(export_month()).distinct().collect()]
    stored = [
        # Files without a month in their name share the partition of null.
        tables.read(name, schema, since).where(F.coalesce("export_month", F.lit("")).isin(months)).select(*LINE)
        for name, schema in ((TYPED, typed_schema(spec)), (QUARANTINE, QUARANTINE_SCHEMA))
    ]
    todo = lines.dropDuplicates(LINE).join(stored[0].union(stored[1]), LINE, "left_anti")
    parsed = parse_lines(todo, spec).persist(StorageLevel.MEMORY_AND_DISK)
    staged = {
        TYPED: tables.stage(TYPED, clean_rows(parsed, spec), ("export_month",)),
        QUARANTINE: tables.stage(QUARANTINE, quarantine_rows(parsed).withColumn("export_month", export_month()), ("export_month",)),
    }
    parsed.unpersist()
    return tables.commit(staged, LINE, since)


def ingested_rows(spark: SparkSession, target: str, spec: TableSpec = ATTRITION) -> DataFrame:
    return CommittedTables(spark, target).read(TYPED, typed_schema(spec))


def ingested_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return CommittedTables(spark, target).read(QUARANTINE, QUARANTINE_SCHEMA).drop("export_month")


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """``(file_name, n_typed, n_quarantined)`` of each file with ingested lines."""
    counts = [
        rows.groupBy("file_name").agg(*(F.count("*").alias(name) if name == counted else F.lit(0).cast("bigint").alias(name) for name in ("n_typed", "n_quarantined")))
        for rows, counted in ((ingested_rows(spark, target), "n_typed"), (ingested_quarantine(spark, target), "n_quarantined"))
    ]
    return counts[0].union(counts[1]).groupBy("file_name").agg(F.sum("n_typed").alias("n_typed"), F.sum("n_quarantined").alias("n_quarantined"))


def concurrent_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Two ingests of all export files at the same time into one new target; per
    file, the lines that each of its tables then holds."""
    lines, target = export_lines(spark, root), work_dir(spark, "ingest", fresh_name("shared"))
    with ThreadPoolExecutor(2) as writers:
        for ingest in [writers.submit(ingest_lines, spark, lines, target) for _ in range(2)]:
            ingest.result()
    files = lines.select("file_name", export_month().alias("export_month")).distinct()
    return files.join(ingested_files(spark, target), "file_name", "left").na.fill(0, ["n_typed", "n_quarantined"])


def exports_target(spark: SparkSession, root: str) -> str:
    """The folder that the exports under ``root`` are landed in, the same in every run."""
    return work_dir(spark, "ingest", f"exports-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}")


def exports_store(spark: SparkSession, root: str) -> ModelStore:
    """The models trained on the exports under ``root``, one version for each training run."""
    return ModelStore(spark, exports_target(spark, root) + "/models")


def ingest_attrition_exports(spark: SparkSession, root: str) -> DataFrame:
    """Land every export file once as a typed table partitioned by month; returns the typed rows."""
    target = exports_target(spark, root)
    ingest_lines(spark, export_lines(spark, root), target)
    return ingested_rows(spark, target)


def train_attrition_model(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Whole training run from raw exports: ingest, label, split by line key, fit, evaluate, publish."""
    target = exports_target(spark, root)
    ingest_lines(spark, export_lines(spark, root), target)
    rows = ingested_rows(spark, target, spec)
    records = rows.select(F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias(KEY), *spec.names)
    codes = load_codes(read_table(spark, root, "code_maps"), spec)
    prep = Preparation(records, codes, spec, key=KEY)
    fitted, m = train_and_publish(prep, exports_store(spark, root))
    fitted.release()
    bad = ingested_quarantine(spark, target).count()
    return spark.createDataFrame(
        [(m["n_records"] + bad, bad, m["n_train"], m["n_valid"], m["rmse"], m["baseline_rmse"])],
        "n_lines bigint, n_quarantined bigint, n_train bigint, n_valid bigint, rmse double, baseline_rmse double",
    )


def serve_exports_model(spark: SparkSession, root: str) -> DataFrame:
    """From raw exports to served answers: trains on the exports, publishes the
    model, reads it back and answers the logged requests with it."""
    train_attrition_model(spark, root)
    return written_answers(spark, root, exports_store(spark, root).load())


# -- DuckDB statements of the results above ----------------------------------


def _duck_value(i: int, kind: str) -> str:
    raw = f"c{i}"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
    return raw


def _duck_bad(i: int, name: str, kind: str) -> str:
    return f"WHEN c{i} IS NOT NULL AND NOT (regexp_full_match(c{i}, '-?[0-9]+') AND TRY_CAST(c{i} AS INTEGER) IS NOT NULL) THEN '{name}'"


_N = len(ATTRITION.columns)
_UNQUOTE = (
    "CASE WHEN x = '' THEN NULL WHEN regexp_full_match(x, '\"(?:[^\"]|\"\")*\"') "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)

PARSED_LINES_CTES = (
    "l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM attrition_csv),\n"
    "s AS (SELECT *, regexp_extract_all(',' || t, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) AS cells FROM l),\n"
    "u AS (SELECT file_name, line_no, t, len(cells) AS n_cells, "
    + ", ".join(f"(SELECT {_UNQUOTE} FROM (SELECT cells[{i + 1}] AS x)) AS c{i}" for i in range(_N))
    + " FROM s),\n"
    "p AS (SELECT file_name, line_no, n_cells, "
    + "CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'empty' ELSE 'data' END AS kind, "
    + "CASE "
    + " ".join(_duck_bad(i, n, k) for i, (n, k) in enumerate(ATTRITION.columns) if k == "int")
    + " END AS bad_column, "
    + ", ".join(f"{_duck_value(i, k)} AS {n}" for i, (n, k) in enumerate(ATTRITION.columns))
    + " FROM u),\n"
    f"q AS (SELECT *, CASE WHEN kind <> 'data' THEN NULL WHEN n_cells < {_N} THEN 'short' WHEN n_cells > {_N} THEN 'long' "
    "WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason FROM p)"
)

TYPED_LINES_SQL = f"WITH {PARSED_LINES_CTES}\nSELECT file_name, line_no, {', '.join(ATTRITION.names)} FROM q WHERE kind = 'data'"

BAD_LINES_SQL = f"WITH {PARSED_LINES_CTES}\nSELECT file_name, line_no, reason, n_cells::INT AS n_cells, bad_column FROM q WHERE reason IS NOT NULL"

CLEAN_LINES_SQL = (
    f"WITH {PARSED_LINES_CTES}\nSELECT file_name, line_no, regexp_extract(file_name, 'hr_attrition_([0-9]{{6}})', 1) AS export_month, "
    f"{', '.join(ATTRITION.names)} FROM q WHERE kind = 'data' AND reason IS NULL"
)

HEADER_CHECK_SQL = (
    "SELECT file_name, coalesce(bool_or(line_no = 1 AND regexp_replace(line, '\\r$', '') = '"
    + ",".join(ATTRITION.names)
    + "'), false) AS header_ok, count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> '') AS n_data_lines "
    "FROM attrition_csv GROUP BY file_name"
)

LINES_BY_FILE_SQL = f"""WITH {PARSED_LINES_CTES}
SELECT file_name, regexp_extract(file_name, 'hr_attrition_([0-9]{{6}})', 1) AS export_month,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS n_typed, count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
FROM q GROUP BY ALL"""

STAFF_CSV_SQL = _sql.staff_sql(f"SELECT {', '.join(ATTRITION.names)} FROM recs")
