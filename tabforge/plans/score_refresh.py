"""Current scores of all employees, kept up to date as rows arrive.

Each refresh merges the rows that arrived with those stored for the same employees
and writes the result to a folder of its own; of an employee's rows the one in the
newest folder counts.  The forest runs only for employees who are new, whose
features changed, or whose score came from another model.  The table keeps each
employee's row as it was sent, so a new model can score everyone again without
the old arrivals.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.features import features_array
from tabforge.operators.persistence import ModelStore
from tabforge.operators.usability import blocking
from tabforge.plans.models import ensure_staff_model
from tabforge.plans.scoring import model_codes, model_labels
from tabforge.plans.staff_reports import check_scoring_schema
from tabforge.session import Files, fresh_name, work_dir
from tabforge.sources.committed import VersionLog
from tabforge.sources.tables import rows_to_score, utc_day
from tabforge.spec import ATTRITION, TableSpec

EMPLOYEE = "EmployeeNumber"
#: What is remembered of an employee's last score.
SCORED = "features array<double>, model string, prediction double, months array<string>"
#: A table in so many folders is written anew as one.
FOLDERS = 8
#: A table of fewer bytes is written anew at once, which is quicker than reading several folders.
SMALL = 32 << 20
#: The numbers of so many employees fit into the memory of every task.
FEW_EMPLOYEES = 1_000_000


def _schema(spec: TableSpec) -> str:
    given = ", ".join(f"{name}: {kind}" for name, kind in spec.scoring_columns)
    return f"{EMPLOYEE} int, sent struct<submitted_at: timestamp, row_id: bigint>, given struct<{given}>, {SCORED}"


def _note(log: VersionLog, number: int) -> dict:
    note = log.read(number) if number else {"folders": [], "bytes": 0, "model": None}
    # Notes of tables that were always written whole name one folder.
    return note if "folders" in note else note | {"folders": [note["folder"]], "bytes": 0}


def _employees(rows: DataFrame) -> DataFrame:
    """The employees of ``rows``, sent to every task if they are few."""
    found = rows.select(EMPLOYEE).distinct()
    return F.broadcast(found) if rows.count() <= FEW_EMPLOYEES else found


def _rows(spark: SparkSession, target: str, folders: list[str], spec: TableSpec, employees: DataFrame | None = None) -> DataFrame:
    """Every employee's row, or that of the given ``employees``, from the newest of the ``folders`` that has one."""
    if not folders:
        return spark.createDataFrame([], _schema(spec))
    parts = (spark.read.schema(_schema(spec)).parquet(f"{target}/{folder}").withColumn("place", F.lit(n)) for n, folder in enumerate(folders))
    found = reduce(DataFrame.union, parts)
    if employees is not None:
        found = found.join(employees, EMPLOYEE, "left_semi")
    if len(folders) > 1:
        found = found.groupBy(EMPLOYEE).agg(F.max_by(F.struct(*found.columns[1:]), "place").alias("row")).select(EMPLOYEE, "row.*")
    return found.drop("place")


def stored_scores(spark: SparkSession, target: str, spec: TableSpec = ATTRITION, version: int | None = None) -> DataFrame:
    """The table in ``target`` after its latest refresh, or after an earlier one."""
    log = VersionLog(spark, f"{target}/_versions")
    return _rows(spark, target, _note(log, log.latest() if version is None else version)["folders"], spec)


def latest_rows(stored: DataFrame, arrived: DataFrame, spec: TableSpec = ATTRITION) -> DataFrame:
    """Each employee's latest row, ``sent`` and ``given``, and what is stored of their score in ``before``."""
    before = F.struct("features", "model", "prediction", "months").alias("before")
    known = stored.select(EMPLOYEE, "sent", "given", before)
    new = arrived.select(
        EMPLOYEE,
        F.struct("submitted_at", "row_id").alias("sent"),
        F.struct(*spec.scoring_names).alias("given"),
        F.lit(None).cast(known.schema["before"].dataType).alias("before"),
    )
    last = F.max(F.struct("sent", "given")).alias("last")
    return known.union(new).groupBy(EMPLOYEE).agg(last, F.max("before").alias("before")).select("last.*", "before")


def judged(latest: DataFrame, model: PipelineModel, version: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """The rows of ``latest`` with their features, and whether a score is ``due``.

    None is for rows that the model cannot score; their features are null.
    """
    usable = blocking(spec, model_codes(model), model_labels(model, spec)).isNull()
    rows = latest.select("given.*", "sent", "given", "before").withColumn("usable", usable)
    prepared = PipelineModel(model.stages[:-1]).transform(rows)
    values = F.when(F.col("usable"), features_array())
    same = values.eqNullSafe(F.col("before.features")) & F.col("before.model").eqNullSafe(F.lit(version))
    return prepared.select(EMPLOYEE, "sent", "given", "before", "usable", "features", values.alias("values"), (F.col("usable") & ~same).alias("due"))


def scored(rows: DataFrame, model: PipelineModel, version: str, month: str) -> DataFrame:
    """The new table from :func:`judged` rows: scores where they are due, all others as they were.

    A stored row that the present model cannot score loses its prediction, until
    a model or a newer row makes one possible.
    """

    def table(part: DataFrame, prediction: Column, months: Column) -> DataFrame:
        return part.select(
            EMPLOYEE, "sent", "given", F.col("values").alias("features"), F.lit(version).alias("model"), prediction.alias("prediction"), months.alias("months")
        )

    months = F.array_union(F.coalesce("before.months", F.array().cast("array<string>")), F.array(F.lit(month)))
    due = table(model.stages[-1].transform(rows.where("due")), F.col("prediction"), months)
    return due.union(table(rows.where("not due"), F.when(F.col("usable"), F.col("before.prediction")), F.col("before.months")))


def refresh_scores(arrived: DataFrame, month: str, store: ModelStore, target: str, spec: TableSpec = ATTRITION) -> int:
    """Brings the table in ``target`` up to date with the rows that arrived in ``month`` (yyyyMM).

    Rows may come again, late or in parts: only a later row replaces an employee's
    current one.  Rows that the model cannot score are left out.  Of refreshes at
    the same time, the later one starts again from the result of the other.
    Returns the table's new version.
    """
    check_scoring_schema(arrived.schema, spec)
    spark = arrived.sparkSession
    version = store.current()
    model = store.load(version)
    usable = arrived.where(blocking(spec, model_codes(model), model_labels(model, spec)).isNull())
    log, files = VersionLog(spark, f"{target}/_versions"), Files(spark, target)
    while True:
        number, folder = log.latest(), fresh_name("scores")
        note = _note(log, number)
        # Under the same model nothing changes for employees without new rows.
        part = note["model"] == version and len(note["folders"]) < FOLDERS and note["bytes"] >= SMALL
        stored = _rows(spark, target, note["folders"], spec, _employees(usable) if part else None)
        rows = judged(latest_rows(stored, usable, spec), model, version, spec).persist(StorageLevel.MEMORY_AND_DISK)
        scored(rows, model, version, month).write.parquet(f"{target}/{folder}")
        rows.unpersist()
        folders = [*note["folders"], folder] if part else [folder]
        size = files.size(f"{target}/{folder}") + (note["bytes"] if part else 0)
        if log.add(number + 1, {"folders": folders, "bytes": size, "month": month, "model": version}):
            return number + 1


def refresh_staff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's current score after all months of rows to score, refreshed one month at a time.

    ``scored_month`` is the last month in which the employee was scored, and
    ``n_scored`` the number of such months.
    """
    store, target = ensure_staff_model(spark, root), work_dir(spark, "scores", fresh_name("current"))
    rows = rows_to_score(spark, root).withColumn("month", F.date_format(utc_day("submitted_at"), "yyyyMM"))
    for month in sorted(row.month for row in rows.select("month").distinct().collect()):
        refresh_scores(rows.where(F.col("month") == month).drop("month"), month, store, target)
    return stored_scores(spark, target).select(
        EMPLOYEE, "sent.row_id", "prediction", F.array_max("months").alias("scored_month"), F.size("months").cast("bigint").alias("n_scored")
    )
