"""Record-level jobs over the staff tables: labels, splits, encodings,
vocabularies, slot layout and data-quality reports.

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame.  Record-level jobs are narrow projections after
the one shuffle that makes records distinct; reports are single-pass
aggregations with partial aggregation before their shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.hashing import keyed_split_col
from tabforge.functions.lookup import in_list, sql_name, sql_string
from tabforge.operators.features import features_array
from tabforge.operators.person_split import split_persons
from tabforge.operators.stages import DropColumns, dictionary_encoders
from tabforge.operators.usability import label_col
from tabforge.operators.vocabulary import stacked_categories
from tabforge.plans import duckdb_sql as _sql
from tabforge.plans.preparation import Preparation
from tabforge.sources.tables import read_codes, read_table, rows_to_score, staff_records
from tabforge.spec import ATTRITION, INT, STRING, TableSpec


def staff_preparation(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> Preparation:
    """The preparation of the labelled staff table under ``root``."""
    return Preparation(read_table(spark, root, "staff_attrition"), read_codes(spark, root, spec), spec, repeated=True)


def latest_employee_records(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """The latest labelled record of each employee, whole and unchanged.

    Outdated records of the same person can so be kept out of training.  Records
    without an employee number or with any label but Yes and No are left out.
    """
    records = read_table(spark, root, "staff_attrition").select("record_id", *spec.names, "extracted_at")
    labelled = records.where(F.col("EmployeeNumber").isNotNull() & F.col(spec.target).isin("Yes", "No"))
    latest = F.max_by(F.struct(*records.columns), F.struct("extracted_at", "record_id")).alias("latest")
    return labelled.groupBy("EmployeeNumber").agg(latest).select("latest.*")


# -- labels and splits ----------------------------------------------------


def split_by_person(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """``(record_id, EmployeeNumber, label, split)`` with nobody on both sides and
    the same share of leavers on each; a record without a number is a person of its own."""
    records = staff_records(spark, root, ["record_id", "EmployeeNumber", spec.target])
    labelled = records.select("record_id", "EmployeeNumber", label_col(spec, read_codes(spark, root, spec)).alias("label"))
    person = F.coalesce(F.concat(F.lit("employee "), F.col("EmployeeNumber")), F.concat(F.lit("record "), F.col("record_id")))
    return split_persons(labelled, person)


def _labels_and_splits(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """``(record_id, label, split)`` read from the key and target columns only."""
    codes = read_codes(spark, root, spec)
    records = staff_records(spark, root, ["record_id", spec.target])
    return records.select(
        "record_id",
        label_col(spec, codes).alias("label"),
        keyed_split_col(F.col("record_id")).alias("split"),
    )


def derive_attrition_label(spark: SparkSession, root: str) -> DataFrame:
    """``(record_id, label)``: Attrition coded 0/1, null for any other text."""
    return _labels_and_splits(spark, root).select("record_id", "label")


def keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """``(record_id, split)`` from the key's hash alone."""
    return staff_records(spark, root, ["record_id"]).select("record_id", keyed_split_col(F.col("record_id")).alias("split"))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records, labelled records and positives per split."""
    return (
        _labels_and_splits(spark, root)
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("label").alias("n_labelled"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .withColumn("positive_rate", F.try_divide(F.col("n_positive").cast("double"), F.col("n_labelled")))
    )


# -- encodings ------------------------------------------------------------


def encode_fixed_categories(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """``(record_id, <dictionary columns>)`` coded in place by the saveable stages."""
    codes = read_codes(spark, root, spec)
    df = staff_records(spark, root, ["record_id", *spec.dictionary])
    for stage in dictionary_encoders(codes, spec.dictionary):
        df = stage.transform(df)
    return df.select("record_id", *spec.dictionary)


def drop_ignored_columns(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Rows to score without the ignored columns (names matched without case)."""
    return DropColumns(columns=[c.lower() for c in spec.ignored]).transform(rows_to_score(spark, root))


# -- vocabulary -----------------------------------------------------------


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """``(column_name, category, idx, n_records)`` learned from usable training records."""
    return staff_preparation(spark, root).vocabulary


def _index_rows(spark: SparkSession, root: str, handle_invalid: str, spec: TableSpec = ATTRITION) -> DataFrame:
    prep = staff_preparation(spark, root, spec)
    indexed = PipelineModel(prep.indexer(handle_invalid)).transform(rows_to_score(spark, root))
    return indexed.select("row_id", *[spec.index_col(c) for c in spec.indexed])


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Training index of each free category; null or unseen values get the vocabulary size."""
    return _index_rows(spark, root, "keep")


def index_categories_skip(spark: SparkSession, root: str) -> DataFrame:
    """Training index of each free category, leaving out rows with a null or unseen value."""
    return _index_rows(spark, root, "skip")


def unseen_categories(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Category values of validation records or rows to score that the vocabulary lacks."""
    prep = staff_preparation(spark, root, spec)
    cols = list(spec.indexed)
    valid = stacked_categories(prep.labelled.where(F.col("split") == "valid"), cols).withColumn("source", F.lit("valid"))
    score = stacked_categories(rows_to_score(spark, root), cols).withColumn("source", F.lit("score"))
    counts = (
        valid.unionByName(score)
        .where(F.col("category").isNotNull())
        .groupBy("source", "column_name", "category")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = prep.vocabulary.select("column_name", "category")
    return counts.join(known, ["column_name", "category"], "left_anti").select("source", "column_name", "category", "n_rows")


def feature_slot_layout(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """One row per feature slot: source column, role and category count."""
    prep = staff_preparation(spark, root, spec)
    layout = spark.createDataFrame(
        [(i, c, spec.role(c)) for i, c in enumerate(spec.slot_columns)],
        "slot int, column_name string, role string",
    )
    vocab_sizes = prep.vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_vocab"))
    code_sizes = (
        read_table(spark, root, "code_maps")
        .groupBy(F.col("map_name").alias("column_name"))
        .agg(F.count_distinct("source_value").alias("n_codes"))
    )
    out = layout.join(vocab_sizes, "column_name", "left").join(code_sizes, "column_name", "left")
    n = F.when(F.col("role") == "indexed", F.col("n_vocab")).when(F.col("role") == "dictionary", F.col("n_codes"))
    return out.select("slot", "column_name", "role", n.cast("int").alias("n_categories"))


# -- prepared features ----------------------------------------------------


def prepare_training_features(spark: SparkSession, root: str) -> DataFrame:
    """``(record_id, split, features, label)`` for usable records in the vocabulary."""
    return staff_preparation(spark, root).prepared_arrays()


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Training vectors flattened to ``(record_id, slot, value)``."""
    prepared = staff_preparation(spark, root).prepared().where(F.col("split") == "train")
    return prepared.select("record_id", F.posexplode(features_array()).alias("slot", "value")).select(
        "record_id", F.col("slot").cast("int"), "value"
    )


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """``(record_id, split, reason, blocking_column)`` of records left out of
    training or validation: ``unlabelled`` (Attrition not a dictionary value),
    else the first blocking column in scoring order, the training vocabulary
    included (``null``, ``unknown_code``, ``unseen_category``)."""
    return staff_preparation(spark, root).quarantine()


# -- quality reports ------------------------------------------------------


def _column_counts(df: DataFrame, table: str, columns: list[str], codes: dict[str, dict[str, int]]) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null, n_outside)`` in one aggregation.

    The aggregate is written as SQL, one call into the JVM for every column.
    """
    aggs = ["count(1) AS n_rows"]
    for i, c in enumerate(columns):
        col = sql_name(c)
        aggs.append(f"count_if({col} IS NULL) AS null_{i}")
        if c in codes:
            aggs.append(f"count_if({col} IS NOT NULL AND NOT {in_list(col, codes[c])}) AS out_{i}")
        else:
            aggs.append(f"CAST(0 AS BIGINT) AS out_{i}")
    wide = df.selectExpr(*aggs)
    rows = ", ".join(
        f"named_struct('column_name', {sql_string(c)}, 'n_null', null_{i}, 'n_outside', out_{i})" for i, c in enumerate(columns)
    )
    return wide.selectExpr(f"{sql_string(table)} AS table_name", "n_rows", f"inline(array({rows}))").select(
        "table_name", "column_name", "n_rows", "n_null", "n_outside"
    )


def feature_quality_report(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Nulls and values outside the fixed dictionaries, per table and column."""
    codes = read_codes(spark, root, spec)
    dict_codes = {c: codes.get(c, {}) for c in [*spec.dictionary, spec.target]}
    staff = _column_counts(staff_records(spark, root), "staff_attrition", [*spec.scoring_names, spec.target], dict_codes)
    score = _column_counts(rows_to_score(spark, root), "staff_to_score", spec.scoring_names, dict_codes)
    return staff.unionByName(score)


_TYPE_NAMES = {INT: "int", STRING: "string"}


def scoring_schema_check(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> DataFrame:
    """Each scoring column with the expected and found types (names matched without case)."""
    return schema_check(spark, rows_to_score(spark, root).schema, spec)


def schema_check(spark: SparkSession, schema: T.StructType, spec: TableSpec = ATTRITION) -> DataFrame:
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    rows = []
    for i, (name, kind) in enumerate(spec.scoring_columns):
        expected = _TYPE_NAMES[kind]
        got = found.get(name.lower())
        rows.append((i, name, expected, got, got == expected))
    return spark.createDataFrame(rows, "position int, column_name string, expected_type string, found_type string, ok boolean")


def check_scoring_schema(schema: T.StructType, spec: TableSpec = ATTRITION) -> None:
    """Raises when a table to score lacks a scoring column or has the wrong type."""
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    bad = [(n, _TYPE_NAMES[k], found.get(n.lower())) for n, k in spec.scoring_columns if found.get(n.lower()) != _TYPE_NAMES[k]]
    if bad:
        raise ValueError(f"table does not fit the scoring schema: {bad}")


# -- DuckDB statements of the results above ----------------------------------


RECORD_LABELS_SQL = _sql.staff_sql("SELECT record_id, label FROM lab")

RECORD_SPLITS_SQL = _sql.staff_sql("SELECT record_id, split FROM lab")

SPLIT_COUNTS_SQL = _sql.staff_sql(
    """SELECT split, count(*) AS n_records, count(label) AS n_labelled,
       count(*) FILTER (WHERE label = 1) AS n_positive,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS positive_rate
FROM lab GROUP BY split"""
)

FIXED_CODES_SQL = _sql.staff_sql(
    "SELECT record_id, " + ", ".join(f"{c}_code AS {c}" for c in _sql.DICT_COLS) + " FROM lab"
)

WITHOUT_IGNORED_SQL = "SELECT * EXCLUDE (Over18) FROM staff_to_score"

VOCABULARY_SQL = _sql.staff_sql("SELECT column_name, category, idx, n_records FROM vocab")

_VOCAB_SIZE = "(SELECT count(*) FROM vocab WHERE column_name = '{c}')::DOUBLE"

INDEXES_WITH_EXTRA_BUCKET_SQL = _sql.staff_sql(
    "SELECT s.row_id, "
    + ", ".join(f"coalesce(v_{c}.idx, {_VOCAB_SIZE.format(c=c)}) AS {c}_Idx" for c in _sql.INDEXED)
    + "\nFROM staff_to_score s\n"
    + "\n".join(f"LEFT JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = s.{c}" for c in _sql.INDEXED)
)

INDEXES_OF_KNOWN_ROWS_SQL = _sql.staff_sql(
    "SELECT s.row_id, "
    + ", ".join(f"v_{c}.idx AS {c}_Idx" for c in _sql.INDEXED)
    + "\nFROM staff_to_score s\n"
    + "\n".join(f"JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = s.{c}" for c in _sql.INDEXED)
)

UNSEEN_VALUES_SQL = _sql.staff_sql(
    "SELECT source, column_name, category, count(*) AS n_rows FROM (\n  "
    + "\n  UNION ALL ".join(
        [f"SELECT 'valid' AS source, '{c}' AS column_name, {c} AS category FROM lab WHERE split = 'valid'" for c in _sql.INDEXED]
        + [f"SELECT 'score', '{c}', {c} FROM staff_to_score" for c in _sql.INDEXED]
    )
    + "\n) x WHERE category IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM vocab v WHERE v.column_name = x.column_name AND v.category = x.category)\n"
    "GROUP BY source, column_name, category"
)

SLOT_LAYOUT_SQL = _sql.staff_sql(
    "SELECT l.slot, l.column_name, l.role, (CASE WHEN l.role = 'indexed' THEN vs.n WHEN l.role = 'dictionary' THEN cs.n END)::INT AS n_categories\n"
    "FROM (VALUES "
    + ", ".join(f"({i}, '{c}', '{ATTRITION.role(c)}')" for i, c in enumerate(ATTRITION.slot_columns))
    + ") l(slot, column_name, role)\n"
    "LEFT JOIN (SELECT column_name, count(*) AS n FROM vocab GROUP BY column_name) vs ON vs.column_name = l.column_name\n"
    "LEFT JOIN (SELECT map_name, count(DISTINCT source_value) AS n FROM code_maps GROUP BY map_name) cs ON cs.map_name = l.column_name"
)

_PREPARED_JOINS = "\n".join(
    f"JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.category = u.{c}" for c in _sql.INDEXED
)
_PREPARED_SLOTS = ", ".join(
    f"v_{c}.idx" if c in _sql.INDEXED else (f"u.{c}_code::DOUBLE" if c in _sql.DICT_COLS else f"u.{c}::DOUBLE")
    for c in ATTRITION.slot_columns
)

TRAINING_FEATURES_SQL = _sql.staff_sql(
    f"SELECT u.record_id, u.split, [{_PREPARED_SLOTS}]::DOUBLE[] AS features, u.label FROM usable u\n{_PREPARED_JOINS}"
)

TRAINING_SLOT_VALUES_SQL = _sql.staff_sql(
    "SELECT record_id, slot::INT AS slot, value FROM (\n"
    f"  SELECT u.record_id, unnest(range(0, {len(ATTRITION.slot_columns)})) AS slot, unnest([{_PREPARED_SLOTS}]) AS value\n"
    f"  FROM usable u\n{_PREPARED_JOINS}\n  WHERE u.split = 'train')"
)


def _quality_branch(table: str, col: str, source: str) -> str:
    if col in [*_sql.DICT_COLS, ATTRITION.target]:
        outside = (
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_maps m "
            f"WHERE m.map_name = '{col}' AND m.source_value = t.{col}))"
        )
    else:
        outside = "0::BIGINT"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS n_null, {outside} AS n_outside FROM {source} t"
    )


COLUMN_QUALITY_SQL = _sql.staff_sql(
    "\nUNION ALL ".join(
        [_quality_branch("staff_attrition", c, "recs") for c in [*ATTRITION.scoring_names, ATTRITION.target]]
        + [_quality_branch("staff_to_score", c, "staff_to_score") for c in ATTRITION.scoring_names]
    )
)

SCORING_SCHEMA_SQL = (
    "WITH expected(position, column_name, expected_type) AS (VALUES "
    + ", ".join(f"({i}, '{n}', '{_TYPE_NAMES[k]}')" for i, (n, k) in enumerate(ATTRITION.scoring_columns))
    + "),\nfound AS (SELECT lower(column_name) AS lname, CASE data_type WHEN 'INTEGER' THEN 'int' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS found_type "
    "FROM information_schema.columns WHERE table_name = 'staff_to_score')\n"
    "SELECT e.position, e.column_name, e.expected_type, f.found_type, coalesce(f.found_type = e.expected_type, false) AS ok "
    "FROM expected e LEFT JOIN found f ON f.lname = lower(e.column_name)"
)

QUARANTINED_RECORDS_SQL = _sql.staff_sql(
    f"""SELECT s.record_id, s.split,
       CASE WHEN s.label IS NULL THEN 'unlabelled' ELSE {_sql.BLOCK_REASON} END AS reason,
       CASE WHEN s.label IS NULL THEN '{ATTRITION.target}' ELSE {_sql.BLOCK_COLUMN} END AS blocking_column
FROM lab s
  {_sql.scoring_joins('s')}
WHERE s.label IS NULL OR ({_sql.BLOCK_REASON}) IS NOT NULL"""
)

LATEST_RECORDS_SQL = f"""SELECT record_id, {", ".join(ATTRITION.names)}, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY EmployeeNumber ORDER BY extracted_at DESC, record_id DESC) AS n
  FROM staff_attrition WHERE Attrition IN ('Yes', 'No') AND EmployeeNumber IS NOT NULL
) WHERE n = 1"""
