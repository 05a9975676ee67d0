"""Reading the input tables.

Every table is read lazily from Parquet, so Catalyst prunes columns and
pushes filters into the scan.  Tables whose promise allows repeated rows
are made distinct by their key with one shuffle on that key; partial
aggregation before the shuffle collapses a key repeated many times on the
map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.lookup import sql_name
from tabforge.spec import ATTRITION, TableSpec

# The largest dictionary table collected to the driver; code tables are
# small by nature (the attrition one has 12 rows).
MAX_CODE_ROWS = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, with its times as UTC instants."""
    return utc_instants(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def utc_instants(df: DataFrame) -> DataFrame:
    """Times stored without a zone (``timestamp_ntz``) read as UTC instants.

    The tables record UTC wall-clock times; as ``timestamp`` they compare,
    order and convert correctly whatever the session's time zone is.  Other
    columns, and column pruning into the scan, are unaffected.
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df

    # Adding up days and parts of a day never passes through local time, which
    # has hours twice or not at all when clocks change.
    def as_instant(name: str):
        c = sql_name(name)
        minutes = f"(unix_date(CAST({c} AS DATE)) * 1440L + hour({c}) * 60 + minute({c}))"
        return F.expr(f"timestamp_micros({minutes} * 60000000L + CAST(extract(SECOND FROM {c}) * 1000000 AS BIGINT))").alias(name)

    return df.select(*[as_instant(c) if c in ntz else F.col(c) for c in df.columns])


def utc_day(column: str | Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key.  Only for tables whose rows with equal keys are copies.

    The result is hash-partitioned on ``key``, so later grouping by the key
    (answers regrouped per request, say) needs no second shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per key of a table whose repeated keys repeat the whole row.

    Grouping on every column runs as a hash aggregate, with the copies
    collapsed before the shuffle; keeping the first row of each key
    (``dropDuplicates(key)``) would sort every row on both sides of it.
    Use it where nothing later relies on partitioning by the key.
    """
    return df.distinct()


def staff_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled staff records, one row per ``record_id`` (a repeated
    ``record_id`` is a whole repeated row).

    With ``columns`` only those are read: copies stay copies after a
    projection, so the projection goes before the deduplication and the
    scan reads just those columns.
    """
    table = read_table(spark, root, "staff_attrition")
    if columns is not None:
        table = table.select(*columns)
    return distinct_copies(table)


def rows_to_score(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled rows to score (``row_id`` is unique)."""
    return read_table(spark, root, "staff_to_score")


def load_codes(code_maps: DataFrame | None, spec: TableSpec = ATTRITION) -> dict[str, dict[str, int]]:
    """Dictionaries ``{column: {source_value: code}}`` from a code table.

    The table is collected, so its size is checked first; without a table
    the specification's own dictionaries are used.
    """
    if code_maps is None:
        return {k: dict(v) for k, v in spec.default_codes.items()}
    rows = code_maps.select("map_name", "source_value", "code").limit(MAX_CODE_ROWS + 1).collect()
    if len(rows) > MAX_CODE_ROWS:
        raise ValueError(f"code table has more than {MAX_CODE_ROWS} rows")
    codes: dict[str, dict[str, int]] = {}
    for r in rows:
        if r["map_name"] is None or r["source_value"] is None or r["code"] is None:
            continue
        codes.setdefault(r["map_name"], {})[r["source_value"]] = int(r["code"])
    return codes


def read_codes(spark: SparkSession, root: str, spec: TableSpec = ATTRITION) -> dict[str, dict[str, int]]:
    return load_codes(read_table(spark, root, "code_maps"), spec)
