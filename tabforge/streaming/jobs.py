"""Streaming jobs over files landing in a folder.

Every job reads Parquet files as they land (oldest first, a bounded
number of bytes per micro-batch, so many small files share one) and keeps
its progress in a checkpoint folder.  Jobs that answer or score keyed rows remember every key they have
seen in state on disk that never expires.  So a row that is delivered again,
however late, is dropped before any work is done for it, and a micro-batch
costs what its own rows cost, whatever the table holds.  Each micro-batch
becomes one version of the target table, which notes the batch's number; a
batch that is replayed after a restart is skipped there.

Export lines are compared with the stored lines of their months instead, as
batch jobs may ingest the same files.

Models are loaded once when a job starts, not once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforge.plans.exports import ingest_lines
from tabforge.plans.requests import ANSWER_SCHEMA, answer, model_scorer, request_rows_in_workers, stage_keyed
from tabforge.plans.scoring import model_codes, model_labels, score_rows
from tabforge.sources.committed import CommittedTables
from tabforge.spec import ATTRITION

VALIDATION_SCHEMA = "request_id bigint, client_id string, received_at timestamp, status string, n_rows int"
SCORE_SCHEMA = "row_id bigint, batch_id string, submitted_at timestamp, status string, prediction double"
#: Bytes of files that a micro-batch takes; it takes one file at least.
BATCH_BYTES = 1 << 30
#: Most partitions of a stream's shuffles and state: some 32 MB of files each in a full micro-batch.
#: A stream keeps its number for good, and every partition of the state is saved with every micro-batch.
PARTITIONS = 32
#: Keys are remembered on disk; small stores do not reserve space for their logs.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_landing(spark: SparkSession, folder: str, schema: StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets ``values`` in the session for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    """Call ``handler`` for every micro-batch.

    Spark plans a stream without adaptive execution, as the partitions of its state are fixed.
    What a handler does with the rows has no state.  It runs adaptively if the caller's
    session does, so that a small micro-batch takes few tasks and writes few files.
    """
    spark = stream.sparkSession
    adaptive = {"spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")}
    partitions = min(PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def handle(batch: DataFrame, number: int) -> None:
        with _settings(batch.sparkSession, adaptive):
            handler(batch, number)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with _settings(spark, STATE | {"spark.sql.shuffle.partitions": str(partitions)}):
        return writer.start()


def _start_keyed(
    stream: DataFrame, key: str, compute: Callable[[DataFrame], DataFrame], target: str, table: str, schema: str, time_col: str, checkpoint: str, once: bool
) -> StreamingQuery:
    """Store ``compute``'s rows for the first row of each ``key`` that ever arrives.

    The key's column must hold no nulls.  Only this job may write to the table.
    """

    def handle(batch: DataFrame, number: int) -> None:
        tables = CommittedTables(batch.sparkSession, target)
        if tables.last_batch(checkpoint) < number:
            staged = stage_keyed(tables, table, compute(batch), schema, time_col)
            tables.commit({table: staged}, job=checkpoint, batch=number)

    return _start(stream.dropDuplicates([key]), handle, checkpoint, once)


def request_answers(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: PipelineModel,
    target: str,
    checkpoint: str,
    codes=None,
    labels=None,
    once: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Answer requests as they land; each ``request_id`` once, into ``target``.

    Rows are checked with ``codes`` and ``labels`` (the model's own by
    default) and scored by ``model``.
    """
    codes = codes if codes is not None else model_codes(model)
    labels = labels if labels is not None else model_labels(model, ATTRITION)
    scorer = model_scorer(model)

    stream = read_landing(spark, landing, schema, bytes_per_batch)
    return _start_keyed(
        stream, "request_id", lambda batch: answer(batch, codes, labels, scorer, read_rows=request_rows_in_workers),
        target, "answers", ANSWER_SCHEMA, "received_at", checkpoint, once,
    )


def request_validation(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    codes: dict,
    labels: dict,
    target: str,
    checkpoint: str,
    once: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Classify requests as they land; each ``request_id`` once, into ``target``."""

    stream = read_landing(spark, landing, schema, bytes_per_batch)
    return _start_keyed(
        stream, "request_id", lambda batch: answer(batch, codes, labels, read_rows=request_rows_in_workers),
        target, "answers", VALIDATION_SCHEMA, "received_at", checkpoint, once,
    )


def score_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: PipelineModel,
    target: str,
    checkpoint: str,
    once: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Score rows as their submission batches land; each ``row_id`` once, into ``target``."""

    stream = read_landing(spark, landing, schema, bytes_per_batch)
    return _start_keyed(
        stream, "row_id", lambda batch: score_rows(model, batch, "row_id", ("batch_id", "submitted_at")),
        target, "scores", SCORE_SCHEMA, "submitted_at", checkpoint, once,
    )


def ingest_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    once: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Ingest export files as they land (see :func:`tabforge.plans.exports.ingest_lines`).

    An export file may land in any number of pieces, over several
    micro-batches, and again: every line is ingested once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(batch.sparkSession, batch, target)

    return _start(read_landing(spark, landing, schema, bytes_per_batch), handle, checkpoint, once)
