"""Exact duplicates, found by a stream that remembers every text it has seen.

Texts are equal when their bytes are, after lower-casing A-Z.  The stream keeps
one entry for each digest in disk-backed state that never expires: the largest
id seen, the place of its row in the source files, and the number of rows.  A
digest alone does not decide: the full bytes of all rows that met another one
are compared, and texts that only share a digest are told apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforge.functions.batches import in_parts
from tabforge.session import fresh_name, work_dir

#: Bytes of the SHA-256 digest that state is keyed by.
DIGEST_BYTES = 32
#: Digests of repeated texts, at some 50 bytes each, that are sent to every
#: executor at once; more are joined by a shuffle.
BROADCAST_DIGESTS = 200_000
#: State lives on disk; its many small stores do not reserve space for their logs.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SIGNED = "id long, place string, digest binary, sha256 string"


def _one_row_each(docs: DataFrame) -> bool:
    """Whether each row is a row of a file of its own, as far as the plan tells."""
    node = docs._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.children().head()
    return node.nodeName() == "LogicalRelation" and "_metadata" in {column.name() for column in _columns(node.metadataOutput())}


def _columns(found) -> list:
    return [found.apply(n) for n in range(found.size())]


def placed(docs: DataFrame, name: str = "place") -> DataFrame:
    """``docs`` with the column ``name``, the file and row that hold each row.

    A table that is more than a selection from files, and so may have several rows
    for one in a file, is written to the shared folder first.  A column of that
    name is replaced.
    """
    own = [F.col(f"`{column}`") for column in docs.columns if column.lower() != name.lower()]
    if not _one_row_each(docs):
        spark = docs.sparkSession
        folder = work_dir(spark, "texts", fresh_name())
        docs.write.parquet(folder)
        docs = spark.read.schema(docs.schema).parquet(folder)
    return docs.select(*own, F.concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias(name))


def _signer(with_text: bool):
    size = DIGEST_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [(text.as_py() or b"").lower() for text in batch["text"].cast(pa.large_binary())]
            hashes = [hashlib.sha256(text) for text in texts]
            columns = [batch["id"], batch["place"], pa.array([x.digest()[:size] for x in hashes], pa.binary())]
            last = pa.array(texts, pa.binary()) if with_text else pa.array([x.hexdigest() for x in hashes])
            yield pa.RecordBatch.from_arrays([*columns, last], ["id", "place", "digest", "body" if with_text else "sha256"])

    return run


def remember_texts(signed: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Follows a stream of signed rows and appends, for each digest that a
    micro-batch touched, its state so far to the table ``target``.

    A micro-batch that runs again writes the same folder anew, so restarts and
    lost executors change nothing.
    """
    spark = signed.sparkSession
    seen = signed.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("last"), F.count("*").alias("n"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        return (
            seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``place`` (see :func:`placed`).

    Of equal texts the row with the largest id stays; of repeated rows with that
    id, one.  A null text counts as empty.  Rows without an id come before all
    others, so one stays only in a group without ids.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    texts = placed(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), "place")
    folder = work_dir(spark, "exact", fresh_name())
    texts.mapInArrow(_signer(False), SIGNED).write.parquet(f"{folder}/signed")
    signed = spark.read.schema(SIGNED).parquet(f"{folder}/signed")

    stream = spark.readStream.schema(SIGNED).parquet(f"{folder}/signed")
    remember_texts(stream, f"{folder}/seen", f"{folder}/state").awaitTermination()
    state = "digest binary, last struct<id: long, place: string>, n long, batch int"
    # Without rows no micro-batch runs, and there is nothing to read back.
    seen = spark.read.schema(state).parquet(f"{folder}/seen") if signed.take(1) else spark.createDataFrame([], state)
    latest = seen.groupBy("digest").agg(F.max_by(F.struct("last", "n"), "batch").alias("now"))
    repeated = latest.where("now.n > 1").select("digest").checkpoint()

    known = F.broadcast(repeated) if repeated.count() <= BROADCAST_DIGESTS else repeated
    bodies = texts.mapInArrow(_signer(True), "id long, place string, digest binary, body binary").join(known, "digest")
    same = (
        bodies.groupBy("digest", "body")
        .agg(F.max(F.struct("id", "place")).alias("last"), F.count("*").alias("n"))
        .withColumn("texts", F.expr("count(*) over (partition by digest)"))
        .checkpoint()
    )
    plain = same.where("texts = 1").select("digest", "last", "n")
    found = signed.join(plain, "digest", "left")
    clashing = same.where("texts > 1")
    if not clashing.isEmpty():
        own = bodies.join(clashing.drop("texts"), ["digest", "body"]).select("place", F.struct("last", "n").alias("own"))
        found = found.join(own, "place", "left").withColumns({"last": F.coalesce("last", "own.last"), "n": F.coalesce("n", "own.n")})
    return found.select(
        F.col("id").alias(id_col),
        F.expr("if(n is null, id, last.id)").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.expr("n is null or place = last.place").alias("kept"),
        F.col("sha256").alias("text_sha256"),
        "place",
    )
