"""Reading CSV files whose cells hold line breaks, with many tasks for each file.

Whether a line break ends a record depends on the quotes before it, back to the
beginning of the file.  So the file is read twice in the same blocks.  First every
block counts its quotes; added up in order, the counts tell which blocks begin inside
a cell.  Then every block puts its lines together to records, and the few records
that reach over the end of a block are joined from their pieces.

Cells with a comma, a quote or a line break stand in double quotes, their own quotes
doubled; other cells hold no quotes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.csvtext import csv_cells, strip_one_cr, unquote_cell_sql
from tabforge.functions.lookup import INT_TEXT, sql_name, sql_string
from tabforge.session import fresh_name, work_dir

#: Bytes of a file that one task reads.
BLOCK_BYTES = 64 << 20

Block = tuple[str, int]


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Lines in order, cut where a new block begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        # Blocks of different files can begin at the same byte, so both columns count.
        files, starts = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(low, high - low)
            yield (part["file"][0].as_py(), part["block"][0].as_py()), part


def _quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its quotes, and whether a record begins in it if it begins inside a cell."""
    found: dict[Block, list] = {}
    for block, part in _by_block(batches):
        counts = _quotes(part["value"])
        total, begins = found.setdefault(block, [0, False])
        before = total + np.cumsum(counts) - counts
        found[block] = [total + int(counts.sum()), begins or bool((before % 2).any())]
    columns = [[*x] for x in zip(*((file, start, *rest) for (file, start), rest in found.items()))] or [[], [], [], []]
    kinds = pa.string(), pa.int64(), pa.int64(), pa.bool_()
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["file", "block", "quotes", "begins"])


def _join_lines(header: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records as ``text``.  Pieces of those that reach over a block's end have a
        ``piece``, their block, and ``record``, the block in which their record begins."""
        now: Block | None = None
        open_lines: list[str] = []
        record, skip, inside = 0, False, False

        def out(texts: pa.Array, piece: int | None = None) -> pa.RecordBatch:
            n = len(texts)
            columns = [pa.array([now[0]] * n, pa.string()), pa.array([record] * n, pa.int64()), pa.array([piece] * n, pa.int64()), texts]
            return pa.RecordBatch.from_arrays(columns, ["file", "record", "piece", "text"])

        for block, part in _by_block(batches):
            if block != now:
                if open_lines:
                    yield out(pa.array(["\n".join(open_lines)]), now[1])
                now, open_lines, owner = block, [], part["owner"][0].as_py()
                inside, skip = owner is not None, header and block[1] == 0
                record = owner if inside else block[1]
            lines = part["value"].cast(pa.string())
            after = inside + np.cumsum(_quotes(lines))
            ends = np.flatnonzero(after % 2 == 0) + 1
            first = 0
            if inside and len(ends):
                first = int(ends[0])
                text = pa.array(["\n".join(open_lines + lines[:first].to_pylist())])
                if record != block[1]:
                    yield out(text, block[1])
                elif not skip:
                    yield out(text)
                else:
                    skip = False
                record, open_lines, ends = block[1], [], ends[1:]
            if len(ends):
                offsets = pa.array([first, *ends.tolist()], pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
                yield out(texts[1:] if skip else texts)
                skip, first = False, int(ends[-1])
            open_lines += lines[first:].to_pylist()
            inside = bool(after[-1] % 2)
        if open_lines:
            yield out(pa.array(["\n".join(open_lines)]), now[1])

    return run


def csv_records(spark: SparkSession, path: str, header: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file`` and ``text`` of every record of the CSV files at ``path``, without the
    first of each file if that is a ``header``.  They are kept in the shared folder."""
    # Both passes must see the same blocks, however many executors there are.
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    own.conf.set("spark.sql.files.minPartitionNum", 1)
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = own.read.option("lineSep", "\n").text(path).select(*place, "value")
    folder = work_dir(spark, "csv", fresh_name("records"))

    lines.mapInArrow(_count_quotes, "file string, block long, quotes long, begins boolean").write.parquet(f"{folder}/blocks")
    blocks = own.read.schema("file string, block long, quotes long, begins boolean").parquet(f"{folder}/blocks")
    earlier = "over (partition by file order by block rows between unbounded preceding and 1 preceding)"
    opened = blocks.withColumn("inside", F.expr(f"coalesce(sum(quotes) {earlier}, 0) % 2 = 1")).withColumn(
        "owner", F.expr(f"last(if(inside and not begins, null, block), true) {earlier}")
    )
    # One row for each block that begins inside a cell: some 100 bytes for each BLOCK_BYTES of text.
    starts = F.broadcast(opened.where("inside").select("file", "block", "owner"))
    joined = lines.join(starts, ["file", "block"], "left").mapInArrow(_join_lines(header), "file string, record long, piece long, text string")
    joined.write.parquet(f"{folder}/joined")
    found = spark.read.schema("file string, record long, piece long, text string").parquet(f"{folder}/joined")
    pieces = F.expr("array_join(transform(array_sort(collect_list(struct(piece, text))), x -> x.text), '\n')")
    whole = found.where("piece is not null").groupBy("file", "record").agg(pieces.alias("text"))
    return found.where("piece is null").select("file", "text").union(whole.select("file", "text"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of CSV files under ``schema``, cells by position.

    An empty cell is null and ``""`` an empty string.  Missing cells at the end are
    null, further ones are ignored, and so is a cell that is no value of its column's
    type.  Integers are an optional minus sign and digits.  Empty lines are skipped.
    """
    records = csv_records(spark, path, header, block_bytes).select(strip_one_cr("text").alias("text")).where("text <> ''")

    def value(n: int, kind: T.DataType) -> str:
        cell = unquote_cell_sql(f"get(cells, {n})")
        if isinstance(kind, T.StringType):
            return cell
        typed = f"try_cast({cell} AS {kind.simpleString()})"
        return f"CASE WHEN {cell} RLIKE {sql_string(INT_TEXT)} THEN {typed} END" if isinstance(kind, T.IntegralType) else typed

    cells = records.select(csv_cells("text").alias("cells"))
    return cells.selectExpr(*(f"{value(n, field.dataType)} AS {sql_name(field.name)}" for n, field in enumerate(schema.fields)))
