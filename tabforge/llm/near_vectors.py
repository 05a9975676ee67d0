"""Near-duplicate vectors by cosine, compared in tiles.

Vectors are turned so that their first dimensions carry the most variance.  A
pair's product is summed over the leading dimensions first.  What the others
can still add is at most the product of the two remaining norms, so most pairs
stop early, long before their cosine is known.

Each label's distinct vectors are dealt into blocks of bounded size, and every
two blocks of a label meet in one cell.  A cell returns one row per vector, not
per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.near_duplicates import smallest_reached
from tabforge.session import shared_dir

BLOCK = 1024
#: Rows of a tile compared at a time, and the share of dimensions summed before each bound.
ROWS, STEPS = 64, (0.125, 0.375, 1.0)
#: Pairs this close to the threshold are computed again from the vectors as given.
CLOSE = 1e-9


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of dimensions, for each vector length."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = np.array([len(x) for x in batch["vector"]])
        for size in np.unique(lengths):
            own = _unit(_matrix(batch["vector"].filter(pa.array(lengths == size))))
            sums[int(size)] = sums.get(int(size), 0) + own.T @ own
    for size, total in sums.items():
        yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "sums": pa.array([total.ravel()])})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, axes in falling order of variance.

    Only sums of products reach the driver: the square of the length, however
    many vectors there are.
    """
    sums = vectors.select("vector").mapInArrow(_products, "size int, sums array<double>")
    rows = sums.select("size", F.posexplode("sums")).groupBy("size", "pos").agg(F.sum("col").alias("total")).collect()
    found: dict[int, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.size, np.zeros(row.size**2))[row.pos] = row.total
    return {size: np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] for size, total in found.items()}


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of left and right unit vectors with a cosine of ``threshold`` or more."""
    one, two = left @ axes, right @ axes
    ends = sorted({max(1, round(len(axes) * share)) for share in STEPS})
    rest = lambda turned, end: np.sqrt((turned[:, end:] ** 2).sum(axis=1))
    rests = [(rest(one, end), rest(two, end)) for end in ends]
    for start in range(0, len(one), ROWS):
        rows = slice(start, start + ROWS)
        sums = one[rows, : ends[0]] @ two[:, : ends[0]].T
        a, b = np.nonzero(sums + np.outer(rests[0][0][rows], rests[0][1]) >= threshold - CLOSE)
        sums, a = sums[a, b], a + start
        for before, end, (of_one, of_two) in zip(ends, ends[1:], rests[1:]):
            sums = sums + np.einsum("ij,ij->i", one[a, before:end], two[b, before:end])
            open_ = sums + of_one[a] * of_two[b] >= threshold - CLOSE
            sums, a, b = sums[open_], a[open_], b[open_]
        near = np.abs(sums - threshold) <= CLOSE
        sums[near] = np.einsum("ij,ij->i", left[a[near]], right[b[near]])
        yield a[sums >= threshold], b[sums >= threshold]


def _compare(axes: dict[int, np.ndarray], threshold: float):
    def cell(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("number", "ascending")])
        ids, numbers, copies = (table[name].to_numpy() for name in ("id", "number", "copies"))
        vectors = _unit(_matrix(table["vector"].combine_chunks()))
        same = table["i"][0].as_py() == table["j"][0].as_py()
        first = table["block"].to_numpy() == table["i"][0].as_py()
        left = np.flatnonzero(first)
        right = left if same else np.flatnonzero(~first)
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(left) and len(right):
            for a, b in close_pairs(vectors[left], vectors[right], axes[vectors.shape[1]], threshold):
                a, b = left[a], right[b]
                linked[a, b] = linked[b, a] = True
        np.fill_diagonal(linked, False)
        links = linked @ copies
        reached = smallest_reached(linked, np.arange(len(ids)))
        return pa.table({"id": ids, "number": numbers, "links": links.astype(np.int64), "reached_id": ids[reached], "reached_number": numbers[reached]})

    return cell


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of ``threshold`` or more.

    Returns, for each row, ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id it reaches, its own included) and ``kept``
    (whether that is its own).  Vectors that are null, empty, zero, or hold null,
    NaN or infinite values, and those without a label or id, link with nothing;
    nor do vectors of different lengths.  Equal vectors are compared once.
    Different vectors that share an id are judged apart.  An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = F.expr(
        "id is not null and label is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usable = rows.where(sound)
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # An id may stand for several vectors, so each also has a number of its own, which the checkpoint fixes.
    classes = classes.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    axes = principal_axes(classes)
    blocks = classes.groupBy("label", F.size("vector").alias("size")).agg(F.expr(f"cast(ceil(count(*) / {BLOCK}) as int)").alias("blocks"))
    cells = (
        classes.withColumn("size", F.size("vector"))
        .join(blocks, ["label", "size"])
        .withColumn("block", F.expr("cast(pmod(xxhash64(id, number), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("label", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "number", "copies", "vector")
    )
    found = (
        cells.groupBy("label", "size", "i", "j")
        .applyInArrow(_compare(axes, threshold), "id long, number long, links long, reached_id long, reached_number long")
        .checkpoint()
    )
    # Ordered by id, then number, so the smallest vector of a group has its smallest id.
    links = found.where("number <> reached_number").select(F.struct("id", "number").alias("a"), F.expr("struct(reached_id as id, reached_number as number)").alias("b"))
    groups = connected_components(links).select("node.number", F.col("component.id").alias("component"))
    counted = found.groupBy("number").agg(F.sum("links").alias("links")).join(groups, "number", "left")
    heads = (
        classes.join(counted, "number")
        .where("copies > 1 or links > 0")
        .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.join(heads, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.expr("coalesce(id = if(id is null, null, coalesce(component, id)), false)").alias("kept"),
    )
