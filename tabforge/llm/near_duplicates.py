"""Near-duplicate texts by min-max hashing.

1. One pass over the texts keeps, for each, the digest of its shingle set and
   the band keys of its min-max signature (:mod:`tabforge.llm.shingles`).
2. Texts with equal shingle sets form a class, which its smallest id stands for.
3. Classes that share a band key form clusters.  A bucket gives one link from
   each class to its smallest, never its pairs.
4. Inside a cluster the full shingle sets are compared, in cells of two bounded
   blocks, so a very large cluster spreads over many tasks.  A cell returns at
   most one link for each of its classes.
5. The components of these links are the groups of near-duplicates.

A pair at similarity s shares one of b bands of 5 values with probability
1 - (1 - s**5)**b.  The least similarity asked for sets the number of bands, so
that all but one in 100,000 pairs just at it are found: 20 for 0.85, 30 for 0.8.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.shingles import MinMaxSignature, shingle_hashes
from tabforge.session import shared_dir

#: Values in a band, and the share of pairs at the least similarity that may have no band in common.
ROWS, MISSED = 5, 1e-5
#: Most classes, and most shingles, in a block that is compared with another.
BLOCK_CLASSES, BLOCK_SHINGLES = 512, 1_000_000
#: Columns of the membership matrix multiplied at a time.
COLUMNS = 4096

SIGNED = "id long, n_shingles long, digest binary, keys array<long>"


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def bands_for(percent: int) -> int:
    """Bands that miss no more than ``MISSED`` of the pairs at this similarity."""
    apart = 1 - (min(percent, 99) / 100) ** ROWS
    return 2 * math.ceil(math.log(MISSED) / math.log(apart) / 2)


def _sign(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = MinMaxSignature(bands, ROWS)
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                hashes = shingle_hashes(text.as_py())
                counts.append(len(hashes))
                digests.append(_digest(hashes) if len(hashes) else None)
                keys.append(signature.band_keys(hashes) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "keys"],
            )

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left with each right set of hashes."""
    sizes = np.array([len(x) for x in (*left, *right)])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    values, columns = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    is_left = rows < len(left)
    shared = np.zeros(len(values), bool)
    shared[columns[is_left]] = True
    other = np.zeros(len(values), bool)
    other[columns[~is_left]] = True
    shared &= other
    kept = shared[columns]
    rows, columns, is_left = rows[kept], (np.cumsum(shared) - 1)[columns[kept]], is_left[kept]
    found = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns, is_left = rows[order], columns[order], is_left[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        r, c, at_left = rows[here], columns[here] - start, is_left[here]
        width = int(c.max()) + 1
        one, two = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        one[r[at_left], c[at_left]] = 1
        two[r[~at_left] - len(left), c[~at_left]] = 1
        found += one @ two.T
    return found.astype(np.int64)


def smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the smallest id it reaches."""
    reached = ids.copy()
    while True:
        best = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
        if (best == reached).all():
            return reached
        reached = best


def _compare(percent: int):
    def cell(table: pa.Table) -> pa.Table:
        same = table["i"][0].as_py() == table["j"][0].as_py()
        ids, sets, first = [], [], []
        for row in table.select(["id", "digest", "text", "block", "i"]).to_pylist():
            hashes = shingle_hashes(row["text"].encode())
            if _digest(hashes) == row["digest"]:  # ids that several texts carry
                ids.append(row["id"])
                sets.append(hashes)
                first.append(row["block"] == row["i"])
        ids, first, sizes = np.array(ids, np.int64), np.array(first, bool), np.array([len(x) for x in sets])
        left = np.flatnonzero(first)
        right = left if same else np.flatnonzero(~first)
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(left) and len(right):
            both = overlaps([sets[x] for x in left], [sets[x] for x in right])
            united = sizes[left][:, None] + sizes[right][None, :] - both
            linked[np.ix_(left, right)] = 100 * both >= percent * united
        reached = smallest_reached(linked | linked.T, ids)
        moved = reached != ids
        return pa.table({"a": ids[moved], "b": reached[moved]})

    return cell


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more.

    Returns, for each row of ``docs``, ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id it reaches over links, its own included)
    and ``kept`` (whether that is its own id).  A null text or one without
    words has no shingles and links with nothing.  Repeated rows are one class
    and return a row each; texts that share an id are judged apart.  A row
    without an id has a null component and is not
    kept, nor does it link others.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign(bands_for(percent)), SIGNED).checkpoint()
    classes = (
        signed.where("digest is not null and id is not null")
        .groupBy("digest", "n_shingles", "keys")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .checkpoint()
    )

    postings = classes.select("id", "digest", F.posexplode("keys").alias("band", "key"))
    buckets = postings.groupBy("band", "key").agg(F.min("digest").alias("head"), F.count("*").alias("n")).where("n > 1")
    # Classes link by a number of their own here, since an id that several texts carry stands for several classes.
    stars = postings.join(buckets, ["band", "key"]).select(F.xxhash64("digest").alias("a"), F.xxhash64("head").alias("b"))
    clusters = connected_components(stars)
    near = clusters.union(clusters.select("component", "component").distinct())
    members = classes.withColumn("node", F.xxhash64("digest")).join(near, "node").select("id", "digest", "n_shingles", "component")

    sizes = members.groupBy("component").agg(
        F.expr(f"greatest(ceil(count(*) / {BLOCK_CLASSES}), ceil(sum(n_shingles) / {BLOCK_SHINGLES}))").cast("int").alias("blocks")
    )
    cells = (
        members.join(sizes, "component")
        .withColumn("block", F.expr("cast(pmod(xxhash64(digest, 7), blocks) as int)"))
        .join(texts.where("id is not null and text is not null"), "id")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "digest", "text")
    )
    links = cells.groupBy("component", "i", "j").applyInArrow(_compare(percent), "a long, b long")
    groups = connected_components(links)

    heads = (
        classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    return (
        signed.drop("keys")
        .join(heads, "digest", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.expr("id = component_id"), F.lit(False)).alias("kept"))
    )
