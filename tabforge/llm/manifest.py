"""A Merkle manifest of a dataset: one digest that stands for all rows, and proofs for each.

Rows are the leaves of one tree for each group, and the groups' roots the leaves of
a tree above them.  Eight nodes in a row have the digest of their digests as parent.

Proofs are made for blocks of neighbouring leaves at once.  A block works out which
nodes its proofs need that neither are in it nor follow from it, asks for each of
these once, derives all nodes that its proofs share, and then writes out the proof of
each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.ranking import ranked_in_groups
from tabforge.session import fresh_name, work_dir

#: Children of a node.
FAN = 8
#: Neighbouring leaves whose proofs are made together.
BLOCK = FAN**4
#: The tree over the roots of all groups.  Other trees are named by their group's value after "1", or "0" for null.
TOP = ""
NODES = "tree string, level int, place long, digest string"
PROOF = "array<struct<before: string, after: string>>"

Node = tuple[str, int, int]


def row_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def combined(digests: Iterable[str]) -> str:
    """The digest of a parent."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _run(place: int, size: int) -> range:
    """The places of a node and its siblings in a level of ``size`` nodes."""
    first = place // FAN * FAN
    return range(first, min(first + FAN, size))


def needed_nodes(tree: str, leaves: Iterable[int], size: int) -> list[Node]:
    """The fewest nodes that, beside the given leaves, suffice to prove them all in
    a tree of ``size`` leaves."""
    known, level, needed = set(leaves), 0, []
    while size > 1:
        around = {place for parent in {place // FAN for place in known} for place in _run(parent * FAN, size)}
        needed += [(tree, level, place) for place in sorted(around - known)]
        known, level, size = {place // FAN for place in known}, level + 1, -(-size // FAN)
    return needed


def proofs(tree: str, leaves: dict[int, str], size: int, fetched: dict[Node, str]) -> tuple[dict[int, list[tuple[str, str]]], str]:
    """For each leaf, the digests before and after it and each of its ancestors among
    their siblings, lowest level first; and the tree's root."""
    steps: list[dict[int, tuple[str, str]]] = []
    known, level = dict(leaves), 0
    while size > 1:
        parents, step = {}, {}
        for parent in {place // FAN for place in known}:
            places = _run(parent * FAN, size)
            digests = [known[place] if place in known else fetched[tree, level, place] for place in places]
            parents[parent] = combined(digests)
            for n, place in enumerate(places):
                if place in known:
                    step[place] = "".join(digests[:n]), "".join(digests[n + 1 :])
        steps.append(step)
        known, level, size = parents, level + 1, -(-size // FAN)
    found = {}
    for leaf in leaves:
        place, found[leaf] = leaf, []
        for step in steps:
            found[leaf].append(step[place])
            place //= FAN
    return found, known[0]


def _grow(leaves: DataFrame, folder: str) -> None:
    """Writes every node of the trees with the given leaves to ``folder``."""
    level, at = leaves.select("tree", F.lit(0).alias("level"), "place", "digest"), 0
    digests = F.expr("array_join(transform(array_sort(collect_list(struct(place, digest))), x -> x.digest), '')")
    while True:
        level.write.mode("append").parquet(folder)
        below = leaves.sparkSession.read.schema(NODES).parquet(folder).where(F.col("level") == at)
        if below.isEmpty():
            return
        at += 1
        parents = below.groupBy("tree", F.expr(f"place div {FAN}").alias("parent")).agg(F.sha2(digests, 256).alias("digest"), F.count("*").alias("n"))
        # A first node without siblings is the root of its tree.
        level = parents.where("parent > 0 or n > 1").select("tree", F.lit(at).alias("level"), F.col("parent").alias("place"), "digest")


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each block asks for, after a row without a node."""
    kinds = pa.struct([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64())])
    for batch in batches:
        for n, row in enumerate(batch.to_pylist()):
            needed = needed_nodes(row["tree"], range(row["first"], row["last"] + 1), row["size"]) + needed_nodes(TOP, [row["top_place"]], row["top_size"])
            nodes = pa.array([None, *(dict(zip(("tree", "level", "place"), node)) for node in needed)], kinds)
            block = pa.array([row] * len(nodes), pa.struct(batch.schema))
            yield pa.RecordBatch.from_arrays([block, nodes], ["block", "node"])


def _proved(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    rows = leaves.to_pylist()
    given = nodes.to_pylist()
    fetched = {(x["tree"], x["level"], x["place"]): x["digest"] for x in given}
    one = given[0]
    own, subroot = proofs(one["of"], {row["place"]: row["digest"] for row in rows}, one["size"], fetched)
    above, root = proofs(TOP, {one["top_place"]: subroot}, one["top_size"], fetched)
    steps = [[{"before": before, "after": after} for before, after in own[row["place"]] + above[one["top_place"]]] for row in rows]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    n = len(rows)
    return pa.table({"row": leaves["row"], "leaf": leaves["digest"], "subroot": pa.array([subroot] * n), "root": pa.array([root] * n), "proof": pa.array(steps, kind)})


def manifest(leaves: DataFrame, group_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, the root of their group, ``root``, that of
    all rows, and ``proof``, which leads from the leaf to the root (see :func:`folded`).

    Leaves stand by id in their group, groups by their value's bytes; nulls come
    first, and rows with equal ids by their digest.  Repeated rows are a leaf each.
    The whole tree is written to the shared folder.  An empty table gives an empty
    result.  Columns named like the added ones are replaced.
    """
    spark = leaves.sparkSession
    folder = work_dir(spark, "manifest", fresh_name())
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0"))
    given = leaves.drop("subroot", "root", "proof")
    rows = given.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row"))
    ranked = ranked_in_groups(rows, "tree", [F.col("id").asc_nulls_first(), F.col("digest")], "rank")
    ranked.select("tree", (F.col("rank") - 1).alias("place"), "digest", "row").write.parquet(f"{folder}/leaves")
    placed = spark.read.schema(f"tree string, place long, digest string, row {rows.schema['row'].dataType.simpleString()}").parquet(f"{folder}/leaves")

    _grow(placed, f"{folder}/nodes")
    nodes = spark.read.schema(NODES).parquet(f"{folder}/nodes")
    subroots = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"), F.count_if(F.col("level") == 0).alias("size"))
    tops = ranked_in_groups(subroots.withColumn("all", F.lit(1)), "all", [F.col("tree")], "rank").withColumn("place", F.col("rank") - 1).checkpoint()
    _grow(tops.select(F.lit(TOP).alias("tree"), "place", "digest"), f"{folder}/top")
    nodes = nodes.union(spark.read.schema(NODES).parquet(f"{folder}/top"))

    sizes = tops.select("tree", "size", F.col("place").alias("top_place"), F.lit(tops.count()).cast("long").alias("top_size"))
    blocks = placed.withColumn("block", F.expr(f"place div {BLOCK}"))
    asked = blocks.groupBy("tree", "block").agg(F.min("place").alias("first"), F.max("place").alias("last")).join(sizes, "tree")
    node = "struct<tree: string, level: int, place: long>"
    wanted = asked.mapInArrow(_wanted, f"block {asked.schema.simpleString()}, node {node}")
    wanted = wanted.select(F.col("block.tree").alias("of"), "block.block", "block.size", "block.top_place", "block.top_size", "node.*")
    fetched = wanted.join(nodes, ["tree", "level", "place"], "left")
    kind = rows.schema["row"].dataType.simpleString()
    proved = (
        blocks.groupBy("tree", "block").cogroup(fetched.groupBy("of", "block"))
        .applyInArrow(_proved, f"row {kind}, leaf string, subroot string, root string, proof {PROOF}")
    )
    return proved.select("row.*", "subroot", "root", "proof")


def folded(leaf: str = "leaf", proof: str = "proof") -> Column:
    """The root that follows from a leaf and its proof.  It is the true one only for the true leaf."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
