import hashlib
import random

import pytest

from tabforge.llm.manifest import folded, manifest, needed_nodes, proof_digest, proofs, row_digest
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(leaves):
    """The root, and for each leaf all siblings on its way up, in order."""
    nodes, paths = [(leaf, [n]) for n, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for own, below in run:
                for leaf in below:
                    paths[leaf] += [other for other, rest in run if rest is not below]
            above.append((digest("".join(own for own, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], ["".join(path) for path in paths]


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 700])
def test_any_leaves_are_proved_with_the_fewest_nodes(size):
    rnd, leaves = random.Random(size), [digest(str(n)) for n in range(size)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][n : n + 8])) for n in range(0, len(levels[-1]), 8)])
    root, paths = climb(leaves)
    for chosen in ({0}, {size - 1}, set(range(size)), {rnd.randrange(size) for _ in range(9)}):
        needed = needed_nodes("t", chosen, size)
        found, top = proofs("t", {n: leaves[n] for n in chosen}, size, {(t, level, place): levels[level][place] for t, level, place in needed})
        assert top == root and {n: "".join(b + a for b, a in steps) for n, steps in found.items()} == {n: paths[n] for n in chosen}
        # None of the nodes asked for follows from the leaves or from other nodes.
        assert len(set(needed)) == len(needed)
        assert not any(leaf // 8**level == place for _, level, place in needed for leaf in chosen)


def test_rows_of_all_groups(spark):
    rnd = random.Random(2)
    groups = [None, "", "a", "b", "É", *(f"g{n}" for n in range(9))]
    rows = [(n, rnd.choice(groups[:4]) if n % 3 else "hot", f"Text {n}" if n % 7 else None) for n in range(5000)] + [(0, g, "x") for g in groups]
    rows += [(None, "a", ""), (None, "a", ""), (6, "b", "y"), (6, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit(1)).repartition(5)
    leaves = docs.withColumn("leaf", row_digest(["doc_id", "lang", "text"])).withColumn("wrong", row_digest(["doc_id", "lang", F.lower("text")]))
    found = manifest(leaves).select("*", folded().alias("up"), folded("wrong").alias("bad"), proof_digest().alias("path")).collect()

    def leaf(row):
        return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    climbed = {g: climb([x[2] for x in sorted(trees[g])]) for g in order}
    root, tops = climb([climbed[g][0] for g in order])
    wanted = []
    for g, top in zip(order, tops):
        wanted += [(x[2], climbed[g][0], root, digest(path + top)) for x, path in zip(sorted(trees[g]), climbed[g][1])]
    assert sorted((r.leaf, r.subroot, r.root, r.path) for r in found) == sorted(wanted)
    assert all(r.up == r.root and (r.bad == r.root) == (r.text in (None, "", "x", "y")) for r in found)


def test_few_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in manifest(leaves).collect()] == [("x", "x", [])]
    assert manifest(leaves.limit(0)).count() == 0
