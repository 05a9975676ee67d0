"""Random-forest regressor settings and a description of fitted trees.

Defaults are those of the attrition model: 10 trees of depth at most 5,
variance impurity, bootstrap at rate 1.0, a third of the features per
node, and always an explicit seed (PySpark's default seed changes from
one process to the next).  The regressor runs on the 0/1 label, so a
prediction is a score in [0, 1].

A closed-form variant (no bootstrap, every feature at every node) makes
the fitted trees exact functions of the training rows, which the checks
of training rely on.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

SEED = 42


def forest(
    max_bins: int = 32,
    seed: int = SEED,
    num_trees: int = 10,
    max_depth: int = 5,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestRegressor:
    """The bootstrapped forest used for the attrition score."""
    return RandomForestRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        subsamplingRate=1.0,
        bootstrap=True,
        featureSubsetStrategy="onethird",
        seed=seed,
    )


def exact_forest(
    max_depth: int,
    max_bins: int = 32,
    seed: int = SEED,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestRegressor:
    """A forest whose trees depend only on the data: no bootstrap, all features."""
    return RandomForestRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=1,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        subsamplingRate=1.0,
        bootstrap=False,
        featureSubsetStrategy="all",
        seed=seed,
    )


def describe_trees(model: RandomForestRegressionModel) -> list[tuple[int, int, int, int]]:
    """``(tree, depth, n_nodes, n_leaves)`` for each tree of a fitted forest."""
    out = []
    for i, tree in enumerate(model.trees):
        n_nodes = int(tree.numNodes)
        out.append((i, int(tree.depth), n_nodes, (n_nodes + 1) // 2))
    return out
