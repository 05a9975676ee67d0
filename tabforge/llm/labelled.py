"""Learning from labelled documents: a bounded sample, and a calibrated score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, folds: int, held_out: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` rows of each
    label, drawn by a hash of their ids from all folds but ``held_out``.

    The sample of labels is bounded, so it goes to every task and no text is
    shuffled.  Rows whose label or text is null are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & (fold(id_col, folds) != held_out))
    drawn = [
        usable.where(F.col(label) == side).select(F.col(id_col).alias("id"), F.lit(side).alias("label")).orderBy(F.xxhash64("id"), "id").limit(per_class)
        for side in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "id").select("text", "label")


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients of a weighted logistic regression, the constant last."""
    given = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(given.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(given @ found, -30, 30)))
        slope = given.T @ (weights * (labels - expected)) - ridge @ found
        bend = (given * (weights * expected * (1 - expected))[:, None]).T @ given + ridge
        step = np.linalg.solve(bend, slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return found


def probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ coefficients[:-1] + coefficients[-1], -30, 30)))
