"""Text quality by compression.

One zstandard dictionary is built from good and one from bad labelled texts.  A
text that compresses better with the good one resembles good texts.  Texts are
compressed in short pieces, so a long text cannot become its own dictionary, and
the difference in size for each byte of text is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.batches import in_parts
from tabforge.llm.labelled import fit_logistic, fold, labelled_sample, probability

#: Bytes compressed at a time, and in a dictionary.
PIECE, DICTIONARY = 1000, 65_536
#: Labelled texts of each kind that a model is fitted on, and pieces of them that a dictionary is built from.
SAMPLE, PIECES = 3000, 30_000
#: Added to a text's length, so that a few words alone do not decide.
HEAD_START = 50
GOOD_FROM = 0.7


def _pieces(text: bytes) -> list[bytes]:
    return [text[start : start + PIECE] for start in range(0, len(text), PIECE)]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT if dictionary[:4] != b"7\xa40\xec" else zstandard.DICT_TYPE_FULLDICT)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for side, text in zip(batch["label"].to_pylist(), batch["text"].cast(pa.large_binary())):
            pieces = _pieces(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([side] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())], ["label", "piece"])


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform texts to train on: they are the dictionary
        return b"".join(pieces)[-DICTIONARY:] or b"\n"


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    coefficients: tuple[float, ...]

    def difference(self, text: bytes) -> float:
        """By how much more the bad dictionary leaves, for each byte of text."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        return sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in _pieces(text)) / (len(text) + HEAD_START)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return probability(np.array([[self.difference(text)] for text in texts]).reshape(-1, 1), np.array(self.coefficients))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, label: str = "quality") -> QualityModel:
    """Fits on a bounded sample of labelled rows outside the fold ``held_out``.

    Half of the sample builds the dictionaries and the other half calibrates the
    score.  Texts of any length take part: of all pieces of the first half, drawn
    by their hash, a bounded number reaches the driver, and of the second half one
    number for each text.  If a half lacks either label, every text scores alike.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE, folds, held_out).withColumn("half", F.expr("pmod(xxhash64(text), 2)")).checkpoint()
    sizes = {(row["label"], row["half"]): row["count"] for row in sample.groupBy("label", "half").count().collect()}
    if len(sizes) < 4:
        good, every = sum(n for (side, _), n in sizes.items() if side == 1), sum(sizes.values())
        return QualityModel(b"\n", b"\n", (0.0, 3.0 * (2 * good - every) / every if every else 0.0))
    pieces = sample.where("half = 0").mapInArrow(_cut, "label int, piece binary")
    bad, good = (
        _dictionary([bytes(row.piece) for row in pieces.where(F.col("label") == side).orderBy(F.xxhash64("piece"), "piece").limit(PIECES).collect()])
        for side in (0, 1)
    )
    draft = QualityModel(good, bad, (0.0, 0.0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [draft.difference(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["label"]], ["difference", "label"])

    rest = sorted(map(tuple, sample.where("half = 1").select("text", "label").mapInArrow(compare, "difference double, label int").collect()))
    features, given = np.array([[x] for x, _ in rest]), np.array([side for _, side in rest])
    # The sample is even between labels where it can be; weights bring back how often each occurs.
    shares = {row[0]: row[1] for row in labels.where(fold("doc_id", folds) != held_out).groupBy(label).count().collect()}
    weights = np.array([shares[side] / (given == side).sum() for side in given])
    return QualityModel(good, bad, tuple(fit_logistic(features, given, weights * len(given) / weights.sum(), 1e-4)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    Whole texts are scored; a null text counts as empty, and empty texts get
    what the calibration gives for no difference.  Repeated rows and rows
    without an id return a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [text.as_py() or b"" for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(texts), pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(run, "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel, least: float = GOOD_FROM, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [text.as_py() or b"" for text in batch[text_col].cast(pa.large_binary())]
            yield batch.filter(pa.array(model.score(texts) >= least))

    return docs.mapInArrow(run, docs.schema)
