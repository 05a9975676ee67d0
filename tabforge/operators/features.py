"""Feature preparation: the stage list built from a table specification.

The stages are: drop the ignored columns, code the dictionary columns in
place, index the free categories, and assemble the slots into one vector.
The indexer and the assembler are set to ``keep`` invalid values, so a
saved model never fails on a bad row at scoring time; rows are checked
with :func:`tabforge.operators.usability.blocking` instead, and a blocked
row's score is masked.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.operators.stages import DropColumns, dictionary_encoders
from tabforge.spec import TableSpec


def assembler(spec: TableSpec, output_col: str = "features", inputs: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs or spec.assembler_inputs, outputCol=output_col, handleInvalid="keep")


def encoding_stages(spec: TableSpec, codes: dict[str, dict[str, int]]) -> list:
    """Drop the ignored columns and code the dictionary columns in place."""
    return [DropColumns(columns=list(spec.ignored)), *dictionary_encoders(codes, spec.dictionary)]


def preparation_stages(spec: TableSpec, codes: dict[str, dict[str, int]], indexers: list[StringIndexerModel]) -> list:
    """Every stage from a raw row to its ``features`` vector."""
    return [*encoding_stages(spec, codes), *indexers, assembler(spec)]


def features_array(col: str = "features") -> Column:
    """The vector as ``array<double>`` (for output; the vector keeps metadata)."""
    return vector_to_array(F.col(col), "float64")


def max_bins_for(labels: dict[str, list[str]], floor: int = 32) -> int:
    """Bins for the largest vocabulary plus the extra bucket of ``keep``."""
    largest = max((len(v) for v in labels.values()), default=0)
    return max(floor, largest + 1)
