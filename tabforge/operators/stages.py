"""Custom pipeline stages that save and load with Spark ML persistence.

Both stages keep their settings as plain JSON Params (lists and string
to integer maps), so a saved pipeline holds data only, never pickled
Python objects.  They run as native column expressions, with no Python
worker at transform time.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabforge.functions.lookup import code_lookup


def _to_code_map(value) -> dict[str, int]:
    if not isinstance(value, dict):
        raise TypeError(f"expected a dict of codes, got {type(value).__name__}")
    out = {}
    for k, v in value.items():
        if not isinstance(k, str):
            raise TypeError("dictionary keys must be strings")
        out[k] = int(v)
    return out


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Removes named columns, matching names without regard to case.

    Names that match no column are ignored, so the same stage serves tables
    with and without the column.
    """

    columns = Param(Params._dummy(), "columns", "names of the columns to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, columns: list[str] | None = None):
        return self._set(**self._input_kwargs)

    def setColumns(self, value: list[str]):
        return self._set(columns=value)

    def getColumns(self) -> list[str]:
        return self.getOrDefault(self.columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        wanted = {c.lower() for c in self.getColumns()}
        keep = [c for c in dataset.columns if c.lower() not in wanted]
        if len(keep) == len(dataset.columns):
            return dataset
        return dataset.select(*[dataset[c] for c in keep])


def _to_code_maps(value) -> dict[str, dict[str, int]]:
    if not isinstance(value, dict):
        raise TypeError(f"expected a dict of dictionaries, got {type(value).__name__}")
    out = {}
    for k, v in value.items():
        if not isinstance(k, str):
            raise TypeError("column names must be strings")
        out[k] = _to_code_map(v)
    return out


class DictionaryEncoder(
    Transformer, HasInputCol, HasOutputCol, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces strings by their integer codes from fixed dictionaries.

    Matching is exact; a null or a value outside the dictionary becomes
    null.  An output column equal to its input column is replaced in place
    and keeps its position.

    One column uses ``inputCol``, ``outputCol`` and ``mapping``; several use
    ``inputCols``, ``outputCols`` and ``mappings`` (one dictionary per input
    column).  One stage for all dictionary columns keeps a saved model
    small: every stage is its own folder and its own write and read job.
    """

    mapping = Param(Params._dummy(), "mapping", "source value to integer code", typeConverter=_to_code_map)
    mappings = Param(
        Params._dummy(), "mappings", "per input column, source value to integer code", typeConverter=_to_code_maps
    )

    @keyword_only
    def __init__(
        self,
        mapping: dict[str, int] | None = None,
        inputCol: str | None = None,
        outputCol: str | None = None,
        mappings: dict[str, dict[str, int]] | None = None,
        inputCols: list[str] | None = None,
        outputCols: list[str] | None = None,
    ):
        super().__init__()
        self._setDefault(mapping={}, mappings={})
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, mapping=None, inputCol=None, outputCol=None, mappings=None, inputCols=None, outputCols=None):
        return self._set(**self._input_kwargs)

    def setMapping(self, value: dict[str, int]):
        return self._set(mapping=value)

    def getMapping(self) -> dict[str, int]:
        return self.getOrDefault(self.mapping)

    def setMappings(self, value: dict[str, dict[str, int]]):
        return self._set(mappings=value)

    def getMappings(self) -> dict[str, dict[str, int]]:
        return self.getOrDefault(self.mappings)

    def setInputCol(self, value: str):
        return self._set(inputCol=value)

    def setOutputCol(self, value: str):
        return self._set(outputCol=value)

    def setInputCols(self, value: list[str]):
        return self._set(inputCols=value)

    def setOutputCols(self, value: list[str]):
        return self._set(outputCols=value)

    def columns(self) -> list[tuple[str, str, dict[str, int]]]:
        """``(input, output, dictionary)`` for every coded column."""
        if self.isSet(self.inputCols):
            ins = self.getInputCols()
            outs = self.getOutputCols() if self.isSet(self.outputCols) else ins
            if len(outs) != len(ins):
                raise ValueError("inputCols and outputCols differ in length")
            maps = self.getMappings()
            return [(i, o, maps.get(i, {})) for i, o in zip(ins, outs)]
        src = self.getInputCol()
        return [(src, self.getOutputCol() if self.isSet(self.outputCol) else src, self.getMapping())]

    def codes(self) -> dict[str, dict[str, int]]:
        """The dictionary of each input column."""
        return {i: dict(m) for i, _, m in self.columns()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({o: code_lookup(dataset[i], m) for i, o, m in self.columns()})


def dictionary_encoders(codes: dict[str, dict[str, int]], columns, suffix: str = "") -> list[DictionaryEncoder]:
    """One stage coding every column, in place (or into ``column + suffix``)."""
    columns = list(columns)
    if not columns:
        return []
    return [
        DictionaryEncoder(
            mappings={c: codes.get(c, {}) for c in columns},
            inputCols=columns,
            outputCols=[c + suffix for c in columns],
        )
    ]
