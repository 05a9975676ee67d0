"""Saving, publishing and loading fitted models.

A model store is a folder of versions.  Publishing writes the whole fitted
pipeline (custom stages included, as JSON Params) to a new version folder
and only then takes the next number for it.  Readers take the version with
the highest number, so the previous model stays readable until the new one
is complete, and nothing is ever overwritten or deleted.  A number is taken
once, so versions have one order however many writers there are, and a writer
can make sure that nobody replaced the model it was compared with.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from tabforge.session import Files, fresh_name
from tabforge.sources.committed import VersionLog


class Outdated(RuntimeError):
    """Another writer has published a model in the meantime."""


# Loaded models by (Spark application, model folder).  A published version
# is never changed, so one load serves every job of the application.
_LOADED: dict[tuple[str, str], object] = {}


class ModelStore:
    """Versioned models below ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/_versions")

    def model_path(self, version: str) -> str:
        return f"{self.root}/{version}/model"

    def quarantine_path(self, version: str) -> str:
        """Where the records that a version was not trained on are listed, with reasons."""
        return f"{self.root}/{version}/quarantine"

    def publish(self, model: PipelineModel, info: dict | None = None, replaces: str | None = None) -> str:
        """Save ``model`` as a new version and make it current; returns the version.

        With ``replaces``, it becomes current only if that version still is; else
        :class:`Outdated` is raised, and the current model stays.
        """
        version = fresh_name("v")
        model.write().save(self.model_path(version))
        while True:
            number = self.log.latest()
            if replaces is not None and self._named(number) != replaces:
                raise Outdated(f"{replaces} is no longer the current model in {self.root}")
            if self.log.add(number + 1, {"version": version, "info": info or {}}):
                return version

    def _named(self, number: int) -> str | None:
        return self.log.read(number)["version"] if number else None

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        return [self._named(number) for number in range(1, self.log.latest() + 1)]

    def current(self) -> str | None:
        return self._named(self.log.latest())

    def info(self, version: str) -> dict:
        for number in range(self.log.latest(), 0, -1):
            note = self.log.read(number)
            if note["version"] == version:
                return note["info"]
        raise FileNotFoundError(f"no published model {version} in {self.root}")

    def _resolve(self, version: str | None) -> str:
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no published model in {self.root}")
        return v

    def _cached(self, path: str, read):
        key = (self.spark.sparkContext.applicationId, path)
        if key not in _LOADED:
            _LOADED[key] = read(path)
        return _LOADED[key]

    def load(self, version: str | None = None) -> PipelineModel:
        """The whole fitted pipeline of a version (default: the current one).

        Reading a pipeline runs a few small jobs per stage, so a version is
        read once per application and then reused.
        """
        return self._cached(self.model_path(self._resolve(version)), PipelineModel.load)

    def load_forest(self, version: str | None = None) -> RandomForestRegressionModel:
        """Only the forest stage of a saved pipeline, read from its own folder."""
        path = forest_stage_path(self.spark, self.model_path(self._resolve(version)))
        return self._cached(path, RandomForestRegressionModel.load)


def forest_stage_path(spark: SparkSession, pipeline_path: str) -> str:
    """Folder of the forest stage inside a saved pipeline model, nested ones included."""
    found = _forest_stage(spark, pipeline_path)
    if found is None:
        raise FileNotFoundError(f"no forest stage in {pipeline_path}")
    return found


def _forest_stage(spark: SparkSession, pipeline_path: str) -> str | None:
    files = Files(spark, pipeline_path)
    meta_dir = f"{pipeline_path}/metadata"
    parts = [p for p in files.children(meta_dir) if p.startswith("part-")]
    meta = json.loads(files.read_text(f"{meta_dir}/{parts[0]}"))
    uids = meta["paramMap"]["stageUids"]
    digits = len(str(len(uids)))
    for i, uid in enumerate(uids):
        path = f"{pipeline_path}/stages/{str(i).zfill(digits)}_{uid}"
        if uid.startswith("RandomForestRegress"):
            return path
        if uid.startswith("Pipeline") and (found := _forest_stage(spark, path)):
            return found
    return None


def find_stages(model: PipelineModel, kind: type) -> list:
    """Every stage of ``kind`` in a (possibly nested) pipeline model, in order."""
    found = []
    for stage in model.stages:
        if isinstance(stage, kind):
            found.append(stage)
        elif isinstance(stage, PipelineModel):
            found.extend(find_stages(stage, kind))
    return found
