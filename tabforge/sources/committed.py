"""Tables kept in numbered versions.

A write stages its rows in a folder of its own, where nobody sees them.  It becomes
part of the tables with the next version: a small file that lists the folders that
hold the rows of each table.  A version's number can be taken only once, so a writer
that was overtaken notices, leaves out rows that the other one stored meanwhile, and
takes the next number.  A job that stops half-way leaves nothing visible.

Whenever some folders of about the same age have gathered, they are written together
as one, so a version lists few folders however many writes there were.  The folders of
earlier versions stay, and with them every version stays readable.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import Files, fresh_name

#: So many folders of one level are written together as one of the next level.
MERGED = 8
#: Folders of this many bytes hold large files already and are left as they are.
LARGE = 64 << 30


class VersionLog:
    """Notes with the numbers 1, 2, 3, ... in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.files = Files(spark, folder)
        self._seen = 0

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def latest(self) -> int:
        """The highest number taken; 0 if there is none.

        Looks for it in growing, then shrinking steps, so many notes cost little more than few.
        """
        step = 1
        while self.files.exists(self._path(self._seen + step)):
            self._seen, step = self._seen + step, 2 * step
        while step > 1:
            step //= 2
            if self.files.exists(self._path(self._seen + step)):
                self._seen += step
        return self._seen

    def read(self, number: int) -> dict:
        return json.loads(self.files.read_text(self._path(number)))

    def add(self, number: int, note: dict) -> bool:
        """Takes ``number`` for ``note``; false if another writer has it."""
        self.files.mkdirs(self.folder)
        return self.files.create_new(self._path(number), json.dumps(note, sort_keys=True))


@dataclass(frozen=True)
class Staged:
    """Rows in a folder that no version lists yet."""

    folder: str
    size: int
    schema: T.StructType
    partition_by: tuple[str, ...]


class CommittedTables:
    """The tables below ``root``, which share their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self.log = VersionLog(spark, f"{self.root}/_versions")

    def _note(self, version: int) -> dict:
        return self.log.read(version) if version else {"tables": {}, "jobs": {}, "added": {}}

    def stage(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> Staged:
        """Writes ``rows`` for table ``name``, not yet visible."""
        folder = fresh_name("part")
        path = f"{self.root}/{name}/run_id={folder}"
        if partition_by:
            # Files of about equal size, whatever the number of rows of each partition.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(path)
        return Staged(folder, self.files.size(path), rows.schema, tuple(partition_by))

    def _rows(self, name: str, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        table = f"{self.root}/{name}"
        found = self.spark.read.schema(schema).option("basePath", table).parquet(*(f"{table}/run_id={folder}" for folder in folders))
        return found.select(*(F.col(f"`{field}`") for field in schema.names))

    def read(self, name: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The rows of table ``name`` in a version, by default the latest."""
        table = self._note(self.log.latest() if version is None else version)["tables"].get(name, {"folders": []})
        return self._rows(name, [folder for folder, _, _ in table["folders"]], schema)

    def last_batch(self, job: str) -> int:
        """The last batch that ``job`` has committed; -1 if there is none."""
        return self._note(self.log.latest())["jobs"].get(job, -1)

    def commit(
        self, staged: dict[str, Staged], key: list[str] | None = None, since: int = 0, job: str | None = None, batch: int = 0
    ) -> int:
        """Makes the staged rows of all named tables visible at once and returns the new version.

        With a ``key``, ``since`` is the version that the rows were compared with.
        Rows whose key was stored later are left out, so that writers at the same
        time store no row twice.  ``batch`` is remembered as the last one of ``job``.
        """
        while True:
            now = self.log.latest()
            if key:
                staged = {name: self._still_new(name, part, key, since, now) for name, part in staged.items()}
                since = now
            note = self._note(now)
            note["added"] = {name: part.folder for name, part in staged.items() if part.size}
            for name in note["added"]:
                part = staged[name]
                table = note["tables"].setdefault(name, {"folders": []})
                table |= {"schema": part.schema.jsonValue(), "partition_by": part.partition_by}
                table["folders"].append([part.folder, 0, part.size])
            if job is not None:
                note["jobs"][job] = batch
            if self.log.add(now + 1, note):
                self._gather()
                return now + 1

    def _still_new(self, name: str, part: Staged, key: list[str], since: int, now: int) -> Staged:
        added = [self._note(version)["added"].get(name) for version in range(since + 1, now + 1)]
        if not part.size or not any(added):
            return part
        later = self._rows(name, [folder for folder in added if folder], part.schema).select(*key)
        own = self._rows(name, [part.folder], part.schema)
        if own.join(later, key, "left_semi").isEmpty():
            return part
        return self.stage(name, own.join(later, key, "left_anti").select(*part.schema.names), part.partition_by)

    def _gather(self) -> None:
        """Writes small folders of a level together while there are enough of them."""
        while (found := self._to_gather()) is not None:
            name, table, old = found
            schema = T.StructType.fromJson(table["schema"])
            part = self.stage(name, self._rows(name, [folder for folder, _, _ in old], schema), tuple(table["partition_by"]))
            merged = [part.folder, old[0][1] + 1, part.size]
            while True:
                now = self.log.latest()
                note = self._note(now)
                folders = note["tables"][name]["folders"]
                if not all(entry in folders for entry in old):
                    return  # another writer has gathered them
                note["tables"][name]["folders"] = [merged, *(entry for entry in folders if entry not in old)]
                if self.log.add(now + 1, note | {"added": {}}):
                    break

    def _to_gather(self) -> tuple[str, dict, list] | None:
        for name, table in self._note(self.log.latest())["tables"].items():
            small = [entry for entry in table["folders"] if entry[2] < LARGE]
            for level in {entry[1] for entry in small}:
                same = [entry for entry in small if entry[1] == level]
                if len(same) >= MERGED:
                    return name, table, same[:MERGED]
        return None
