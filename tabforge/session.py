"""Session-level helpers: the shared work folder and file-system access.

Jobs that write intermediate tables, models or streaming checkpoints put
them under the shared folder the cluster names in ``spark.checkpoint.dir``,
never in a machine-local temporary folder.  File-system calls go through
Hadoop's ``FileSystem`` so the same code runs on HDFS, object stores and
local disks.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return str(found).rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, e.g. ``work_dir(spark, 'models')``."""
    return "/".join([shared_dir(spark), "tabforge", *parts])


def fresh_name(prefix: str = "run") -> str:
    """A new, sortable, unique name such as ``run-20260101T120000123-ab12cd34``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}"
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


class Files:
    """Small wrapper over Hadoop's ``FileSystem`` for one path's file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def children(self, path: str) -> list[str]:
        """Names of the visible entries directly below ``path`` (hidden ``.`` and
        ``_`` files left out); empty when absent."""
        if not self.exists(path):
            return []
        names = (str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))
        return sorted(n for n in names if not n.startswith((".", "_")))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def remove(self, path: str) -> None:
        """Deletes a folder that the caller has made itself."""
        self._fs.delete(self._p(path), True)

    def local(self, path: str) -> str | None:
        """``path`` for Python's own file functions, None unless it is on a local or mounted disk."""
        return str(self._p(path).toUri().getPath()) if self._fs.getUri().getScheme() == "file" else None

    def set_time(self, path: str, millis: int) -> None:
        """Sets when ``path`` was last changed, where the file system keeps such times."""
        self._fs.setTimes(self._p(path), millis, -1)

    def write_text(self, path: str, text: str) -> None:
        """Create ``path`` with ``text``; fails when it already exists."""
        out = self._fs.create(self._p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def create_new(self, path: str, text: str) -> bool:
        """Create ``path`` with all of ``text`` at once; false when it already exists.

        Of several writers one succeeds, on local disks and wherever a rename
        leaves existing files alone, as on HDFS.
        """
        whole = f"{path}.{uuid.uuid4().hex}"
        self.write_text(whole, text)
        try:
            if self._fs.getUri().getScheme() != "file":
                return self.rename(whole, path)
            # A local rename replaces what is there, a link does not.
            new, old = (self._jvm.java.io.File(self._p(p).toUri().getPath()).toPath() for p in (path, whole))
            try:
                self._jvm.java.nio.file.Files.createLink(new, old)
            except Py4JJavaError as error:
                if "FileAlreadyExistsException" in str(error.java_exception):
                    return False
                raise
            return True
        finally:
            self._fs.delete(self._p(whole), False)

    def size(self, path: str) -> int:
        """Bytes of all files below ``path``."""
        return int(self._fs.getContentSummary(self._p(path)).getLength())

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
