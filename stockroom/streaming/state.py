"""Committed versions of tables kept on shared storage.

Stateful jobs (batched replay, stream state, incremental loads, merges)
store each step's output under a numbered folder and then write a small
commit marker.  A version exists only once its marker does, so a run that
stops part-way leaves the previous version as the current one, and a
restart redoes the unfinished step from there.  Every attempt writes to a
fresh folder whose path the marker records, so a restart never overwrites
or deletes what an earlier attempt left behind.  Markers are written to a
temporary name and renamed into place through the Hadoop file system of the
folder, which works for local disks and cluster file systems alike; data
never passes through the driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class CommitLog:
    """Numbered commits, each with a small JSON record, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _marker(self, n: int) -> str:
        return f"{self.root}/{COMMITS}/{n:010d}"

    def committed(self) -> list[int]:
        folder = self._path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.isdigit():
                out.append(int(name))
        return sorted(out)

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def record(self, n: int) -> dict:
        stream = self._fs.open(self._path(self._marker(n)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, n: int, record: dict) -> None:
        final = self._path(self._marker(n))
        tmp = self._path(self._marker(n) + ".tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(json.dumps(record).encode())
        finally:
            out.close()
        if self._fs.exists(final):
            raise FileExistsError(f"commit {n} already exists under {self.root}")
        if not self._fs.rename(tmp, final):
            raise OSError(f"could not commit {final}")

    def subfolders(self, path: str) -> list[str]:
        """Names of the folders directly under ``path`` (empty if it does not exist)."""
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def new_data_path(self, name: str, n: int) -> str:
        return f"{self.root}/{name}/v{n:010d}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table whose every committed version is a full Parquet copy."""

    def __init__(self, spark: SparkSession, root: str, name: str = "state"):
        self.log = CommitLog(spark, root)
        self.spark = spark
        self.name = name

    def current(self) -> tuple[int | None, DataFrame | None, dict]:
        n = self.log.latest()
        if n is None:
            return None, None, {}
        record = self.log.record(n)
        return n, self.spark.read.parquet(record["path"]), record

    def write(self, df: DataFrame, record: dict) -> int:
        """Write ``df`` as the next version and commit it; returns its number."""
        n = (self.log.latest() or 0) + 1
        path = self.log.new_data_path(self.name, n)
        df.write.mode("errorifexists").parquet(path)
        self.log.commit(n, {**record, "path": path})
        return n


class AppendedTable:
    """A table grown by committed parts; readers see every committed part."""

    def __init__(self, spark: SparkSession, root: str, name: str = "parts"):
        self.log = CommitLog(spark, root)
        self.spark = spark
        self.name = name

    def parts(self) -> list[str]:
        return [r["path"] for r in self.records()]

    def read(self, schema: str) -> DataFrame:
        paths = self.parts()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, df: DataFrame, record: dict, rows_of=None) -> int:
        """Write ``df`` as a new part and commit it; returns the part number.

        ``rows_of``, given the row count of the written part, may veto the
        commit (for example of an empty part) by returning false.  The count
        comes from the Parquet footers of the part.
        """
        n = (self.log.latest() or 0) + 1
        path = self.log.new_data_path(self.name, n)
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        if rows_of is not None and not rows_of(rows):
            return 0
        self.log.commit(n, {**record, "path": path, "rows": rows})
        return n

    def records(self) -> list[dict]:
        return [self.log.record(n) for n in self.log.committed()]
