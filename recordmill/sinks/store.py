"""Versioned table snapshots with atomic publication.

Each commit writes the data to a new folder ``v-<n>`` and only then writes a small
``_commit.json`` inside it, so a reader never sees a half-written version and a job
stopped mid-write leaves the previous version current. The commit file also carries
job progress (a replay mark, the files already loaded, the last completed round), so
progress and data are published together.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMIT_FILE = "_commit.json"


class SnapshotStore:
    """A folder of committed versions of one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v-") and self._fs.exists(self._Path(f"{self.root}/{name}/{COMMIT_FILE}")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def path(self, version: int) -> str:
        return f"{self.root}/v-{version:08d}"

    def meta(self, version: int | None = None) -> dict | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        stream = self._fs.open(self._Path(f"{self.path(version)}/{COMMIT_FILE}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(text))

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def commit(
        self,
        df: DataFrame,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write ``df`` as the next version and publish it with ``meta``.

        ``check`` sees the written rows first; if it raises, they are not published. A
        version folder without a commit file is written over, never read.
        """
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        target = self.path(version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if check:
            check(self.spark.read.schema(df.schema).parquet(target))
        body = json.dumps({"version": version, **(meta or {})})
        tmp = self._Path(f"{target}/_commit.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        self._fs.rename(tmp, self._Path(f"{target}/{COMMIT_FILE}"))
        return version


class TableSetStore(SnapshotStore):
    """Versions that hold several tables committed together (for example a table
    and the rows still held back for it), published by one commit file."""

    def commit_tables(self, tables: dict[str, DataFrame], meta: dict | None = None) -> int:
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        target = self.path(version)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{target}/{name}")
        body = json.dumps({"version": version, "tables": sorted(tables), **(meta or {})})
        tmp = self._Path(f"{target}/_commit.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        self._fs.rename(tmp, self._Path(f"{target}/{COMMIT_FILE}"))
        return version

    def read_table(self, name: str, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path(version)}/{name}")

    def read_parts(self, name: str) -> DataFrame:
        """The rows of ``name`` in all versions, where each commit holds only new rows."""
        return self.spark.read.parquet(*[f"{self.path(v)}/{name}" for v in self._versions()])


def publish(spark: SparkSession, df: DataFrame, root: str, meta: dict | None = None) -> DataFrame:
    """Commit ``df`` as the new version of the table at ``root`` and return it, read back."""
    store = SnapshotStore(spark, root)
    version = store.commit(df, meta)
    return store.read(version)


class AppendStore(SnapshotStore):
    """A table that grows by committed parts: each commit writes only the new rows
    to ``v-<n>`` with its commit file, and the table is the union of committed parts.

    The commit file of the latest part carries the progress of the whole table (for
    example every source file loaded so far), so the data and the progress of an
    append become visible together.
    """

    def read_all(self, schema: str | None = None) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(*[self.path(v) for v in versions])
