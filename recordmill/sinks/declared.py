"""Tables under lasting names, each with a declaration that every write must keep.

A declaration names a table's columns and types, the columns that must not be null and the
keys that must not repeat. It is stored with the table, so later jobs are held to it too.
Nulls are counted while the rows are written. Keys are then checked on the written files,
of which only the key columns are read. A version that breaks its declaration is never
published, so readers keep seeing the one before.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordmill.sinks.store import SnapshotStore


class BrokenDeclaration(ValueError):
    """The rows do not fit the declaration of their table."""


@dataclass(frozen=True)
class Declaration:
    """Columns with their types, ``required`` columns, and ``keys`` whose non-null values are unique."""

    schema: StructType
    required: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()

    def to_json(self) -> dict:
        return {"schema": json.loads(self.schema.json()), "required": self.required, "keys": self.keys}

    @staticmethod
    def from_json(found: dict) -> Declaration:
        return Declaration(StructType.fromJson(found["schema"]), tuple(found["required"]), tuple(map(tuple, found["keys"])))

    def select(self, rows: DataFrame) -> DataFrame:
        """The declared columns of ``rows``, found by name; other columns are left out."""
        wrong = [f"{f.name} {f.dataType.simpleString()}" for f in self.schema
                 if f.name not in rows.columns or rows.schema[f.name].dataType != f.dataType]
        if wrong:
            raise BrokenDeclaration(f"columns missing or of another type: {', '.join(wrong)}")
        return rows.select(*self.schema.names)

    def check(self, nulls: dict[str, int], written: DataFrame) -> None:
        """Raise unless the required columns had no ``nulls`` and no key repeats in ``written``."""
        wrong = [f"{n} nulls in {name}" for name, n in nulls.items() if n]
        for key in self.keys:
            whole = written.select(*key).dropna()
            if not whole.groupBy(*key).count().where("count > 1").isEmpty():
                wrong.append(f"repeated values of {', '.join(key)}")
        if wrong:
            raise BrokenDeclaration("; ".join(wrong))


class RecordStore:
    """Declared tables below one folder, found by their names."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _snapshots(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.location}/{name}")

    def declare(self, name: str, declaration: Declaration, if_not_exists: bool = True) -> None:
        """Create an empty table; one that exists stays as it is, or raises without ``if_not_exists``."""
        snapshots = self._snapshots(name)
        if snapshots.latest_version() is None:
            snapshots.commit(self.spark.createDataFrame([], declaration.schema), {"declaration": declaration.to_json()})
        elif not if_not_exists:
            raise ValueError(f"the table {name} exists")

    def declaration(self, name: str) -> Declaration:
        meta = self._snapshots(name).meta()
        if meta is None:
            raise KeyError(f"no table {name} in {self.location}")
        return Declaration.from_json(meta["declaration"])

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's rows once they are known to keep its declaration; returns the new table."""
        declared, snapshots = self.declaration(name), self._snapshots(name)
        rows, seen = declared.select(rows), Observation()
        counts = [F.count_if(F.col(c).isNull()).alias(c) for c in declared.required]
        if counts:
            rows = rows.observe(seen, *counts)
        check = lambda written: declared.check(seen.get if counts else {}, written)
        return snapshots.read(snapshots.commit(rows, {"declaration": declared.to_json()}, check=check))

    def read(self, name: str) -> DataFrame:
        self.declaration(name)
        return self._snapshots(name).read()
