"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordmill.session import job_dir, ship_package


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, work: WorkFolder | None = None, group_bytes: int | None = None) -> DataFrame:
    """``df`` written once to the shared folder, or to a step's ``work`` folder, and read back.

    Later steps start from the written files, so a lost executor costs only its own
    tasks and rows that depend on the order of evaluation never change. Rows of a megabyte
    or more need ``group_bytes``: Parquet otherwise holds at least a hundred of them in
    memory, both when it writes and when it reads.
    """
    spark = df.sparkSession
    path = work.new(name) if work else job_dir(spark, name)
    groups = {"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1} if group_bytes else {}
    df.write.options(**groups).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class WorkFolder:
    """A new folder for tables that are needed only until a step's result is written."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._path, self._made = spark, job_dir(spark, name), 0

    def new(self, name: str) -> str:
        self._made += 1
        return f"{self._path}/{name}-{self._made}"

    def remove(self) -> None:
        """Delete the folder, which holds nothing but what this object's tables put there."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
    fields: str,
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """Add computed ``fields`` (a DDL string) to every row, one Arrow batch at a time.

    ``start`` runs once per task and returns a function from a list of texts to one Arrow
    array per field. The ``keep`` columns come back inside the struct column ``row``, so
    their names cannot clash with the new fields.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).cast("string").alias("text"), F.struct(*keep).alias("row"))
    schema = rows.select("row").schema
    for field in StructType.fromDDL(fields):
        schema = schema.add(field)
    names = schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            if batch.num_rows:
                found = compute(batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(1), *found], names=names)

    return rows.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a public vocabulary file, below ``folder`` or else ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
