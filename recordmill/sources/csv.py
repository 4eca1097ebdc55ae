"""CSV inputs, always read with a declared schema (never inferred)."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recordmill.sources.files import list_files, read_records


def _first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Each ``file`` with a hash of its header line. Numbers alone are compared, so no line is sorted or kept."""
    lines = read_records(spark, paths, "\n").where("split = 0").select("file", "place", F.xxhash64("value").alias("line"))
    return lines.groupBy("file").agg(F.min_by("line", "place").alias("header"))


def _alike(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files, those with the same header line together."""
    # One row for each different header; the files' names come from the driver's own listing.
    found = _first_lines(spark, paths).groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [r.files for r in found.collect()]


def read_csv(spark: SparkSession, paths: list[str] | str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row, quoted fields and doubled quotes.

    Columns are matched by each file's own header, in any order; further columns are left
    out. A file without a declared column raises an error, as does one whose name Spark's
    reader would skip.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if hidden := [r.path for r in list_files(spark, paths).where("hidden").limit(5).collect()]:
        raise ValueError(f"CSV files need names that do not start with '_' or '.': {hidden}")
    reader = lambda: spark.read.option("header", True).option("quote", '"').option("escape", '"')
    declared = {field.name: field for field in schema}
    parts = []
    for files in _alike(spark, paths):
        header = reader().csv(files[0]).columns
        if missing := [name for name in schema.names if name not in header]:
            raise ValueError(f"the header of {files[0]} lacks {missing}")
        found = StructType([declared.get(name, StructField(name, StringType())) for name in header])
        parts.append(reader().schema(found).option("enforceSchema", False).option("mode", "PERMISSIVE").csv(files).select(*schema.names))
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
