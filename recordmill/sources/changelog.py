"""The product change log: ordered ``name::method::param`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmill.functions.project import project_once
from recordmill.functions.text import strip

CHANGE_COLUMNS = ["seq", "name", "method", "param"]


def split_change_lines(log: DataFrame) -> DataFrame:
    """Every line with its fields: seq, parts (array) and field_count.

    The line is stripped of surrounding white space, then split at every ``::``;
    the fields themselves are kept as written.
    """
    parts = F.split(strip(F.col("line")), "::", -1)
    return project_once(log, ["seq"], [parts.alias("parts")]).withColumn("field_count", F.size("parts"))


def parse_change_log(log: DataFrame) -> DataFrame:
    """One row per line with exactly three fields: seq, name, method, param."""
    return (
        split_change_lines(log)
        .filter(F.col("field_count") == 3)
        .select(
            "seq",
            F.col("parts")[0].alias("name"),
            F.col("parts")[1].alias("method"),
            F.col("parts")[2].alias("param"),
        )
    )


def read_change_lines(spark, paths: list[str]) -> DataFrame:
    """Read change-log text files into ``(seq, file, line_no, line)``; ``seq`` is the
    line order across the files in the order given, the order changes apply in."""
    from recordmill.sources.files import read_text_lines

    return read_text_lines(spark, paths).select(F.col("line_id").alias("seq"), "file", "line_no", "line")
