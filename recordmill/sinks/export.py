"""JSON exports and labelled report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.operators.numbering import number_rows

_KEEP_NULLS = {"ignoreNullFields": "false"}


def export_json(df: DataFrame, path: str) -> None:
    """Write a bounded, ordered result as JSON Lines, null fields kept, in row order.

    Meant for top-k results; the rows go to one file so their order is the file order.
    """
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def json_object(cols: list[str]) -> Column:
    """The row as a JSON object keyed by column name, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), _KEEP_NULLS)


def json_array(cols: list[str]) -> Column:
    """The row's values as a JSON array in column order."""
    return F.to_json(F.array(*[F.col(c).cast("variant") for c in cols]))


def report_rows(
    step: int, df: DataFrame, order: list[Column | str], as_array: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Rows ``(step, row_no, row)`` of one statement's result, numbered in ``order``.

    ``row`` holds ``columns`` (default: all of them); ``order`` may use any column.
    """
    cols = columns or df.columns
    row = json_array(cols) if as_array else json_object(cols)
    numbered = number_rows(df, order)
    return numbered.select(F.lit(step).cast("bigint").alias("step"), F.col("row_no").cast("bigint"), row.alias("row"))


def empty_step(spark, step: int) -> DataFrame:
    """A step that returns no rows (an update): one row with a null ``row``."""
    return spark.createDataFrame([(step, 1, None)], "step bigint, row_no bigint, row string")
