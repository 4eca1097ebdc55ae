"""Number rows in a global order without funnelling the data through one task.

A plain ``row_number()`` over an unpartitioned window sorts everything in a single
task. These operators cut the order into buckets, number rows inside each bucket in
parallel, and add the running count of earlier buckets, which comes from a small
table of one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordmill.session import ensure_checkpoint_dir

DEFAULT_BUCKET_WIDTH = 1 << 16


def dense_number(
    df: DataFrame,
    order_cols: list[str],
    name: str = "id",
    start: int = 1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols``.

    The last order column must be an integer that is unique within the preceding
    columns (a sequence number or line id); rows are bucketed by its value range, so
    no bucket holds more than ``bucket_width`` rows whatever the skew of the data.
    """
    *prefix, last = order_cols
    bcols = [*prefix, "_bucket"]
    with_bucket = df.withColumn("_bucket", F.floor(F.col(last) / F.lit(bucket_width)))
    sizes = with_bucket.groupBy(*bcols).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a small table, ordered once.
    running = Window.orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*bcols, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*bcols).orderBy(last)
    return (
        with_bucket.join(offsets, bcols, "inner")
        .withColumn(name, F.col("_offset") + F.row_number().over(within) + F.lit(start - 1))
        .drop("_bucket", "_offset")
    )


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the total order ``order``.

    Works for any sortable keys: the data is range-partitioned and sorted, written to
    the shared checkpoint folder, and each partition's rows are offset by the counts
    of the partitions before it (a table of one row per partition, broadcast).
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_m", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_m"), 33)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local = F.col("_m").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_p"))
        .withColumn(name, F.col("_offset") + local + F.lit(start))
        .drop("_m", "_p", "_offset")
    )


def suffix_min(df: DataFrame, order_col: str, value_col: str, name: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name`` = min(value_col) over rows with a strictly larger ``order_col``.

    ``order_col`` is a unique integer. Rows are bucketed by its value range: inside a
    bucket a bounded window gives the minimum of later rows, and a table of one row
    per bucket gives the minimum over all later buckets.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_width))
    with_bucket = df.withColumn("_bucket", b)
    per_bucket = with_bucket.groupBy("_bucket").agg(F.min(value_col).alias("_bmin"))
    # Descending running frames, which Spark updates incrementally.
    later_buckets = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bucket_tail = per_bucket.select("_bucket", F.min("_bmin").over(later_buckets).alias("_later"))
    later_rows = Window.partitionBy("_bucket").orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.withColumn("_inside", F.min(value_col).over(later_rows))
        .join(bucket_tail, "_bucket", "inner")
        .withColumn(name, F.least("_inside", "_later"))
        .drop("_bucket", "_inside", "_later")
    )
