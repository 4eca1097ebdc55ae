"""Contiguous shards of near equal size, from global prefix sums.

Rows are put in order once and written with the partition they fell into. Each partition's
total gives the size before it, and a running sum inside the partition does the rest, so
no task sees more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table


def shard_by_bytes(rows: DataFrame, order: list[str], shards: int, size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Rows are taken in the order of the columns ``order`` and cut where the sum of ``size``
    passes each equal share, so a shard is at most one row from its share. A row belongs
    where its middle lies. Repeated rows keep their own places. Columns named ``shard`` and
    ``slot`` are replaced; all others come back as they are, whatever their names.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keys = [f"key_{i}" for i in range(len(order))] + ["number"]
    # The row travels in a struct, so its names cannot clash with those used here.
    numbered = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(size).alias("size"),
        *[F.col(c).alias(f"key_{i}") for i, c in enumerate(order)],
        F.monotonically_increasing_id().alias("number"),
    )
    placed = stored(numbered.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "shards")
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    whole = placed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total"))
    inside = Window.partitionBy("part").orderBy(*keys)
    up_to = inside.rowsBetween(Window.unboundedPreceding, 0)
    # One row for each partition, and a single row with the total.
    summed = placed.join(F.broadcast(totals), "part").join(F.broadcast(whole))
    middle = F.col("bytes_before") + F.sum("size").over(up_to) - F.col("size") / 2
    sharded = summed.select(
        "row",
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.greatest("total", F.lit(1)))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    sharded = stored(sharded, "shards")
    first = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        *[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard in a training set of ``shards`` files, in the order of their ids.

    A document takes the bytes of its text and eight more for its length.
    """
    sized = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_by_bytes(sized, ["doc_id"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
