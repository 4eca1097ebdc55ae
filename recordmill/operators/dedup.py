"""Keep-first deduplication and exact-repeat collapsing, safe under hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each non-null ``key``, the row with the smallest ``order_col``.

    Uses ``min_by`` over a struct, which Spark aggregates partially on each mapper, so
    a key holding a large share of the rows is reduced before the shuffle.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(packed, F.col(order_col)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def dropped_by_first(df: DataFrame, kept: DataFrame, row_id: str) -> DataFrame:
    """Rows of ``df`` that ``first_per_key`` did not keep (by a unique ``row_id``)."""
    return df.join(kept.select(row_id), row_id, "left_anti")
