"""Summaries, frequencies and top-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}


def summary(df: DataFrame, col: str, stats: list[str], prefix: dict | None = None) -> DataFrame:
    """One row of ``<stat>_<col>`` aggregates; one row of nulls on empty input."""
    return df.agg(*[_AGGS[s](col).alias(f"{s}_{col}") for s in stats])


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order, so ties break the same way).

    Spark plans this as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), with no full sort.
    """
    return df.orderBy(*order).limit(k)


def frequency(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per whole value of ``key`` (null as its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
