"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: list[Column | str], exprs: list[Column]) -> DataFrame:
    """Select ``keep`` and the aliased ``exprs`` so that each is evaluated once.

    The computed columns come out of a one-element ``inline``; a later filter on
    them cannot be pushed below it, so the optimizer never copies an expensive
    expression (a JSON parse, a typing rule) into the filter once per reference.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))
