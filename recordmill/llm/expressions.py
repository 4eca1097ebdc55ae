"""Column expressions shared by the operators that run without Python in their tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, value), in code points, the end exclusive.

    Texts without a match cost one search. Starts are prefix sums over the gaps and matches
    before, taken in blocks so that a text with very many matches stays cheap.
    """

    def place(gaps: Column, hits: Column) -> Column:
        return let(F.zip_with(gaps, hits, lambda g, h: F.length(g) + F.coalesce(F.length(h), F.lit(0))), lambda sizes: located(gaps, hits, sizes))

    def total(sizes: Column, first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(sizes, first + 1, count), F.lit(0), lambda a, x: a + x)

    def located(gaps: Column, hits: Column, sizes: Column) -> Column:
        blocks = F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(hits) / _BLOCK).cast("int")),
            F.array(F.lit(0)),
            lambda sums, b: F.concat(sums, F.array(F.element_at(sums, -1) + total(sizes, b * _BLOCK, F.lit(_BLOCK)))),
        )
        start = lambda sums, i: sums[F.floor(i / _BLOCK).cast("int")] + total(sizes, i - i % _BLOCK, i % _BLOCK) + F.length(gaps[i])
        return let(
            blocks,
            lambda sums: F.transform(
                hits,
                lambda h, i: let(
                    start(sums, i), lambda s: F.struct(s.alias("start"), (s + F.length(h)).alias("end"), h.alias("value"))
                ),
            ),
        )

    found = let(F.split(text, pattern, -1), lambda gaps: let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda hits: place(gaps, hits)))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(nothing)
