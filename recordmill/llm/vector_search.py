"""Exact nearest vectors by inner product, found by columnar branch and bound.

Queries and candidates are dealt into cells of bounded size, so that every query meets
every candidate in exactly one cell. A cell holds its candidates dimension by dimension.
Products are added up one block of dimensions at a time. After each block, a candidate
stays only if what is left of both vectors could still lift it among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table
from recordmill.session import ship_package

#: Bytes of vectors that a cell holds on each side, and dimensions added up between looks.
CELL_BYTES = 32 * 2**20
DIMENSIONS = 16
_LONG = np.iinfo(np.int64)


def best_products(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of all candidates that may be among the ``k`` best, ties included.

    ``columns`` has one row for each dimension. ``rest[b]`` holds the lengths of the
    candidates without their first ``b`` blocks of dimensions.
    """
    alive = np.arange(columns.shape[1])
    # Lengths of the query without its first blocks; these and ``rest`` limit what is still to come.
    own = _rest_lengths(query[:, None])[:, 0]
    sums = query[:DIMENSIONS] @ columns[:DIMENSIONS]
    leaders = np.argpartition(-sums.astype(float), k - 1)[:k] if len(alive) > k else alive
    least = min(query @ columns[:, leaders], default=0)
    for block in range(1, len(own)):
        so_far = sums.astype(float)
        # Room for rounding, so that no candidate is dropped by a hair.
        room = own[block] * rest[block, alive] * (1 + 1e-9) + np.abs(so_far) * 1e-12 + 0.5
        stays = so_far + room >= least
        part = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
        alive, sums = alive[stays], sums[stays]
        sums = sums + query[part] @ columns[part, alive] if len(query[part]) else sums
    return alive, sums


def _rest_lengths(columns: np.ndarray) -> np.ndarray:
    """Lengths of the vectors from each block of dimensions on; a last row of zeros ends them."""
    squares = columns.astype(float) ** 2
    blocks = [squares[i : i + DIMENSIONS].sum(axis=0) for i in range(0, len(squares), DIMENSIONS)]
    return np.sqrt(np.cumsum([np.zeros(columns.shape[1]), *blocks[::-1]], axis=0)[::-1])


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), rows["size"][0].as_py())


def _search_cell(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        owners, places, scores = [], [], []
        if len(queries) and len(candidates):
            left, right = _matrix(queries), _matrix(candidates)
            most = [float(np.abs(x.astype(float)).max(initial=0)) for x in (left, right)]
            # Doubles hold these sums exactly; larger ones are added up as whole numbers of any size.
            exact = np.float64 if most[0] * most[1] * left.shape[1] < 2**52 else object
            columns = np.ascontiguousarray(right.T.astype(exact))
            rest = _rest_lengths(columns)
            numbers, ids = candidates["number"].to_numpy(), candidates["vec_id"].fill_null(0).to_numpy()
            nameless = candidates["vec_id"].is_null().to_numpy()
            for owner, (query, number) in enumerate(zip(left.astype(exact), queries["number"].to_pylist(), strict=True)):
                # One more, as the query itself may be among the candidates.
                at, sums = best_products(query, columns, rest, k + 1)
                best = np.lexsort((ids[at], nameless[at], -sums))
                best = best[numbers[at[best]] != number][:k]
                owners += [owner] * len(best)
                places += at[best].tolist()
                scores += [min(max(int(s), _LONG.min), _LONG.max) for s in sums[best]]
        own = queries.take(pa.array(owners, pa.int64()))
        others = candidates.take(pa.array(places, pa.int64()))
        columns = [own["number"], own["vec_id"], others["vec_id"], pa.array(scores, pa.int64())]
        return pa.Table.from_arrays(columns, names=["number", "query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Each query looks at
    all rows but its own, also at others with the same id. Ties go to the smaller ``vec_id``,
    null ids last. Rows whose vector is null or holds a null take no part, and vectors of
    different lengths never meet. Products beyond 64 bits are given as the nearest 64-bit
    number. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "vectors")
    count, queries, size = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    per_cell = max(1, cell_bytes // (8 * max(size, 1)))
    # Small tables are cut further, so that every core has a cell.
    down, across = -(-queries // per_cell) or 1, max(-(-count // per_cell), min(spark.sparkContext.defaultParallelism, count // 1000), 1)
    place = lambda n: F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = ["number", "vec_id", "vector", F.size("vector").alias("size")]
    left = rows.where("is_query").select(*own, place(down).alias("line"), every(across).alias("block"))
    right = rows.select(*own, every(down).alias("line"), place(across).alias("block"))
    cell = ["size", "line", "block"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search_cell(k), "number long, query_id long, vec_id long, score long")
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, in steps of 1/256."""
    rows = table(spark, tables_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest_vectors(rows.select("vec_id", steps.alias("vector")), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)
