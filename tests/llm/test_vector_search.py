import random

import pytest
from pyspark.sql import functions as F

from recordmill.llm.vector_search import nearest_embeddings, nearest_vectors


def plain_search(rows, queries, k):
    """Every product of every query, sorted; rows are told apart by their place."""
    found = []
    for i in queries:
        own_id, own = rows[i]
        if own is None or None in own:
            continue
        others = [(v, sum(a * b for a, b in zip(own, x))) for j, (v, x) in enumerate(rows)
                  if j != i and x is not None and None not in x and len(x) == len(own)]
        others.sort(key=lambda x: (-x[1], x[0] is None, x[0]))
        found += [(own_id, r + 1, v, s) for r, (v, s) in enumerate(others[:k])]
    return found


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("cell_bytes", [2**25, 4000])
@pytest.mark.parametrize("size", [3, 40])
def test_best_products_match_a_plain_search(spark, cell_bytes, size):
    draw = random.Random(size)
    rows = [(i, [draw.randint(-9, 9) for _ in range(size)]) for i in range(150)]
    rows += [(7, rows[7][1])] * 4 + [(None, rows[3][1]), (200, None), (210, [1, None]), (220, []), (230, []), (240, [5]), (250, [0] * size)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    got = nearest_vectors(table, F.coalesce(F.col("vec_id") % 10 == 0, F.lit(False)), 5, cell_bytes).collect()
    queries = [i for i, (v, _) in enumerate(rows) if v is not None and v % 10 == 0]
    assert ordered(got) == ordered(plain_search(rows, queries, 5))


def test_products_beyond_doubles_are_ranked_exactly(spark):
    big = 2**40
    rows = [(0, [big, 1]), (1, [2**20, 1]), (2, [2**20, 2]), (3, [2**20, 0]), (4, [2**62, 0]), (5, [-(2**62), 0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest_vectors(table, F.col("vec_id") == 0, 5).collect()
    assert ordered(got) == ordered([(0, 1, 4, 2**63 - 1), (0, 2, 2, 2**60 + 2), (0, 3, 1, 2**60 + 1), (0, 4, 3, 2**60), (0, 5, 5, -(2**63))])


def test_an_empty_table_has_no_neighbours(spark):
    table = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest_vectors(table, F.lit(True), 5).collect() == []


def test_embeddings_are_searched_in_steps(spark, out_dir):
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 0.1) for _ in range(8)], i) for i in range(120)]
    rows += [(150, [float("nan")] * 8, 0), (151, [float("inf")] + [0.1] * 7, 0), (152, [None] * 8, 0), (153, None, 0), (50, rows[50][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, number int").coalesce(1)
    table.write.parquet(f"{out_dir}/embeddings.parquet")
    kept = [(r.vec_id, [int(x * 256 // 1) for x in r.embedding]) for r in table.collect() if r.vec_id < 150]
    queries = [i for i, (v, _) in enumerate(kept) if v % 50 == 0]
    assert ordered(nearest_embeddings(spark, out_dir).collect()) == ordered(plain_search(kept, queries, 5))
