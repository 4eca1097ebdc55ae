from collections import defaultdict

import pytest

from recordmill.llm.sharding import shard_by_bytes


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_contiguous_and_balanced(spark, shards):
    sizes = [8 + (i * i) % 101 for i in range(2000)] + [8] * 1000
    rows = [(i if i < 2000 else 500, n, "x") for i, n in enumerate(sizes)] + [(None, 9, None)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, size long, slot string").repartition(5), ["doc_id"], shards)
    groups = defaultdict(list)
    for r in found.collect():
        groups[r["shard"]].append((r["slot"], -1 if r["doc_id"] is None else r["doc_id"], r["size"]))
    assert sum(map(len, groups.values())) == len(rows)
    assert set(groups) == set(range(shards))
    last = -1
    for _, members in sorted(groups.items()):
        members.sort()
        assert [m[0] for m in members] == list(range(len(members)))
        ids = [m[1] for m in members]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
        assert abs(sum(m[2] for m in members) - sum(r[1] for r in rows) / shards) <= max(sizes)


def test_any_column_names_come_back(spark):
    columns = ["doc_id", "size", "_part", "_total", "part", "row", "number", "a.b"]
    rows = [(i, 9, *range(i, i + 6)) for i in range(50)]
    found = shard_by_bytes(spark.createDataFrame(rows, columns), ["doc_id"], 2)
    assert found.columns == [*columns, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == rows


def test_an_empty_table_has_no_shards(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, size long"), ["doc_id"], 3).collect() == []
