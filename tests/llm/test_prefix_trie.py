import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordmill.llm import prefix_trie as trie


def plain_trie(conversations):
    """Every node of the trie, its subtree found by comparing whole prefixes."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {p: [] for p in nodes}
    for p in nodes:
        for depth in range(len(p) + 1):
            below[p[:depth]].append(p)
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in nodes}
    out = []
    for p, convs in nodes.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(p))
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q)
        out.append((min(convs), len(p), min(nodes[p[:-1]]) if p else None, len(convs), children[p],
                    sum(not children[q] for q in below[p]), saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(draw, count):
    """Made-up chat turns: most conversations go on from an earlier one."""
    found = {}
    for conv in draw.sample(range(10**6), count):
        start = found[draw.choice(list(found))] if found and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no", "é" * 9])) for _ in range(draw.randint(0, 6))]
        found[conv] = start[: draw.randint(0, len(start))] + own
    return found


def result(spark, found):
    rows = [(c, i, r or None, t or None, 0) for c, turns in found.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "without an id", 0)], "conv_id long, turn long, role string, text string, number int")
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    return sorted((tuple(r) for r in trie.prefix_trie(turns, ids).collect()), key=repr)


@pytest.mark.parametrize("in_task, bits", [(100_000, 16), (30, 3)])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, in_task, bits):
    monkeypatch.setattr(trie.list_positions, "__defaults__", (in_task,))
    monkeypatch.setattr(trie, "BLOCK_BITS", bits)
    found = made_up(random.Random(bits), 120)
    assert result(spark, found) == plain_trie(found)


def test_one_long_conversation_is_one_path(spark):
    found = {5: [("user", str(i)) for i in range(500)], 3: [("user", str(i)) for i in range(499)]}
    assert result(spark, found) == plain_trie(found)


def test_conversations_without_turns_and_empty_tables(spark):
    assert result(spark, {4: [], 2: []}) == plain_trie({4: [], 2: []})
    assert result(spark, {}) == []


def test_long_lists_are_ranked_in_rounds(spark):
    order = random.Random(3).sample(range(1000), 1000)
    table = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    for in_task in (5, 200, 5000):
        got = trie.list_positions(table, order[0], in_task).orderBy("position").select("id").collect()
        assert [r.id for r in got] == order


def test_subtree_sums_of_a_star(spark):
    tree = spark.range(50).select(F.col("id").alias("number"), *[F.when(F.col("id") == 0, F.lit(x).cast("long")).alias(c) for c, x in (("first_child", 1), ("last_child", 49))])
    got = {r.number: r.total for r in trie.subtree_sums(tree, {"total": F.col("number")}).collect()}
    assert got == {0: sum(range(50)), **{i: i for i in range(1, 50)}}
