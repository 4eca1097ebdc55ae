import random

import numpy as np
import pytest

from recordmill.llm import near_duplicates
from recordmill.llm.near_duplicates import fewest_matches, group_near_duplicates


def plain_groups(docs):
    """Components over all pairs, by plain sets and repeated relabelling."""
    sets = []
    for _, text in docs:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {x: min((d[0] for d, y in zip(docs, label, strict=True) if x == y and d[0] is not None), default=None) for x in label}
    return [(d[0], len(s), ids[x]) for d, s, x in zip(docs, sets, label, strict=True)]


def made_up_docs():
    draw = random.Random(8)
    docs = []
    for n, copies, edits in ((60, 40, 3), (150, 60, 9), (30, 10, 1), (400, 10, 30), (7, 6, 1)):
        base = [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, edits)):
                own[draw.randrange(n)] = f"e{draw.randint(0, 10**6)}"
            docs.append(" ".join(own))
    docs += [" ".join(f"u{draw.randint(0, 10**6)}" for _ in range(50)) for _ in range(60)]
    docs += [None, "", " \n", "One two", "one TWO", "one two three", docs[0].upper(), docs[0] + " x", docs[70], docs[70]]
    order = draw.sample(range(1000), len(docs))
    return [(i, t, "x") for i, t in zip(order, docs, strict=True)] + [(None, docs[3], "x"), (None, "all alone here", "x")]


@pytest.mark.parametrize("block", [2000, 7])
def test_groups_equal_those_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("recordmill.llm.near_duplicates.BLOCK", block)
    docs = made_up_docs()
    table = spark.createDataFrame(docs, "doc_id long, text string, first string").repartition(5)
    found = group_near_duplicates(table, ["doc_id", "first"]).collect()
    rows = [(r["row"]["doc_id"], r["n_shingles"], r["component_id"]) for r in found]
    assert sorted(map(repr, rows)) == sorted(map(repr, plain_groups([d[:2] for d in docs])))
    groups = {(r["component_id"], r["n_shingles"] if r["component_id"] is None else 0) for r in found}
    assert sum(r["first"] for r in found) == len(groups)


def test_unlinked_texts_on_one_template_seldom_meet(spark, monkeypatch):
    draw = random.Random(3)
    word = lambda: f"w{draw.randint(0, 10**9)}"
    template = [word() for _ in range(150)]
    texts = [" ".join(template + [word() for _ in range(50)]) for _ in range(300)]
    texts += [t.rsplit(" ", 3)[0] + " another end" for t in texts[:20]]
    docs = list(enumerate(texts))
    made, compare = [], near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    monkeypatch.setattr(near_duplicates, "confirm", lambda pairs, *rest: made.append(pairs.count()) or compare(pairs, *rest))
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"]).collect()
    assert sorted((r["row"]["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted(plain_groups(docs))
    assert sum(made) < 5 * len(docs)


def test_the_posterior_bound_misses_few_true_pairs():
    least = fewest_matches(0.75)
    equal = np.random.default_rng(1).random((200_000, 128)) < 0.75
    lost = np.zeros(len(equal), bool)
    for n, fewest in least.items():
        lost |= equal[:, :n].sum(axis=1) < fewest
    assert lost.mean() < 1e-4
    assert least[128] > 128 * 0.5


def test_an_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []
