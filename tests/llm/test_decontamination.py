import random
import re

from recordmill.llm.decontamination import build_index, find_passages, match_benchmark, read_items


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_matches(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            part = item[k : k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item_id)
    return len(words), sorted(hit), sorted(x for x in found if x is not None)


def made_up_rows():
    draw = random.Random(5)
    words = ["the", "of", "And", "cat", "dog", "é", "7"]
    items = [(f"i{k}", " ".join(draw.choices(words, k=n))) for k, n in enumerate([3, 10, 12, 15, 1, 25])]
    items += [("none", None), ("empty", "..."), (None, "a nameless item"), ("i2", "repeated id with its own words")]
    docs = [" ".join(draw.choices(words, k=n)) for n in (0, 1, 5, 40, 300)]
    docs += ["x, " + t.upper() + "; y" for _, t in items if t] + [items[3][1] + " " + items[3][1], None, docs[4]]
    return docs, items


def test_windows_are_found_as_by_plain_search(spark):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for found in (
        match_benchmark(table, benchmark, ["doc_id"]),
        find_passages(build_index(table, ["doc_id"], words_per_segment=30), read_items(benchmark)),
    ):
        rows = {r["row"]["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in found.collect()}
        assert rows == {i: plain_matches(t, items) for i, t in enumerate(docs)}


def test_items_sent_in_several_passes_give_the_same(spark, monkeypatch):
    docs, items = made_up_rows()
    monkeypatch.setattr("recordmill.llm.decontamination.WORDS_PER_PASS", 20)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = match_benchmark(table, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"])
    rows = {r["row"]["doc_id"]: (r["n_words"], sorted(r["hits"]), r["items"]) for r in found.collect()}
    assert rows == {i: plain_matches(t, items) for i, t in enumerate(docs)}


def test_proximity_allows_words_between(spark):
    table = spark.createDataFrame([(1, "red big fox jumps"), (2, "red fox"), (3, "fox then a very long way to red")], "doc_id long, text string")
    index = build_index(table, ["doc_id"])
    near = find_passages(index, [("i", [b"red", b"fox"])], slack=1).where("size(items) > 0")
    assert sorted(r["row"]["doc_id"] for r in near.collect()) == [1, 2]


def test_odd_and_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([("i", "eleven twelve")], "item_id string, text string")
    found = match_benchmark(odd_docs, benchmark, ["doc_id"]).where("size(items) > 0")
    assert sorted(r["row"]["doc_id"] for r in found.collect()) == [7, 8]
    assert match_benchmark(odd_docs.limit(0), benchmark, ["doc_id"]).collect() == []
    assert match_benchmark(odd_docs, benchmark.limit(0), ["doc_id"]).count() == odd_docs.count()
