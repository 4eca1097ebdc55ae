import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from recordmill.llm import ranked_search
from recordmill.llm.ranked_search import matching_documents, rank_documents


def plain_words(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, items, k=10):
    """Scores every document for every item, from their words alone."""
    words = [(doc, Counter(found)) for doc, text in docs if (found := plain_words(text))]
    n, total = len(words), sum(c.total() for _, c in words)
    df = Counter(w for _, c in words for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, counts in words:
            m = 10 + 90 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                for w in set(plain_words(text)) if counts[w]
            )
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, r + 1, doc, -score) for r, (score, _, doc) in enumerate(sorted(found)[:k])]
    return out


def made_up_rows(size):
    draw = random.Random(size)
    words = [f"w{i}" for i in range(60)] + ["The", "É", "日本", "don't", "x_y", "3.5"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 30, 200])))) for i in range(size)]
    docs += [(5, docs[5][1]), (None, docs[6][1]), (None, docs[6][1]), (900, None), (901, ""), (902, "... !"), (903, "w1 " * 3000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 6, 25])))) for i in range(30)]
    items += [(3, "w1 w2"), (3, "w1 w2"), (None, "the w5"), (40, None), (41, ""), (42, "absent")]
    return docs, items


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("segment, query_words", [(500_000, 200_000), (700, 40)])
def test_ranking_equals_a_plain_scoring(spark, monkeypatch, segment, query_words):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", segment)
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", query_words)
    docs, items = made_up_rows(300)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, item int")
    assert ordered(rank_documents(table, queries).collect()) == ordered(plain_ranking(docs, items))


def test_empty_tables_give_no_matches(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(docs, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_benchmark_items_find_documents_in_the_odd_tables(spark, data_root):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/{name}.parquet").select(key, "text").collect()]
    expected = plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert ordered(matching_documents(spark, f"{data_root}/odd").collect()) == ordered(expected)


def test_large_segments_are_written_and_read_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", 500)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 1000)
    rows = [(i, " ".join(f"w{i * j}" for j in range(500))) for i in range(40)]
    index, documents = ranked_search.build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert (index.count(), documents) == (40, 40)
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in index.inputFiles()]
    assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) < 10
