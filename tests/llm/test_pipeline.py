import os

import pytest

from corpus_pipeline import STAGES


def test_stages_keep_clean_documents_and_catch_the_rest(spark, out_dir):
    """Made-up documents: a copy, a text without letters, a benchmark passage and an address."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    clean = {i: " ".join(f"word{chr(97 + i)}{chr(97 + k)}" for k in range(20)) for i in range(10)}
    item = "the quick brown fox jumps over the lazy dog again today"
    rows = [(i, t) for i, t in clean.items()]
    rows += [(20, clean[3].upper()), (21, "12 34 !"), (22, None), (23, f"so {item} it went"), (24, "ask me at me@mail.example.com or not")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), i) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, number long")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    columns, left = docs.columns, []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, out_dir).cache()
        assert docs.columns == columns
        left.append({r["doc_id"] for r in docs.collect()})
    everything = set(clean) | {20, 23, 24}
    assert left == [everything, everything - {20}, everything - {20, 23}, everything - {20, 23}]
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert texts == {i: (t, len(t)) for i, t in clean.items()} | {24: ("ask me at [email] or not", 24)}
    packed = STAGES[-1][1](spark, docs, out_dir).collect()
    assert {r["doc_id"] for r in packed} == set(texts)
    assert len({r["sequence_id"] for r in packed}) == 1
