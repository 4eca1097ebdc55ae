import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordmill.llm.packing import CHUNKS, best_fit, fewest_bins, pack, tokenise, word_encoder

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture()
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_whole_text(odd_docs, tokenizer_path):
    plain = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for k in range(0, len(ids), 64):
            part = ids[k : k + 64]
            expected.append((doc_id, k // 64, k, len(part), zlib.crc32(part.tobytes())))
    found = tokenise(odd_docs, tokenizer_path, 64, ["doc_id"]).select("row.doc_id", "piece", "start", "length", "ids_crc32")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


#: Letters, marks, digits, signs and gaps that the tokenizer joins or keeps apart, and its own special words.
BORDERS = [*"abZéÉß×µªſİΣς中²1_'.,<|> \t\n\x1c\x85\xa0\u0301\u200d😀", "'re", "'s", "</w>", "<|endoftext|>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(BORDERS), max_size=40).map("".join))
def test_ids_of_chunks_join_to_those_of_the_text(text):
    tokenizer, encode = _encoder()
    chunks = CHUNKS.findall(text)
    found = encode(set(chunks))
    expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert b"".join(found[c] for c in chunks) == expected


@cache
def _encoder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer, word_encoder(tokenizer)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=60))
def test_best_fit_never_beats_the_bound(lengths):
    lengths = np.array(lengths)
    bins, offsets, free = best_fit(lengths, 40)
    assert fewest_bins(lengths, 40) <= len(free)
    used = np.bincount(bins, lengths)
    assert (used <= 40).all() and (40 - used == free).all()
    for b in range(len(free)):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum([0, *lengths[own][:-1]])).all()


def test_the_bound_proves_that_large_pieces_need_a_bin_each():
    assert fewest_bins(np.full(10, 21), 40) == 10
    assert fewest_bins(np.array([20] * 10), 40) == 5
    assert fewest_bins(np.full(9, 14), 40) == 5


def test_every_row_is_packed_once_and_sequences_have_no_gaps(spark):
    lengths = np.random.default_rng(3).integers(1, 101, 3000).tolist() + [50] * 1000
    rows = spark.createDataFrame([(i % 7, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, number string")
    found = pack(rows, 100, per_partition=1000).collect()
    assert sorted(r["length"] for r in found) == sorted(lengths)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    together = len(best_fit(np.array(lengths), 100)[2])
    assert len(sequences) <= 1.02 * together


def test_an_empty_table_packs_to_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long"), 100).collect() == []
