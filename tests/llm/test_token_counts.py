import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordmill.llm.token_counts import build_matcher, count_pieces, count_tokens, marked_words

tokenizers = pytest.importorskip("tokenizers")

#: A made-up vocabulary with many equal scores, so that ties decide.
VOCABULARY = [("<unk>", 0.0), ("▁", -2.0), ("▁a", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -3.0)]
VOCABULARY += [("ba", -2.0), ("bb", -1.5), ("▁ab", -3.0), ("t", -2.0), ("the", -2.5), ("▁the", -1.0), ("word", -4.0)]


def plain_tokenizer():
    made = tokenizers.Tokenizer(tokenizers.models.Unigram(VOCABULARY, unk_id=0, byte_fallback=False))
    gaps = tokenizers.pre_tokenizers.Split(tokenizers.Regex("[ \t-\r]+"), "removed")
    made.pre_tokenizer = tokenizers.pre_tokenizers.Sequence([gaps, tokenizers.pre_tokenizers.Metaspace()])
    return made


@settings(max_examples=300, deadline=None)
@given(st.text("abct▁éx", min_size=1, max_size=14))
def test_counts_follow_the_tokenizers_ties(word):
    matcher, unknown = build_matcher(VOCABULARY)
    found = sum(count_pieces(w, matcher, unknown) for w in marked_words(word))
    assert found == len(plain_tokenizer().encode(word, add_special_tokens=False).ids)


def test_whole_texts_count_as_the_tokenizer_encodes_them(odd_docs):
    plain = plain_tokenizer()
    found = count_tokens(odd_docs, VOCABULARY, ["text"]).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        assert r["n_tokens"] == len(plain.encode(r["row"]["text"] or "", add_special_tokens=False).ids)


def test_an_empty_table_has_no_counts(odd_docs):
    assert count_tokens(odd_docs.limit(0), VOCABULARY, ["doc_id"]).collect() == []
