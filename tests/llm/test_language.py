import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd

from recordmill.llm.language import (
    UNKNOWN,
    _model,
    estimate_pieces,
    fit,
    identify,
    letter_words,
    piece_key,
    word_log_likelihoods,
)

#: Made-up languages: syllables that their words are built from.
SYLLABLES = {"aa": ["the", "ing", "on", "er"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ción", "que", "la", "os"]}
VOCABULARY = sorted({s for x in SYLLABLES.values() for s in x} | set("abcdefghijklmnopqrstuvwxyzó") | {"▁", "▁the", "▁la"})


def made_up_text(lang, n, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


def all_cuts(word, chance):
    """Sum over every segmentation, by trying them all."""
    if not word:
        return 1.0
    return sum(chance.get(word[:k], 0) * all_cuts(word[k:], chance) for k in range(1, len(word) + 1))


def test_likelihood_sums_every_segmentation():
    pieces = ["▁", "a", "b", "ab", "aba", "▁a"]
    model = _model(pd.DataFrame({"lang": "xx", "piece": pieces, "n": [4.0, 3.0, 2.0, 5.0, 1.0, 2.0]}))
    smooth = np.array([4.1, 3.1, 2.1, 5.1, 1.1, 2.1])
    chance = dict(zip(pieces, smooth / smooth.sum(), strict=True))
    words = ["▁a", "▁ab", "▁abab", "▁baaba", "▁ababab"]
    found = np.exp(word_log_likelihoods(words, model))[:, 0]
    assert np.allclose(found, [all_cuts(w, chance) for w in words])


def test_long_words_are_summed_whole():
    draw = random.Random(3)
    pieces = ["▁", "a", "b", "ab", "aba", "▁a", "bbab"]
    model = _model(pd.DataFrame({"lang": ["xx"] * 7 + ["yy"] * 7, "piece": pieces * 2, "n": range(1, 15)}))
    words = ["▁" + "".join(draw.choices("abc", [9, 9, 1], k=n)) for n in (10, 31, 32, 255, 256, 257, 520)]
    found = word_log_likelihoods(words, model)
    for lang in range(2):
        chance = {p: float(model.probabilities[np.flatnonzero(model.keys == piece_key(p))[0] + 2, lang]) for p in pieces}
        for word, likelihood in zip(words, found[:, lang], strict=True):
            # Exact fractions cannot vanish, however long the word.
            sums = [Fraction(1)]
            for end in range(1, len(word) + 1):
                starts = range(max(end - 4, 0), end)
                unknown = UNKNOWN if word[end - 1] == "c" else 0
                sums.append(sum(sums[k] * Fraction(chance.get(word[k:end], unknown if k == end - 1 else 0)) for k in starts))
            exact = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
            assert math.isclose(likelihood, exact, rel_tol=1e-9)


def test_only_letters_make_words():
    assert letter_words("½ ² ③ 7 _") == []
    assert letter_words("Été²x") == ["▁été", "▁x"]


def test_estimation_prefers_the_pieces_words_are_built_from():
    draw = random.Random(1)
    words = sorted(set(letter_words(made_up_text("aa", 400, draw))))
    seen = dict(zip(VOCABULARY, estimate_pieces(words, np.ones(len(words)), VOCABULARY), strict=True))
    assert min(seen["ing"], seen["on"], seen["er"]) > 20 * max(seen["g"], seen["o"], seen["r"])


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(2)
    rows = [(made_up_text(lang, draw.randint(2, 40), draw), lang) for _ in range(80) for lang in SYLLABLES]
    model = fit(spark.createDataFrame(rows[:120] + [(None, "aa"), ("x", None)], "text string, lang string"), VOCABULARY)
    found = identify(spark.createDataFrame(rows[120:], "text string, lang string"), model, ["lang"]).collect()
    assert np.mean([r["row"]["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    model = fit(odd_docs, VOCABULARY)
    docs = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the ring",), ("a" * 100_000,)], "text string")
    assert [r["lang_pred"] for r in identify(docs, model, ["text"]).collect()] == ["und", "und", "und", "en", "en"]
    nothing = fit(odd_docs.limit(0), VOCABULARY)
    assert {r["lang_pred"] for r in identify(docs, nothing, ["text"]).collect()} == {"und"}
    assert identify(docs.limit(0), model, ["text"]).collect() == []
