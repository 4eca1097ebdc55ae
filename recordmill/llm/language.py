"""Language identification with unigram pieces, summed over every segmentation.

A fixed public vocabulary supplies the pieces. For each language, expectation
maximisation on a bounded sample of labelled documents estimates how likely each piece
is. A word's likelihood is the sum over all ways to cut it into pieces, found with the
forward algorithm, and a text's is the product over its words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import map_texts, table, tokenizer_file
from recordmill.session import ship_package

LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
#: Words of more characters are summed a stretch at a time, as their likelihoods would vanish.
LONGEST_WORD = 32
STRETCH = 256
LONG_WORDS_AT_ONCE = 32
UNKNOWN = 1e-8
#: Characters of the words whose likelihoods a task remembers before it starts afresh.
REMEMBERED_CHARACTERS = 3_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceModel:
    """Piece probabilities: row 0 is for strings that are no piece, row 1 for unknown characters."""

    languages: list[str]
    keys: np.ndarray
    probabilities: np.ndarray
    longest: int


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case, each marked at its start."""
    return [WORD_START + w for w in LETTERS.findall((text or "").lower())]


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


def piece_key(piece: str) -> np.uint64:
    key = np.zeros(1, np.uint64)
    for code in _codes([piece], len(piece))[0]:
        key = key * _BASE + code
    return key[0]


def _substrings(codes: np.ndarray, keys: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each piece length, the model row of every substring: [length - 1][word, start]."""
    found, n = [], codes.shape[1]
    rolling = np.zeros((codes.shape[0], n + 1), np.uint64)
    for length in range(1, min(longest, n) + 1):
        rolling = rolling[:, : n - length + 1] * _BASE + codes[:, length - 1 :]
        at = np.minimum(np.searchsorted(keys, rolling), len(keys) - 1)
        found.append(np.where(keys[at] == rolling, at + 2, int(length == 1)))
    return found


def _forward(rows: list[np.ndarray], probabilities: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations up to each position."""
    words, n = rows[0].shape
    sums = [np.ones((words, probabilities.shape[1]))]
    for end in range(1, n + 1):
        total = np.zeros_like(sums[0])
        for length in range(1, min(len(rows), end) + 1):
            total += sums[end - length] * probabilities[rows[length - 1][:, end - length]]
        sums.append(total)
    return sums


def _by_length(words: list[str]):
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        members = np.flatnonzero(lengths == length)
        yield members, _codes([words[i] for i in members], int(length))


def word_log_likelihoods(words: list[str], model: PieceModel) -> np.ndarray:
    """Log likelihood of each word in each language, summed over its segmentations."""
    out = np.zeros((len(words), len(model.languages)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    short = np.flatnonzero(lengths <= LONGEST_WORD)
    for members, codes in _by_length([words[i] for i in short]):
        rows = _substrings(codes, model.keys, model.longest)
        out[short[members]] = np.log(np.maximum(_forward(rows, model.probabilities)[-1], 1e-300))
    by_length = np.argsort(lengths, kind="stable")[len(short) :]
    for i in range(0, len(by_length), LONG_WORDS_AT_ONCE):
        members = by_length[i : i + LONG_WORDS_AT_ONCE]
        out[members] = _long_log_likelihoods([words[i] for i in members], model)
    return out


def _long_log_likelihoods(words: list[str], model: PieceModel) -> np.ndarray:
    """The same sums for words of any length, rescaled on the way.

    Only the sums up to the latest positions are held, as many as the longest piece has
    characters, so pieces may cross from one stretch into the next.
    """
    lengths, longest = np.array([len(w) for w in words]), model.longest
    # The added row carries a word's sum on unchanged once the word has ended.
    ended = len(model.probabilities)
    probabilities = np.vstack([model.probabilities, np.ones(len(model.languages))])
    recent = np.zeros((longest, len(words), len(model.languages)))
    recent[-1] = 1
    scale = np.zeros(recent.shape[1:])
    for start in range(0, lengths.max(), STRETCH):
        first, stop = max(start - longest + 1, 0), min(start + STRETCH, lengths.max())
        codes = _codes([w[first:stop] for w in words], stop - first)
        # By last character, by first character from the farthest to the nearest, and by word.
        pieces = np.zeros((stop - first, longest, len(words)), np.int64)
        for more, found in enumerate(_substrings(codes, model.keys, longest)):
            pieces[more:, longest - 1 - more] = found.T
        after = np.arange(first, stop)[:, None] >= lengths
        pieces *= ~after[:, None]
        pieces[:, -1][after] = ended
        for place, rows in enumerate(pieces[start - first :]):
            total = (recent * probabilities[rows]).sum(axis=0)
            recent[:-1] = recent[1:]
            recent[-1] = total
            if place % 8 == 7:
                top = recent.max(axis=0)
                recent /= top
                scale += np.log(top)
    return scale + np.log(recent[-1])


def estimate_pieces(words: list[str], counts: np.ndarray, pieces: list[str], rounds: int = 4) -> np.ndarray:
    """Expected piece counts of one language's words, by expectation maximisation."""
    keys = np.array([piece_key(p) for p in pieces], np.uint64)
    order = np.argsort(keys)
    longest = max(map(len, pieces))
    groups = [(counts[m], _substrings(c, keys[order], longest)) for m, c in _by_length(words)]
    seen = np.zeros(len(pieces) + 2)
    for weight, rows in groups:
        for found in rows:
            np.add.at(seen, found.ravel(), np.repeat(weight, found.shape[1]))
    for _ in range(rounds):
        seen[0] = 0
        chance = (seen / max(seen[2:].sum(), 1))[:, None]
        chance[1] = UNKNOWN
        seen = np.zeros(len(pieces) + 2)
        for weight, rows in groups:
            n = rows[0].shape[1]
            before = _forward(rows, chance)
            after = [np.ones_like(before[0])] * (n + 1)
            for start in range(n - 1, -1, -1):
                after[start] = sum(
                    after[start + k + 1] * chance[rows[k][:, start]] for k in range(min(len(rows), n - start))
                )
            scale = weight / np.maximum(before[n][:, 0], 1e-300)
            for k, found in enumerate(rows):
                for start in range(n - k):
                    part = before[start] * chance[found[:, start]] * after[start + k + 1]
                    seen += np.bincount(found[:, start], part[:, 0] * scale, len(seen))
    out = np.zeros(len(pieces))
    out[order] = seen[2:]
    return out


def fit(labelled: DataFrame, vocabulary: list[str], docs_per_language: int = 1000) -> PieceModel:
    """Estimate each language's piece probabilities from rows of ``text`` and ``lang``.

    About ``docs_per_language`` documents of each language are used, chosen by a hash of
    their text; the vocabulary bounds the model. Rows without text or language are ignored.
    Piece counts of very long words are estimated from stretches of them.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n") < docs_per_language * 1_000_000
    )

    def count_words(batches):
        for batch in batches:
            found = Counter()
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found.update(
                    (lang, w[i : i + LONGEST_WORD]) for w in letter_words(text) for i in range(0, len(w), LONGEST_WORD)
                )
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in found.items()], columns=["lang", "word", "n"])

    pieces = sorted({p.lower() for p in vocabulary if LETTERS.fullmatch(p.removeprefix(WORD_START) or "a")})

    def estimate(words: pd.DataFrame) -> pd.DataFrame:
        seen = estimate_pieces(words["word"].tolist(), words["n"].to_numpy(float), pieces)
        kept = np.flatnonzero(seen > 1e-3)
        return pd.DataFrame({"lang": words["lang"].iloc[0], "piece": [pieces[i] for i in kept], "n": seen[kept]})

    words = chosen.select("lang", "text").mapInPandas(count_words, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found = words.groupBy("lang").applyInPandas(estimate, "lang string, piece string, n double").toPandas()
    return _model(found)


def _model(found: pd.DataFrame) -> PieceModel:
    counts = found.pivot_table(index="piece", columns="lang", values="n", fill_value=0.0, aggfunc="sum")
    smooth = counts.to_numpy() + 0.1
    chance = smooth / smooth.sum(axis=0) if len(counts) else np.zeros((0, 0))
    keys = np.array([piece_key(p) for p in counts.index], np.uint64)
    order = np.argsort(keys)
    special = np.zeros((2, chance.shape[1]))
    special[1] = UNKNOWN
    longest = max(map(len, counts.index), default=0)
    return PieceModel(list(counts.columns), keys[order], np.vstack([special, chance[order]]), longest)


def identify(docs: DataFrame, model: PieceModel, keep: list[str]) -> DataFrame:
    """The most likely language of every whole text, and its posterior probability.

    Returns the ``keep`` columns inside ``row``, with ``lang_pred`` and ``score``. A null
    text, a text without letters, or a model without languages gives ``und`` and 0. On a
    tie the first language in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        names, known, held = [*model.languages, "und"], {}, 0
        scores = np.zeros((0, len(model.languages)))

        def judge(texts):
            nonlocal scores, held
            if held > REMEMBERED_CHARACTERS:
                known.clear()
                held = 0
                scores = np.zeros((0, len(model.languages)))
            words = [letter_words(t) for t in texts]
            best, top = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if model.languages:
                new = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in known]
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                held += sum(map(len, new))
                scores = np.vstack([scores, word_log_likelihoods(new, model)])
                for i, ws in enumerate(words):
                    if ws:
                        total = scores[np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
                        odds = np.exp(total - total.max())
                        best[i] = odds.argmax()
                        top[i] = odds.max() / odds.sum()
            return best, top

        def compute(texts):
            # A thousand texts at a time keep few words in memory.
            parts = [judge(texts[i : i + 1000]) for i in range(0, len(texts), 1000)]
            best, top = (np.concatenate(x) for x in zip(*parts, strict=True))
            return [pa.array([names[i] for i in best], pa.string()), pa.array(top)]

        return compute

    return map_texts(docs, start, "lang_pred string, score double", keep)


def public_pieces(path: str) -> list[str]:
    """The pieces of a public SentencePiece vocabulary file."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by checksum of their id, kept for measuring accuracy."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    vocabulary = public_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = fit(docs.where(~is_held_out(F.col("doc_id"))), vocabulary)
    found = identify(docs, model, ["doc_id"])
    return found.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
