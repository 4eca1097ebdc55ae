"""Token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces inside each word, and dynamic
programming carries only the best score and its number of pieces. Ties, unknown characters
and rounding follow the ``Unigram`` model of the ``tokenizers`` library, so the counts
equal the lengths of its encodings.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recordmill.llm.common import map_texts, table, tokenizer_file
from recordmill.llm.language import WORD_START, public_pieces

#: White space between words; other white space counts as a character of its word.
GAPS = re.compile(r"[^ \t-\r]+")
#: How far below the least likely piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def ranked_vocabulary(pieces: list[str]) -> list[tuple[str, float]]:
    """Unigram scores for pieces listed by falling frequency: log probabilities by Zipf's law.

    The first piece stands for unknown characters.
    """
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return [(piece, -math.log(rank + 1) - total) for rank, piece in enumerate(pieces)]


def build_matcher(vocabulary: list[tuple[str, float]]) -> tuple[ahocorasick.Automaton, float]:
    """The automaton over all pieces but the unknown one, and the score of an unknown character."""
    matcher = ahocorasick.Automaton()
    for piece, score in vocabulary[1:]:
        matcher.add_word(piece, (len(piece), score))
    matcher.make_automaton()
    return matcher, min(score for _, score in vocabulary) - UNKNOWN_PENALTY


def marked_words(word: str) -> list[str]:
    """The word with a start mark, cut before any further mark inside it."""
    word = word if word.startswith(WORD_START) else WORD_START + word
    return re.findall(f"{WORD_START}[^{WORD_START}]*", word)


def count_pieces(word: str, matcher: ahocorasick.Automaton, unknown: float) -> int:
    """Number of pieces in the best segmentation of one marked word.

    For one end position the longest piece comes first and a later one must score higher to
    replace it. A run of unknown characters counts as one piece.
    """
    size = len(word)
    best: list[float | None] = [None] * (size + 1)
    pieces, in_unknown, single = [0] * (size + 1), [False] * (size + 1), [False] * (size + 1)
    best[0] = 0.0
    done = 0

    def close(end: int) -> None:
        """Where no single-character piece ends, an unknown character may."""
        nonlocal done
        while done < end:
            done += 1
            if not single[done]:
                score = unknown + best[done - 1]
                if best[done] is None or score > best[done]:
                    best[done], in_unknown[done] = score, True
                    pieces[done] = pieces[done - 1] + (not in_unknown[done - 1])

    for last, (length, score) in matcher.iter(word):
        end = last + 1
        close(last)
        if length == 1:
            single[end] = True
        score += best[end - length]
        if best[end] is None or score > best[end]:
            best[end], in_unknown[end] = score, False
            pieces[end] = pieces[end - length] + 1
    close(size)
    return pieces[size]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], keep: list[str]) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every whole text; a null or empty text has none of either.

    The ``keep`` columns come back inside ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        matcher, unknown = build_matcher(shared.value)
        known: dict[str, int] = {}

        def compute(texts):
            words, tokens = [], []
            for text in texts:
                found = GAPS.findall(text or "")
                for word in set(found).difference(known):
                    known[word] = sum(count_pieces(w, matcher, unknown) for w in marked_words(word))
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            return [pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]

        return compute

    return map_texts(docs, start, "n_words long, n_tokens long", keep)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, for budgeting a training run."""
    vocabulary = ranked_vocabulary(public_pieces(tokenizer_file("piece_bpe_32k.model")))
    found = count_tokens(table(spark, tables_dir, "documents"), vocabulary, ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_tokens")
