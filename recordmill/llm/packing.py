"""Packing documents into training sequences by best-fit decreasing, certified by lower bounds.

Pieces are dealt to partitions, and each partition packs its own. Dual feasible functions
give a lower bound on the sequences a partition needs. A partition that meets its bound is
done. Others hand over their emptiest sequences, whose pieces are exchanged and packed
again in fewer partitions, until one is left.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import map_texts, stored, table, tokenizer_file
from recordmill.session import ship_package

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A run of Latin letters that ends at an ASCII character or the text's end, or else all up to the
#: next white space. Neither the tokenizer's normaliser nor its merges reach over these borders.
CHUNKS = re.compile(rf"[{_LETTERS}]++(?=[\x00-@\[-`{{-\x7f]|\Z)|[^ \t-\r]+")
LETTERS_ONLY = re.compile(f"[{_LETTERS}]+")
END_OF_DOCUMENT = (0).to_bytes(4, "little")
#: One in so many sequences of a partition with a gap is packed again, in one in so many partitions.
EXCHANGE = 2
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Words that the tokenizer takes as one string.
JOINED_WORDS = 256


def word_encoder(tokenizer):
    """A function from distinct chunks to the bytes of each one's ids.

    A run of letters is one word to the tokenizer, so its last id alone is one with a word
    end. Such words are encoded many to a string, without the search for borders
    inside them, and their ids are cut after the word ends.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = WhitespaceSplit()
    # The vocabulary spells a letter outside ASCII as one sign for each of its UTF-8 bytes.
    signs = ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = {c: signs.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
    vocabulary = tokenizer.get_vocab()
    closing = np.zeros(max(vocabulary.values()) + 1, bool)
    closing[[i for piece, i in vocabulary.items() if piece.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def encode(chunks: set[str]) -> dict[str, bytes]:
        letters = [c for c in chunks if LETTERS_ONLY.fullmatch(c)]
        others = list(chunks.difference(letters))
        encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found = {c: np.array(e.ids, "<u4").tobytes() for c, e in zip(others, encoded, strict=True)}
        letters.sort(key=str.isascii)
        joined = [" ".join(letters[i : i + JOINED_WORDS]).lower() for i in range(0, len(letters), JOINED_WORDS)]
        joined = [words if words.isascii() else words.translate(spelling) for words in joined]
        encoded = plain.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")
        ends = (4 * np.flatnonzero(closing[ids]) + 4).tolist()
        ids = ids.tobytes()
        found.update(zip(letters, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        return found

    return encode


def tokenise(docs: DataFrame, tokenizer_path: str, capacity: int, keep: list[str]) -> DataFrame:
    """One row for each piece of at most ``capacity`` token ids.

    A document's ids are those of its whole text and a closing id 0; a null text has only
    the latter. The file at ``tokenizer_path`` holds a vocabulary with word ends that
    lower-cases and keeps letters apart from other characters. Returns the ``keep`` columns inside ``row``, with ``piece``, ``start``,
    ``length`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode, known = word_encoder(Tokenizer.from_str(shared.value)), {}

        def compute(texts):
            sizes, checks = [], []
            for i in range(0, len(texts), 500):
                words = [CHUNKS.findall(t or "") for t in texts[i : i + 500]]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update(encode({w for ws in words for w in ws}.difference(known)))
                for ws in words:
                    ids = b"".join(map(known.__getitem__, ws)) + END_OF_DOCUMENT
                    sizes.append(len(ids) // 4)
                    checks.append([zlib.crc32(ids[k : k + 4 * capacity]) for k in range(0, len(ids), 4 * capacity)])
            return [pa.array(sizes, pa.int64()), pa.array(checks, pa.list_(pa.int64()))]

        return compute

    found = map_texts(docs, start, "n_ids long, checks array<long>", keep)
    pieces = found.select("row", "n_ids", F.posexplode("checks").alias("piece", "ids_crc32"))
    first = F.col("piece").cast("long") * capacity
    return pieces.select(
        "row", "piece", first.alias("start"), F.least(F.lit(capacity), F.col("n_ids") - first).alias("length"), "ids_crc32"
    )


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that hold ``lengths``, from two families of dual feasible functions."""
    sizes = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    bound = -(-int(count @ sizes) // capacity)
    for small in range(1, capacity // 2 + 1):
        middle = count[small : capacity - small + 1] @ sizes[small : capacity - small + 1]
        bound = max(bound, int(count[capacity - small + 1 :].sum()) - (-int(middle) // capacity))
    for k in range(1, 33):
        steps, exact = np.divmod((k + 1) * sizes, capacity)
        weight = np.where(exact == 0, k * sizes, steps * capacity)
        bound = max(bound, -(-int(count @ weight) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first into the fullest bin with room; and each bin's free space."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = at, capacity - room
        free[at] = room - size
        if free[at]:
            by_room[free[at]].append(at)
            rooms |= 1 << free[at]
    return bins, offsets, np.array(free, np.int64)


def _packer(capacity: int, turn: int, last: bool):
    def pack_partition(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, free = best_fit(lengths, capacity)
        gap = len(free) - fewest_bins(lengths, capacity)
        handed = np.zeros(len(free), bool)
        if gap and not last:
            handed[np.argsort(-free, kind="stable")[: 4 * gap + len(free) // EXCHANGE]] = True
        rows["sequence_id"] = (((turn << 24) + int(key[0])) << 32) + bins
        rows["offset"], rows["settled"] = offsets, ~handed[bins]
        return rows.drop(columns="partition")

    return pack_partition


def pack(pieces: DataFrame, capacity: int, per_partition: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces are dealt by a number of their own, so repeated rows spread like any others.
    Each exchange gathers about half of the sequences before it in half of the partitions,
    so a partition's size stays the same at any scale.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    names = pieces.columns
    waiting = stored(pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("number")), "pieces")
    partitions = max(1, -(-waiting.count() // per_partition))
    schema = waiting.select("row", "length", "number").schema
    for name, kind in (("sequence_id", "long"), ("offset", "long"), ("settled", "boolean")):
        schema = schema.add(name, kind)
    done, turn = [], 0
    while True:
        dealt = waiting.select(
            "row", "length", "number", F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(partitions)).alias("partition")
        )
        packed = stored(dealt.groupBy("partition").applyInPandas(_packer(capacity, turn, partitions == 1), schema), "packed")
        done.append(packed.where("settled"))
        waiting = packed.where("NOT settled")
        if partitions == 1 or waiting.isEmpty():
            break
        partitions, turn = -(-partitions // EXCHANGE), turn + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*[F.col("row")[n].alias(n) for n in names], "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces, with their place in training sequences of ``capacity`` tokens."""
    pieces = tokenise(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity, ["doc_id"])
    packed = pack(pieces.select("row.doc_id", "piece", "start", "length", "ids_crc32"), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
