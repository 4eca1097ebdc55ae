"""Ranked search for words, over an index that groups documents by their length.

A word counts for more in a short document. All documents with the same length value form
one stratum, so within it a word's share of the score depends only on how often it occurs.
The index lists each word's documents by stratum, and there by falling frequency. The first
entry thus bounds what the word can add in a stratum, and each share is worked out once for
all documents that have it. A search visits strata by their bound, and ends where no bound
reaches the best documents found so far.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.llm.common import map_texts, stored, table
from recordmill.llm.decontamination import words_of
from recordmill.session import ship_package

#: Words of documents that share a segment, and distinct query words sent to the tasks at once.
SEGMENT_WORDS = 500_000
QUERY_WORDS = 200_000
#: Bytes of segments that a task holds at once while the index is written or read.
GROUP_BYTES = 16 * 2**20
#: A word's share of the score is SCALE * tf / (1000 * tf + 8 * m).
SCALE = 1_000_000_000

#: Columns of a segment. Word ``i`` has the entries up to ``term_ends[i]`` of ``docs`` and ``counts``.
SEGMENT = {
    "doc_ids": "array<long>",
    "lengths": "array<long>",
    "stratum_ends": "array<long>",
    "terms": "array<string>",
    "term_ends": "array<long>",
    "doc_counts": "array<long>",
    "docs": "array<int>",
    "counts": "array<int>",
}


def length_value(words: int, documents: int, all_words: int) -> int:
    """A document's length against the mean, in hundredths of which ten stand for every text."""
    return 10 + 90 * words * documents // all_words


def _segment(doc_ids: list[int | None], words: list[list[bytes]], values: list[int]) -> pa.RecordBatch:
    """One segment of the index, its documents in the order of their length values."""
    order = sorted(range(len(words)), key=values.__getitem__)
    words, sizes = [words[i] for i in order], np.array([values[i] for i in order], np.int64)
    terms = sorted(set(chain.from_iterable(words)))
    number = dict(zip(terms, range(len(terms)), strict=True))
    ids = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
    ids = ids * len(words) + np.repeat(np.arange(len(words)), [len(w) for w in words])
    pairs, counts = np.unique(ids, return_counts=True)
    owner, docs = np.divmod(pairs, len(words))
    stratum = np.cumsum(np.r_[0, sizes[1:] != sizes[:-1]])
    by_share = np.lexsort((docs, -counts, stratum[docs], owner))
    one = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
    per_term = np.bincount(owner, minlength=len(terms))
    columns = [
        one([doc_ids[i] for i in order], pa.int64()),
        one(sizes[np.r_[True, sizes[1:] != sizes[:-1]]], pa.int64()),
        one(np.cumsum(np.bincount(stratum)), pa.int64()),
        one([t.decode() for t in terms], pa.string()),
        one(np.cumsum(per_term), pa.int64()),
        one(per_term, pa.int64()),
        one(docs[by_share], pa.int32()),
        one(counts[by_share], pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[*SEGMENT])


def build_index(docs: DataFrame, doc_id: str = "doc_id") -> tuple[DataFrame, int]:
    """The index of all words of every whole ``text``, one row for each segment, and how many
    documents have words. Texts without words are left out."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("text", F.col(doc_id).cast("long").alias("doc_id"))

    def count(batches):
        for batch in batches:
            sizes = [len(words_of(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(bool, sizes))]), pa.array([sum(sizes)])], names=["n", "words"])

    counted = rows.select("text").mapInArrow(count, "n long, words long")
    documents, all_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def index(batches):
        ids, words, values, held = [], [], [], 0
        for batch in batches:
            for text, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if found := words_of(text):
                    ids.append(doc), words.append(found), values.append(length_value(len(found), documents, all_words))
                    held += len(found)
                if held >= SEGMENT_WORDS:
                    yield _segment(ids, words, values)
                    ids, words, values, held = [], [], [], 0
        if words:
            yield _segment(ids, words, values)

    segments = rows.mapInArrow(index, ", ".join(f"{c} {kind}" for c, kind in SEGMENT.items()))
    return stored(segments, "ranked-index", group_bytes=GROUP_BYTES), documents


def weigh(items: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """Every item (``item``, ``terms``) with the ``weights`` of those of its words that documents hold."""
    words = items.select("item", F.explode("terms").alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "doc_counts")).alias("x")).select("x.terms", "x.doc_counts")
    held = held.join(words.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
    held = held.groupBy(F.col("terms").alias("term")).agg(F.sum("doc_counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    words = words.join(held, "term").select("item", F.struct("term", weight.alias("weight")).alias("word"))
    return words.groupBy("item").agg(F.collect_list("word").alias("words"))


class _Item:
    """The best documents of one item so far."""

    def __init__(self, number: int, words: list[tuple[int, int]], k: int):
        self.number, self.k = number, k
        self.terms, self.weights = (np.array(x, np.int64) for x in zip(*words, strict=True))
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.nameless = np.zeros(0, bool)

    @property
    def least(self) -> int:
        """The score that a document needs to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray, nameless: np.ndarray) -> None:
        scores, docs, nameless = np.r_[self.scores, scores], np.r_[self.docs, docs], np.r_[self.nameless, nameless]
        best = np.lexsort((docs, nameless, -scores))[: self.k]
        self.scores, self.docs, self.nameless = scores[best], docs[best], nameless[best]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places between each start and end, and which of the ranges each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - starts)[owner], owner


def _search_segment(row: dict[str, pa.Array], vocabulary: pa.Array, items: list[_Item]) -> None:
    """Let every item find its best documents in one segment."""
    whole = lambda name: row[name].flatten().to_numpy(zero_copy_only=False)
    lengths, stratum_ends, term_ends = whole("lengths"), whole("stratum_ends"), whole("term_ends")
    at = pc.index_in(vocabulary, value_set=row["terms"].flatten()).fill_null(-1).to_numpy()
    # The entries of the vocabulary's words alone, word by word.
    low, high = np.where(at > 0, term_ends[at - 1], 0), np.where(at >= 0, term_ends[at], 0)
    places, term = _ranges(low, high)
    if not len(places):
        return
    docs, counts = whole("docs")[places].astype(np.int64), whole("counts")[places].astype(np.int64)
    stratum = np.repeat(np.arange(len(lengths)), np.diff(stratum_ends, prepend=0))[docs]
    # Entries of one word, stratum and frequency have one share.
    group = np.r_[True, (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])]
    run = np.flatnonzero(group | np.r_[True, counts[1:] != counts[:-1]])
    share = SCALE * counts[run] // (1000 * counts[run] + 8 * lengths[stratum[run]])
    share = np.repeat(share, np.diff(np.r_[run, len(docs)]))
    starts = np.flatnonzero(group)
    ends, top, group_stratum = np.r_[starts[1:], len(docs)], share[starts], stratum[starts]
    group_ends = np.searchsorted(term[starts], np.arange(len(vocabulary)), side="right")
    doc_ids = row["doc_ids"].flatten()
    ids, nameless = doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False)
    for item in items:
        groups, word = _ranges(np.where(item.terms > 0, group_ends[item.terms - 1], 0), group_ends[item.terms])
        bounds = np.zeros(len(lengths), np.int64)
        np.add.at(bounds, group_stratum[groups], item.weights[word] * top[groups])
        order = np.argsort(-bounds, kind="stable")
        first, size = 0, 4
        # The most promising strata first, then ever more at a time.
        while first < len(order) and bounds[order[first]] >= item.least:
            visited = order[first : first + size]
            visited = visited[bounds[visited] >= item.least]
            chosen = np.zeros(len(lengths), bool)
            chosen[visited] = True
            inside = chosen[group_stratum[groups]]
            entries, owner = _ranges(starts[groups[inside]], ends[groups[inside]])
            found, place = np.unique(docs[entries], return_inverse=True)
            scores = np.zeros(len(found), np.int64)
            np.add.at(scores, place, item.weights[word[inside]][owner] * share[entries])
            good = scores >= item.least
            item.add(scores[good], ids[found[good]], nameless[found[good]])
            first, size = first + size, size * 4


def search(index: DataFrame, items: DataFrame, documents: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item (``item``, ``terms``): ``item``, ``doc_id``, ``score``, ``rank``.

    Documents without any of an item's words are never given. Equal scores go by ``doc_id``,
    null ids last.
    """
    weighed = stored(weigh(items, index, documents), "weighed-items")
    parts = weighed.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0] // QUERY_WORDS + 1
    parted = weighed.groupBy(F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("item", "words")).alias("items")
    )
    parted = stored(parted, "item-parts")
    names = [*SEGMENT]

    def run(batches):
        items, vocabulary = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = dict(zip([*names, "items"], (c.slice(i, 1) for c in batch.columns), strict=True))
                if items is None:
                    given = row["items"][0].as_py()
                    number = {w: n for n, w in enumerate(dict.fromkeys(w["term"] for x in given for w in x["words"]))}
                    vocabulary = pa.array(number, pa.string())
                    items = [_Item(x["item"], [(number[w["term"]], w["weight"]) for w in x["words"]], k) for x in given]
                _search_segment(row, vocabulary, items)
        for item in items or []:
            ids = pa.array(item.docs, pa.int64(), mask=item.nameless)
            owner = pa.array(np.full(len(ids), item.number), pa.int64())
            yield pa.RecordBatch.from_arrays([owner, ids, pa.array(item.scores)], names=["item", "doc_id", "score"])

    found = None
    for part in range(parts):
        # One row with a bounded number of words goes to every segment.
        given = F.broadcast(parted.where(F.col("part") == part).select("items"))
        one = index.select(*names).join(given).mapInArrow(run, "item long, doc_id long, score long")
        found = one if found is None else found.unionByName(one)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id") -> DataFrame:
    """The ``k`` documents that match each query's words best: the query's id, ``rank``, ``doc_id``, ``score``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, with A to Z in
    lower case. Repeated queries are answered one by one, and those without a word that any
    document holds get no rows.
    """
    index, documents = build_index(docs, doc_id)
    numbered = stored(queries.select(F.col(query_id).alias("id"), "text").withColumn("item", F.monotonically_increasing_id()), "queries")

    def start():
        return lambda texts: [pa.array([sorted({w.decode() for w in words_of(t)}) for t in texts], pa.list_(pa.string()))]

    items = map_texts(numbered, start, "terms array<string>", ["item"]).select("row.item", "terms")
    found = search(index, items, documents, k).join(numbered.select("item", "id"), "item")
    return found.select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
