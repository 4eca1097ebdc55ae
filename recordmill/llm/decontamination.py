"""Finding benchmark passages in training text through a positional inverted index.

The index is cut by document: each segment covers one batch of documents and lists, for
every term, the positions at which it occurs. Segments are written once and searched where
they lie, so no posting is shuffled. A phrase is looked up from its rarest term in the
segment: the other terms' positions, moved by their place in the phrase, are intersected
with it one after the other.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from recordmill.llm.common import stored, table
from recordmill.session import ship_package

#: ASCII letters in lower case; all ASCII but letters and digits becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Words of test items that are sent to the executors at once; more are searched in further passes.
WORDS_PER_PASS = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, keep: list[str], terms: set[bytes] | None = None, words_per_segment: int = 400_000) -> DataFrame:
    """A positional inverted index of every whole ``text``, one row per segment.

    ``rows`` holds the segment's ``keep`` columns and ``starts`` the position of each
    document's first word, with the end of the last. ``terms`` are sorted; term ``i`` occurs
    at ``positions[ends[i - 1]:ends[i]]``. Given a set of ``terms``, only those are listed,
    for look-ups that need no others. Documents lie one word apart, so no phrase spans two.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("text", F.struct(*keep).alias("row"))
    schema = StructType(
        [
            StructField("rows", ArrayType(rows.schema["row"].dataType)),
            StructField("starts", ArrayType(LongType())),
            StructField("terms", ArrayType(StringType())),
            StructField("ends", ArrayType(LongType())),
            StructField("positions", ArrayType(LongType())),
        ]
    )
    wanted = spark.sparkContext.broadcast(None if terms is None else sorted(terms))

    def segment(held, words, arrow_rows):
        listed = wanted.value if wanted.value is not None else sorted(set(chain.from_iterable(words)))
        number = dict(zip(listed, range(len(listed)), strict=True))
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        ids = np.fromiter(chain.from_iterable(chain(map(number.get, w, repeat(-1)), (-1,)) for w in words), np.int32, starts[-1])
        at = np.flatnonzero(ids >= 0)
        at = at[np.argsort(ids[at], kind="stable")]
        count = np.bincount(ids[at], minlength=len(listed))
        present = np.flatnonzero(count)
        one = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
        return pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays([0, held], arrow_rows),
                one(starts, pa.int64()),
                one([listed[i].decode() for i in present], pa.string()),
                one(np.cumsum(count[present]), pa.int64()),
                one(at, pa.int64()),
            ],
            names=schema.names,
        )

    def run(batches):
        for batch in batches:
            words, held, first = [], 0, 0
            for i, text in enumerate(batch.column(0).to_pylist()):
                words.append(words_of(text))
                held += len(words[-1]) + 1
                if held >= words_per_segment:
                    yield segment(len(words), words, batch.column(1).slice(first, len(words)))
                    words, held, first = [], 0, i + 1
            if words:
                yield segment(len(words), words, batch.column(1).slice(first, len(words)))

    return rows.mapInArrow(run, schema)


def phrase_starts(offsets: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Positions where a phrase begins, from (positions of a term, its place in the phrase)."""
    offsets = sorted(offsets, key=lambda x: len(x[0]))
    found = offsets[0][0] - offsets[0][1]
    for positions, place in offsets[1:]:
        if not len(found):
            break
        at = np.minimum(np.searchsorted(positions, found + place), len(positions) - 1)
        found = found[positions[at] == found + place]
    return found


def near_starts(offsets: list[tuple[np.ndarray, int]], slack: int) -> np.ndarray:
    """As ``phrase_starts``, but every other term may lie up to ``slack`` words from its place."""
    offsets = sorted(offsets, key=lambda x: len(x[0]))
    found = offsets[0][0] - offsets[0][1]
    for positions, place in offsets[1:]:
        low = np.searchsorted(positions, found + place - slack)
        found = found[low < np.searchsorted(positions, found + place + slack, side="right")]
    return found


def find_passages(index: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int = 10, slack: int = 0) -> DataFrame:
    """Every indexed document with the words that test items cover.

    A window is ``window`` consecutive words of an item, or a whole shorter item. Returns
    ``row``, ``n_words``, ``hits`` (distinct positions of words inside an occurrence of a
    window) and ``items`` (sorted ids of the items with an occurrence; null ids are left
    out). With ``slack``, windows whose words lie that far from their places count too.
    """
    spark = index.sparkSession
    passes, size = [[]], 0
    for item in items:
        size += len(item[1])
        if size > WORDS_PER_PASS and passes[-1]:
            passes.append([])
            size = len(item[1])
        passes[-1].append(item)
    kind = index.schema["rows"].dataType.elementType
    schema = StructType([StructField("row", kind)])
    for name, form in (("segment", "long"), ("place", "long"), ("n_words", "long")):
        schema = schema.add(name, form)
    schema = schema.add("hits", ArrayType(LongType())).add("items", ArrayType(StringType()))
    numbered = index.withColumn("segment", F.monotonically_increasing_id())
    found = None
    for part in passes:
        one = numbered.mapInArrow(_searcher(spark.sparkContext.broadcast(part), window, slack, schema.names), schema)
        found = one if found is None else found.unionByName(one)
    if len(passes) > 1:
        found = found.groupBy("segment", "place").agg(
            F.first("row").alias("row"),
            F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.select("row", "n_words", "hits", "items")


def _searcher(shared, window: int, slack: int, names: list[str]):
    def run(batches):
        items = shared.value
        vocabulary = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(ws for _, ws in items)))}
        phrases: dict[tuple[int, ...], list[int]] = {}
        for i, (_, ws) in enumerate(items):
            ids = tuple(vocabulary[w] for w in ws)
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                phrases.setdefault(ids[k : k + window], []).append(i)
        texts = list(phrases)
        width = max(map(len, texts), default=1)
        table_of = np.array([p + p[-1:] * (width - len(p)) for p in texts], np.int64).reshape(len(texts), width)
        for batch in batches:
            for i in range(batch.num_rows):
                rows, starts, terms, ends, positions, segment = (batch.column(c).slice(i, 1) for c in range(6))
                starts, ends, positions = (x.flatten().to_numpy(zero_copy_only=False) for x in (starts, ends, positions))
                lists = [np.zeros(0, np.int64)] * len(vocabulary)
                for term, low, high in zip(terms.flatten().to_pylist(), [0, *ends], ends, strict=False):
                    if (at := vocabulary.get(term.encode())) is not None:
                        lists[at] = positions[low:high]
                there = np.array([len(x) for x in lists] or [0]) > 0
                hits, hit_items = [], []
                for p in np.flatnonzero(there[table_of].all(axis=1)) if texts else []:
                    offsets = [(lists[t], k) for k, t in enumerate(texts[p])]
                    found = near_starts(offsets, slack) if slack else phrase_starts(offsets)
                    if len(found):
                        hits.append((found[:, None] + np.arange(len(texts[p]))).ravel())
                        hit_items += [(d, item) for d in set(np.searchsorted(starts, found, side="right") - 1) for item in phrases[texts[p]]]
                hit = np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
                cuts = np.searchsorted(hit, starts)
                count = len(starts) - 1
                by_doc: list[set] = [set() for _ in range(count)]
                for d, item in hit_items:
                    if 0 <= d < count and items[item][0] is not None:
                        by_doc[d].add(items[item][0])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.flatten(),
                        pa.array(np.full(count, segment[0].as_py()), pa.int64()),
                        pa.array(np.arange(count), pa.int64()),
                        pa.array(np.diff(starts) - 1, pa.int64()),
                        pa.array([hit[a:b] - s for a, b, s in zip(cuts, cuts[1:], starts, strict=False)], pa.list_(pa.int64())),
                        pa.array([sorted(x) for x in by_doc], pa.list_(pa.string())),
                    ],
                    names=names,
                )

    return run


def read_items(benchmark: DataFrame) -> list[tuple[str | None, list[bytes]]]:
    """The benchmark's items as (id, words). Test sets are small; their words travel in bounded passes."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    return [(item, words) for item, text in rows if (words := words_of(text))]


def match_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Index the documents' postings of the benchmark's terms, then find its passages in them."""
    items = read_items(benchmark)
    terms = set(chain.from_iterable(words for _, words in items))
    return find_passages(stored(build_index(docs, keep, terms), "postings"), items)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of ten words that a benchmark item shares."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = match_benchmark(docs, benchmark, ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
