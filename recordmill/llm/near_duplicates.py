"""Groups of near-duplicate documents, by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets are one node. MinHash bands put similar nodes into common
buckets. A candidate pair's signatures are compared batch by batch, and the pair is dropped
once the posterior chance of enough similarity falls below a chosen miss probability. The
survivors are confirmed on their full shingle sets.

No bucket is expanded into all its pairs. First each node meets one leader of its buckets,
which already joins most copies. Afterwards only nodes outside their bucket's main group
are compared with the rest: with the likeliest partners first, then with all candidates.

A bucket can hold very many texts that are similar but not linked, such as letters on one
template. Its members meet only where they share one of their rarest shingles. Each pair
that is similar enough does so, while the template's own shingles are too common to count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import WorkFolder, map_texts, stored, table
from recordmill.session import ship_package

SHINGLE = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Signature positions compared before each look at the posterior.
BATCH = 32
MISS = 1e-6
#: Members of one bucket that are compared in one task, and rows that share a call.
BLOCK = 2000
ROWS_PER_CALL = 5_000
PAIRS_AT_ONCE = 100_000
REMEMBERED_WORDS = 400_000
#: Counters that tell common shingles from rare ones.
COUNTERS = 2**16

_draw = np.random.default_rng(20240229)
_FACTORS = _draw.integers(1, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32)
#: Room for hash values, small enough to stay in a core's cache.
_SPACE = np.empty((256, HASHES), np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ ids[k : len(ids) - width + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    short = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), len(_SPACE)):
        part = short[i : i + len(_SPACE), None]
        values = np.multiply(part, _FACTORS, out=_SPACE[: len(part)])
        np.minimum(least, np.add(values, _SHIFTS, out=values).min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Set size, set key, band keys and a byte of each signature value, for every whole text."""

    def start():
        hashes = WordHashes()

        def compute(texts):
            sizes, keys, bands, digests = [], [], [], []
            for text in texts:
                found = shingle_set(text, hashes)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), bands.append([]), digests.append(None)
                    continue
                least = signature(found)
                parts = least.reshape(BANDS, ROWS).astype(np.uint64)
                key = np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(ROWS):
                    key = (key ^ parts[:, k]) * _MIX
                    key ^= key >> np.uint64(31)
                keys.append(xxhash.xxh128_digest(found.tobytes()))
                bands.append(key.view(np.int64))
                digests.append(((least * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8).tobytes())
            return [
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(digests, pa.binary()),
            ]

        return compute

    return map_texts(docs, start, "n_shingles long, set_key binary, bands array<long>, digest binary", keep)


def fewest_matches(threshold: float, miss: float = MISS) -> dict[int, int]:
    """After each batch, the fewest equal signature bytes with which a pair stays a candidate.

    With fewer, the posterior chance (flat prior) that the similarity reaches ``threshold``
    is below ``miss``. Unequal values share a byte once in 256 times.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    equal = similarity + (1 - similarity) / 256
    least = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(n + 1)[:, None]
        weight = matches * np.log(equal) + (n - matches) * np.log1p(-equal)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        chance = weight[:, similarity >= threshold].sum(axis=1) / weight.sum(axis=1)
        least[n] = int(np.argmax(chance >= miss))
    return least


def survivors(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the row pairs that stay candidates to the end, and their equal bytes."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, fewest in least.items():
        matches = matches + (left[alive, n - BATCH : n] == right[alive, n - BATCH : n]).sum(axis=1)
        alive, matches = alive[matches >= fewest], matches[matches >= fewest]
    return alive, matches


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def confirm(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Of ``pairs`` (a, b), those whose full sets have 100 * intersection >= threshold * union."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            linked = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"], strict=True):
                for number, text in ((a, text_a), (b, text_b)):
                    if number not in known:
                        if len(known) > 500:
                            known.clear()
                        known[number] = shingle_set(text, hashes)
                x = known[a] if a in known else shingle_set(text_a, hashes)
                both = len(np.intersect1d(x, known[b], assume_unique=True))
                linked.append(100 * both >= threshold * (len(x) + len(known[b]) - both))
            yield batch.loc[linked, ["a", "b"]]

    with_texts = pairs.join(texts.select(F.col("number").alias("a"), F.col("text").alias("text_a")), "a")
    with_texts = with_texts.join(texts.select(F.col("number").alias("b"), F.col("text").alias("text_b")), "b")
    return with_texts.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """(number, root) for every end of a link: the smallest number that links reach.

    Alternates two steps that hang a node's neighbours on its smallest one, until nothing
    changes. Every step is a join and an aggregation, however large a component is.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    edges, before = stored(edges, "links", work), None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.unionByName(least.where("m < v").select("v", F.col("m").alias("u"))).where("u < v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u > m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(small.unionByName(least.select("v", F.col("m").alias("u"))).distinct(), "links", work)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("number"), F.col("u").alias("root")).distinct()
    return edges.select(F.col("v").alias("number"), F.col("u").alias("root")).unionByName(roots)


class _SetsByRow:
    """Shingle sets of one call's rows, made when first needed; a node's rows share one."""

    def __init__(self, texts: np.ndarray, numbers: np.ndarray):
        self.texts, self.numbers, self.sets, self.hashes = texts, numbers, {}, WordHashes()

    def get(self, row: int) -> np.ndarray:
        number = self.numbers[row]
        if number not in self.sets:
            self.sets[number] = shingle_set(self.texts[row], self.hashes)
        return self.sets[number]

    def linked(self, left: np.ndarray, right: np.ndarray, threshold: int) -> np.ndarray:
        """Whether each pair of rows links; equal values of ``left`` stand together."""
        starts = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
        out = []
        for first, end in zip(starts, np.r_[starts[1:], len(left)], strict=True):
            own, others = self.get(left[first]), [self.get(r) for r in right[first:end]]
            sizes = np.fromiter(map(len, others), np.int64, len(others))
            every = np.concatenate(others)
            there = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
            both = np.add.reduceat(there, np.cumsum(sizes) - sizes, dtype=np.int64)
            out.append(100 * both >= threshold * (len(own) + sizes - both))
        return np.concatenate(out)


def _mixed(members: DataFrame) -> DataFrame:
    """``members`` of buckets with more than one group, with the bucket's ``main`` group and size ``n``.

    The group of a bucket's smallest member is its main group. All others are strays.
    """
    main = members.groupBy("key").agg(
        F.min(F.struct("number", "root"))["root"].alias("main"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")
    )
    return members.join(main.where("low < high").select("key", "main", "n"), "key")


def _cells(members: DataFrame, probe: Column, n_probes: Column, member: Column | bool = True) -> DataFrame:
    """Rows by which each probe of a bucket meets each of its ``n`` members in one cell.

    A cell holds about ``BLOCK`` probes and ``BLOCK`` members, however large the bucket is.
    """
    across, down = (F.greatest(F.ceil(n / BLOCK), F.lit(1)).cast("int") for n in (F.col("n"), n_probes))
    place = lambda n: F.pmod(F.xxhash64("number"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = members.where(F.lit(member) if isinstance(member, bool) else member)
    own = own.select("*", place(across).alias("block"), every(down).alias("line"), F.lit(False).alias("probes"))
    return own.unionByName(members.where(probe).select("*", every(across).alias("block"), place(down).alias("line"), F.lit(True).alias("probes")))


def _compare(cells: DataFrame, nodes: DataFrame, least: dict[int, int], calls: int, give: str, threshold: int = 0) -> DataFrame:
    """What the probes of each cell find among its members of other groups.

    ``likely`` gives each probe's likeliest partner, unconfirmed. ``links`` compares all
    candidates on their full sets and gives one link to each group that has any. ``groups``
    gives (number, root, key) where a text has candidates in the group ``key``; of each
    pair, one ``rare`` end is needed.
    """
    rows = cells.join(nodes.select("number", "digest", *["text"] * (give == "links")), "number")
    # Small cells share a call; a cell is never split between two.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", "block", "line"), F.lit(calls)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows.groupby(["key", "block", "line"]).ngroup().to_numpy()
        probe, digests = rows["probes"].to_numpy(), _bytes(rows["digest"])
        numbers, roots = rows["number"].to_numpy(), rows["root"].to_numpy()
        probes, others = np.flatnonzero(probe), np.flatnonzero(~probe)
        others = others[np.argsort(cell[others], kind="stable")]
        first = np.searchsorted(cell[others], cell[probes])
        count = np.searchsorted(cell[others], cell[probes], side="right") - first
        found = [np.zeros((0, 3 if give == "groups" else 2), np.int64)]
        sets = _SetsByRow(rows["text"].to_numpy(), numbers) if give == "links" else None
        if give == "groups":
            rare, home = rows["rare"].to_numpy(), roots == rows["main"].to_numpy()
        turns = np.cumsum(count) // PAIRS_AT_ONCE
        for turn in np.unique(turns):
            own = np.flatnonzero(turns == turn)
            n = count[own]
            left = np.repeat(probes[own], n)
            right = others[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[own], n)]
            across = roots[left] != roots[right]
            if give == "groups":
                across &= rare[left] | rare[right]
            left, right = left[across], right[across]
            alive, matches = survivors(digests[left], digests[right], least)
            left, right = left[alive], right[alive]
            if give == "groups":
                # The main group is the one to look in; of two strays, the smaller one's.
                swap = home[left] | ~home[right] & (numbers[left] < numbers[right])
                left, right = np.where(swap, right, left), np.where(swap, left, right)
                found.append(np.unique(np.column_stack([numbers[left], roots[left], roots[right]]), axis=0))
                continue
            if give == "links" and len(left):
                linked = sets.linked(left, right, threshold)
                left, right, matches = left[linked], right[linked], matches[linked]
            if len(left):
                group = roots[right] if give == "links" else np.zeros(len(right), np.int64)
                ranked = np.lexsort((numbers[right], -matches, group, left))
                left, right, group = left[ranked], right[ranked], group[ranked]
                new = np.r_[True, (left[1:] != left[:-1]) | (group[1:] != group[:-1])]
                left, right = left[new], right[new]
            found.append(np.sort(np.column_stack([numbers[left], numbers[right]]), axis=1)[:, ::-1])
        names = ["number", "root", "key"] if give == "groups" else ["a", "b"]
        return pd.DataFrame(np.unique(np.vstack(found), axis=0), columns=names)

    schema = "number long, root long, key long" if give == "groups" else "a long, b long"
    return rows.groupBy("part").applyInPandas(compare, schema).distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often shingles occur, summed over those that share a counter."""

    def count(batches):
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(counts, shingle_set(text, hashes) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    # At most one row for each counter.
    for counter, n in texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        counts[counter] = n
    return counts


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """The set's rarest shingles, and which of them are rare enough to look for larger sets.

    Two sets that reach ``threshold`` have one of these in common, and it is rare enough in
    the smaller set. This holds for any counts, as long as both sets use the same.
    """
    n = len(shingles)
    order = np.lexsort((shingles, counts[shingles % np.uint64(COUNTERS)]))[: n + 1 + -threshold * n // 100]
    return shingles[order], np.arange(len(order)) < n + 1 + -2 * threshold * n // (100 + threshold)


def _crowd_links(crowd: DataFrame, nodes: DataFrame, least: dict[int, int], threshold: int, work: WorkFolder) -> DataFrame:
    """Links between the groups of ``crowd`` (number, root), by way of their rarest shingles."""
    texts = crowd.join(nodes.select("number", "text"), "number").select("text", "number", "root")
    counts = _shingle_counts(texts)

    def spread(batches):
        hashes = WordHashes()
        for batch in batches:
            for text, number, root in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys, rare = rarest_shingles(shingle_set(text, hashes), counts, threshold)
                same = [pa.array(np.full(len(keys), x, np.int64)) for x in (number, root)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *same, pa.array(rare)], names=["key", "number", "root", "rare"])

    sharing = stored(texts.mapInArrow(spread, "key long, number long, root long, rare boolean"), "rare", work)
    sharing = stored(_mixed(sharing), "sharing", work)
    stray = F.col("root") != F.col("main")
    sides = sharing.groupBy("key").agg(F.count_if("rare").alias("n_rare"), F.count_if(stray).alias("n_stray")).where("n_rare > 0")
    # Each pair has a rare end and a stray end; the fewer of the two go round.
    few = F.col("n_rare") < F.col("n_stray")
    cells = _cells(sharing.join(sides, "key"), F.when(few, F.col("rare")).otherwise(stray), F.least("n_rare", "n_stray"))
    found = stored(_compare(cells, nodes, least, cells.count() // ROWS_PER_CALL + 1, "groups"), "candidates", work)

    sizes = crowd.groupBy("root").agg(F.count("*").alias("n")).withColumnRenamed("root", "key")
    sizes = found.groupBy("key").agg(F.count("*").alias("n_probes")).join(sizes, "key")
    own = crowd.select(F.col("root").alias("key"), "number", "root", F.lit(False).alias("guest"))
    both = own.unionByName(found.withColumn("guest", F.lit(True))).join(sizes, "key")
    cells = _cells(both, F.col("guest"), F.col("n_probes"), ~F.col("guest"))
    return _compare(cells, nodes, least, cells.count() // ROWS_PER_CALL + 1, "links", threshold)


def group_near_duplicates(docs: DataFrame, keep: list[str], threshold: int = 75, doc_id: str = "doc_id") -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Texts link when their sets of five-word shingles have 100 * intersection >= ``threshold``
    * union. A text without words links with nothing. Null ids never name a group that has
    others. ``first`` marks one row of each group, also where ids repeat. The ``keep``
    columns come back inside ``row``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = WorkFolder(spark, "near-duplicates")
    extra = [] if "text" in keep else [F.col("text").alias("own_text")]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(doc_id).alias("id"), *extra, F.monotonically_increasing_id().alias("number"))
    # Each text is written once, inside the row if that keeps it.
    rows = stored(rows, "rows")
    text = F.col("row.text" if "text" in keep else "own_text").alias("text")
    found = sketch(rows.select("id", "number", text), ["id", "number"])
    found = stored(found.select("row.*", *[c for c in found.columns if c != "row"]), "sketches", work)
    least = fewest_matches(threshold / 100)

    best = F.struct(F.col("id").isNull().alias("no_id"), "id", "number")
    sets = found.where("n_shingles > 0").groupBy("set_key").agg(F.min(best).alias("best"), F.min("number").alias("number"))
    sets = stored(sets, "sets", work)
    nodes = found.select("number", "bands", "digest").join(sets.select("number"), "number", "left_semi")
    buckets = nodes.select("number", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("number").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(buckets.join(shared, "key"), "members", work)
    involved = members.select("number").distinct()
    texts = rows.select("number", text).join(found.select("number", "digest").join(involved, "number", "left_semi"), "number")
    texts = stored(texts, "texts", work)

    led = members.where("number != leader").groupBy("number", "leader").agg(F.count("*").alias("n"))
    led = led.groupBy("number").agg(F.max(F.struct("n", (-F.col("leader")).alias("leader"))).alias("x"))
    led = led.select(F.col("number").alias("a"), (-F.col("x.leader")).alias("b"))
    digest = lambda side: texts.select(F.col("number").alias(side), F.col("digest").alias(f"digest_{side}"))

    def prune(batches):
        for batch in batches:
            if len(batch):
                alive, _ = survivors(_bytes(batch["digest_a"]), _bytes(batch["digest_b"]), least)
                yield batch.iloc[alive][["a", "b"]]

    likely = led.join(digest("a"), "a").join(digest("b"), "b").mapInPandas(prune, "a long, b long")
    links = stored(confirm(likely, texts, threshold), "confirmed", work)
    roots = stored(components(links, work), "roots", work)
    calls = -(-members.count() // ROWS_PER_CALL) + 1
    grouped = lambda: members.join(roots, "number", "left").select("key", "number", F.coalesce("root", "number").alias("root"))
    stray = F.col("root") != F.col("main")
    strays = _mixed(grouped()).where(F.col("n") > BLOCK).where(stray).groupBy("key").agg(F.count("*").alias("n"))
    crowded = stored(strays.where(F.col("n") > BLOCK).select("key"), "crowded", work)
    if not crowded.isEmpty():
        crowd = stored(grouped().join(crowded, "key", "left_semi").select("number", "root").distinct(), "crowd", work)
        links = links.unionByName(stored(_crowd_links(crowd, texts, least, threshold, work), "confirmed", work))
        roots = stored(components(links, work), "roots", work)
        members = members.join(crowded, "key", "left_anti")
    for give in ("likely", "links"):
        # The crowded buckets are done, so the strays of each bucket fit one block.
        more = _compare(_cells(_mixed(grouped()), stray, F.lit(1)), texts, least, calls, give, threshold)
        more = stored(more if give == "links" else confirm(more, texts, threshold), "confirmed", work)
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = stored(components(links, work), "roots", work)

    placed = sets.join(roots, "number", "left").select("set_key", "best", F.coalesce("root", "number").alias("root"))
    first = placed.groupBy("root").agg(F.min("best").alias("first"))
    placed = placed.join(first, "root").select("set_key", "first")
    result = found.select("id", "number", "n_shingles", "set_key").join(placed, "set_key", "left")
    alone = F.col("first").isNull()
    result = result.select(
        "number",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("first.number") == F.col("number"))).alias("first"),
    )
    result = stored(result, "near-duplicate-groups")
    work.remove()
    return rows.select("row", "number").join(result, "number").drop("number")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates; the one with the smallest id is kept."""
    found = group_near_duplicates(table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_shingles", "component_id", F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
