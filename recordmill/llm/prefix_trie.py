"""The trie of conversation prefixes, and what could be saved by storing each prefix once.

Conversations that begin with the same turns share a node for each of these turns. To sum
over whole subtrees, however deep or wide, the trie is walked around once: every node is
entered before its subtree and left after it. These arcs form one linked list. Ranking the
list gives each arc its position, and a node's subtree is what running sums gain between
its two arcs.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordmill.llm.common import stored
from recordmill.operators.numbering import number_rows
from recordmill.session import ship_package

#: Elements of a linked list that one task ranks; longer lists are shortened first.
LIST_IN_TASK = 100_000
#: Running sums restart after this many arcs, and lists of conversation ids after as many ids.
BLOCK_BITS = 16
ROOT = bytes(16)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``depth``, ``key`` of the turns so far, ``parent_key``, ``bytes``.

    Only digests of the turns travel. They are read in order, so a conversation of any
    length takes no memory.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", mark.alias("mark"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark").select("conv_id", "mark", "bytes")

    def run(batches):
        conv, depth, key = None, 0, ROOT
        for batch in batches:
            depths, keys, parents = [], [], []
            for own, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != conv:
                    conv, depth, key = own, 0, ROOT
                parents.append(key)
                key, depth = blake2b(key + mark, digest_size=16).digest(), depth + 1
                keys.append(key), depths.append(depth)
            columns = [batch.column(0), pa.array(depths, pa.int64()), pa.array(keys, pa.binary()), pa.array(parents, pa.binary()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "key", "parent_key", "bytes"])

    return rows.mapInArrow(run, "conv_id long, depth long, key binary, parent_key binary, bytes long")


def list_positions(elements: DataFrame, head: int, in_task: int = LIST_IN_TASK) -> DataFrame:
    """Positions (``id``, ``position`` from 0) of a linked list given as ``id`` and ``next``.

    While the list is long, each element tosses a coin in every round. One with heads takes
    over a successor with tails, which leaves the list. That removes about a quarter each
    time. The rest is ranked in one task, and those who left then follow whom they left to.
    """
    left, turn = [], 0
    elements = elements.select("id", "next", F.lit(1).cast("long").alias("length"))
    elements = stored(elements, "list")
    while elements.count() > in_task:
        # The head has no predecessor, so it always shows heads.
        tails = lambda c, turn=turn: (F.xxhash64(c, F.lit(turn)) % 2 == 0) & (c != head)
        after = elements.where(tails(F.col("id"))).select(
            F.col("id").alias("next"), F.col("next").alias("next_2"), F.col("length").alias("length_2")
        )
        met = F.coalesce(tails(F.col("next")), F.lit(False))
        pairs = elements.where(met).join(after, "next")
        takes = ~tails(F.col("id"))
        nobody = F.lit(None).cast("long")
        pairs = pairs.select(
            F.when(takes, F.col("id")).otherwise(F.col("next")).alias("id"),
            F.col("next_2").alias("next"),
            F.when(takes, F.col("length") + F.col("length_2")).otherwise(F.col("length_2")).alias("length"),
            F.when(takes, F.col("next")).alias("left"),
            F.when(takes, F.col("length")).alias("offset"),
        )
        others = elements.where(~met & takes).select("*", nobody.alias("left"), nobody.alias("offset"))
        step = stored(pairs.unionByName(others), "list")
        left.append(step.where(F.col("left").isNotNull()).select("id", "left", "offset"))
        elements, turn = step.select("id", "next", "length"), turn + 1

    def rank(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        ids, lengths = rows["id"].to_numpy(), rows["length"].to_numpy()
        order = np.argsort(ids)
        following = order[np.minimum(np.searchsorted(ids, rows["next"].fill_null(head).to_numpy(), sorter=order), len(ids) - 1)].tolist()
        at = start = int(order[np.searchsorted(ids, head, sorter=order)])
        places = []
        while not places or at != start:
            places.append(at)
            at = following[at]
        positions = np.cumsum(np.r_[0, lengths[places][:-1]])
        yield pa.RecordBatch.from_arrays([pa.array(ids[places]), pa.array(positions)], names=["id", "position"])

    ranked = stored(elements.coalesce(1).mapInArrow(rank, "id long, position long"), "positions")
    for step in reversed(left):
        back = step.join(ranked, "id").select(F.col("left").alias("id"), (F.col("position") + F.col("offset")).alias("position"))
        ranked = stored(ranked.unionByName(back), "positions")
    return ranked


def subtree_sums(tree: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Sums of ``values`` (none below zero) over each node's subtree, the node included.

    ``tree`` has ``number`` (the root's is 0), ``first_child``, ``last_child`` (null without
    children) and siblings numbered one after the other.
    """
    number, names = F.col("number"), list(values)
    parents = tree.where(F.col("last_child").isNotNull()).select(F.col("number").alias("parent"), F.col("last_child").alias("number"))
    # Node n is entered by arc 2n and left by arc 2n + 1.
    enter = tree.select((2 * number).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * number + 1).alias("next"))
    after = F.when(number == 0, F.lit(None)).otherwise(F.coalesce(2 * F.col("parent") + 1, 2 * (number + 1)))
    leave = tree.join(parents, "number", "left").select((2 * number + 1).alias("id"), after.alias("next"))
    arcs = list_positions(enter.unionByName(leave), 0)

    inside = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = (F.col("id") % 2 == 0).cast("long")
    walk = arcs.withColumn("number", F.shiftright("id", 1)).join(tree.select("number", *[v.cast("long").alias(n) for n, v in values.items()]), "number")
    walk = walk.select("number", "position", F.shiftright("position", BLOCK_BITS).alias("block"), *[(entered * F.col(n)).alias(n) for n in names])
    walk = stored(walk, "tour")
    # One row for each block.
    before = walk.groupBy("block").agg(*[F.sum(n).alias(n) for n in names])
    before = before.select("block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    sums = walk.select("*", *[F.sum(n).over(inside).alias(f"{n}_inside") for n in names]).join(before, "block")
    up_to = lambda n: F.col(f"{n}_before") + F.col(f"{n}_inside")
    return sums.groupBy("number").agg(*[(F.max(up_to(n)) - F.min(up_to(n) - F.col(n))).alias(n) for n in names])


def _id_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each ``key``'s ids in numeric order, joined by commas.

    Ids are written out in blocks, each by one task. A node's blocks are then read in order.
    """
    block = F.shiftright("conv_id", BLOCK_BITS)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("key", block.alias("block")).agg(joined.alias("ids"))
    blocks = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids")

    def run(batches):
        key, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == key:
                    digest.update(b",")
                else:
                    if digest:
                        keys.append(key), digests.append(digest.hexdigest())
                    key, digest = own, sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return blocks.mapInArrow(run, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, null
    first, and those with equal numbers in the order of a digest. A null role or text counts
    as empty, and turns without ``conv_id`` are left out. ``conversations`` may add ids
    (``conv_id``) of conversations without turns. Without any conversation, there is no row.

    ``conv_id`` is the smallest conversation that begins so, and ``depth`` the number of
    turns; together they name the node. ``parent_conv_id`` with ``depth - 1`` names its parent.
    ``n_convs`` counts the conversations, ``n_children`` the different next turns and
    ``n_leaves`` the childless nodes of the subtree. ``saved_bytes`` is what storing each last
    turn of the subtree once would save. ``ends_sha256`` is a digest of the ids that end here.
    """
    ship_package(turns.sparkSession)
    members = stored(prefixes(turns), "prefixes")
    ids = members.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    ids = ids.distinct()
    whole = members.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = ids.join(whole, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(ROOT)).alias("key"))

    nodes = members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(
        F.lit(ROOT).alias("key"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent_key"),
        "n_convs", F.lit(0).cast("long").alias("bytes"),
    )
    # Siblings stand together, and the root comes first.
    nodes = number_rows(nodes.unionByName(root), ["parent_key", "conv_id"], "number", 0)
    children = nodes.where("number > 0").groupBy(F.col("parent_key").alias("key")).agg(
        F.count("*").alias("n_children"), F.min("number").alias("first_child"), F.max("number").alias("last_child")
    )
    tree = stored(nodes.join(children, "key", "left"), "trie")
    sums = subtree_sums(tree, {"n_leaves": F.col("first_child").isNull(), "saved_bytes": (F.col("n_convs") - 1) * F.col("bytes")})
    parents = tree.where("n_children > 0").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    result = tree.join(sums, "number").join(_id_digests(ends), "key", "left").join(parents, "parent_key", "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
