"""Stored product snapshots that advance in steps: the change log replayed in
rounds of consecutive seq ranges, newly landed change batches applied on top of the
stored table, and new catalogue batches merged into it.

Every step commits a new snapshot version together with its progress (the last
completed round, the applied seq mark, the merged catalogue mark), so a job stopped
at any point restarts from the last committed version and never applies a change or
a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.operators.numbering import dense_number
from recordmill.operators.replay import replay
from recordmill.plans.products import catalogue_records, load_products
from recordmill.schemas import PRODUCT_COLUMNS
from recordmill.sinks.store import SnapshotStore
from recordmill.sources.changelog import parse_change_log


def replay_changes_in_rounds(
    spark: SparkSession, products: DataFrame, log: DataFrame, round_size: int, root: str
) -> DataFrame:
    """Replay ``log`` onto ``products`` in rounds of ``round_size`` consecutive lines.

    The log's lines are ranked by seq once (a bucketed numbering, never a single
    task) and the parsed changes are staged under ``root`` partitioned by round, so
    each round reads only its own range. Round r replays its range onto the
    products of round r - 1 and commits them with ``{"round": r}``. A restart
    continues after the last committed round. One product's history is thus split
    into bounded pieces, whatever share of the log it receives.
    """
    if round_size < 1:
        raise ValueError("round_size must be positive")
    store = SnapshotStore(spark, f"{root}/products")
    staged_path = f"{root}/staged_changes"
    staging = SnapshotStore(spark, staged_path)
    meta = staging.meta()
    if meta is None:
        ranked = dense_number(log.select("seq", "line"), ["seq"], name="_rank", start=0)
        rounds = ranked.withColumn("round", F.floor(F.col("_rank") / F.lit(round_size)).cast("bigint"))
        staged = parse_change_log(rounds.select("seq", "line")).join(rounds.select("seq", "round"), "seq")
        n_lines = log.count()
        staging.commit(staged.repartition("round"), {"rounds": -(-n_lines // round_size)}, partition_by=["round"])
        meta = staging.meta()
    n_rounds = meta["rounds"]
    if store.latest_version() is None:
        store.commit(products.select(*PRODUCT_COLUMNS), {"round": -1})
    done = store.meta()["round"]
    changes = staging.read()
    for r in range(done + 1, n_rounds):
        current = store.read()
        batch = changes.filter(F.col("round") == F.lit(r)).select("seq", "name", "method", "param")
        store.commit(replay(current, batch).select(*PRODUCT_COLUMNS), {"round": r})
    return store.read()


def apply_change_batch(spark: SparkSession, root: str, docs: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one landed batch of change lines to the snapshot stored under ``root``.

    The first call stores ``load_products(docs)`` with no mark. Lines with seq at or
    below the stored mark are dropped, the rest replayed, and the new snapshot is
    committed to a new version together with the largest seq applied, so a retried
    batch applies nothing twice.
    """
    store = SnapshotStore(spark, root)
    if store.latest_version() is None:
        store.commit(load_products(docs), {"mark": None})
    mark = store.meta()["mark"]
    fresh = batch if mark is None else batch.filter(F.col("seq") > F.lit(mark))
    top = fresh.agg(F.max("seq")).first()[0]
    if top is None:
        return store.read()
    current = store.read()
    store.commit(replay(current, parse_change_log(fresh)).select(*PRODUCT_COLUMNS), {"mark": int(top)})
    return store.read()


def upsert_products(spark: SparkSession, root: str, batch_docs: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge a batch of catalogue docs into the products table stored under ``root``.

    Stored rows never change. A batch doc whose non-null name is already stored, or
    appears earlier in the batch, is ignored; null-name docs are always added. Added
    rows get ids after the largest stored id, in seq order. The merged table is
    committed atomically with the batch's largest seq, so rerunning the same batch
    adds nothing. ``initial`` seeds the store when it is empty.
    """
    store = SnapshotStore(spark, root)
    if store.latest_version() is None:
        if initial is None:
            raise ValueError("the store is empty; pass the initial products table")
        store.commit(initial.select(*PRODUCT_COLUMNS), {"mark": None})
    meta = store.meta()
    mark = meta.get("mark")
    fresh = batch_docs if mark is None else batch_docs.filter(F.col("seq") > F.lit(mark))
    top = fresh.agg(F.max("seq")).first()[0]
    if top is None:
        return store.read()
    stored = store.read()
    good = catalogue_records(fresh).filter(F.col("reason").isNull())
    new_names = good.filter(F.col("name").isNotNull()).join(
        stored.filter(F.col("name").isNotNull()).select("name"), "name", "left_anti"
    )
    firsts = new_names.groupBy("name").agg(F.min("seq").alias("_first"))
    kept = new_names.join(firsts, "name").filter(F.col("seq") == F.col("_first")).drop("_first").unionByName(
        good.filter(F.col("name").isNull())
    )
    base = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = dense_number(kept, ["seq"], name="_n", start=1)
    added = numbered.select(
        (F.lit(base) + F.col("_n")).alias("id"),
        *[c for c in PRODUCT_COLUMNS if c not in ("id", "update_count")],
        F.lit(0).cast("bigint").alias("update_count"),
    )
    store.commit(stored.unionByName(added), {"mark": int(top)})
    return store.read()
