"""The products table kept current from the change log read as a stream.

Lines arrive in ``arrived`` order, and some arrive late, after lines with a larger seq. The
published products are those after all lines up to a mark, in seq order. The mark follows the
stream at a distance of ``lateness``, so most late lines still arrive above it and simply wait.

A line that arrives below the mark takes its place all the same. Every version keeps the
products at its mark and the lines that came with it. The products that late lines name go
back to the newest version whose mark lies below these lines, and their later lines are
replayed from there. All other products go on from where they are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordmill.operators.replay import replay
from recordmill.schemas import PRODUCT_COLUMNS
from recordmill.sinks.store import TableSetStore
from recordmill.sources.changelog import parse_change_log

CHANGE_LINE_SCHEMA = "seq bigint, file string, line_no bigint, line string, arrived timestamp"
#: Versions that late lines may go back to, besides the first one.
SAVED_VERSIONS = 30


def _advance(store: TableSetStore, lines: DataFrame, newest: datetime.datetime | None, whole: bool, meta_extra: dict) -> None:
    """Publish the products after ``lines``, the next arrivals; ``whole`` applies every line there is."""
    meta, version = store.meta(), store.latest_version()
    mark, saved = meta["mark"], meta["saved"]
    every = store.read_parts("lines").unionByName(lines)
    # The mark never goes back. Below it nothing waits, so only lines above it can move it.
    waiting = every if mark is None else every.where(F.col("seq") > mark)
    if not whole:
        waiting = waiting.where(F.col("arrived") <= F.lit(newest - datetime.timedelta(seconds=meta["lateness_s"]))) if newest else waiting.limit(0)
    ahead = waiting.agg(F.max("seq")).first()[0]
    new_mark = mark if ahead is None else ahead

    products = store.read_table("products")
    changes = parse_change_log(every if new_mark is None else every.where(F.col("seq") <= new_mark))
    late = None if mark is None else lines.where(F.col("seq") <= mark)
    first_late = None if late is None else late.agg(F.min("seq")).first()[0]
    if new_mark is None:
        changes = changes.limit(0)
    elif first_late is not None:
        # Versions with a mark at or above a late line lack it. None of them serves as a start again.
        saved = [x for x in saved if x[1] is None or x[1] < first_late]
        start, start_mark = saved[-1]
        names = parse_change_log(late).select("name").distinct()
        own = changes if start_mark is None else changes.where(F.col("seq") > start_mark)
        changes = changes.where(F.col("seq") > mark).join(names, "name", "left_anti").unionByName(own.join(names, "name", "left_semi"))
        products = products.join(names, "name", "left_anti").unionByName(store.read_table("products", start).join(names, "name", "left_semi"), allowMissingColumns=True)
    elif mark is not None:
        changes = changes.where(F.col("seq") > mark)
    saved = [saved[0], *[*saved[1:], [version + 1, new_mark]][-SAVED_VERSIONS:]]
    # Products without a change stay as they are and need no replay.
    named = changes.select("name").distinct()
    replayed = replay(products.join(named, "name", "left_semi"), changes).select(*PRODUCT_COLUMNS)
    store.commit_tables(
        {"products": replayed.unionByName(products.join(named, "name", "left_anti").select(*PRODUCT_COLUMNS)), "lines": lines},
        {**meta, **meta_extra, "mark": new_mark, "saved": saved, "newest": newest.isoformat() if newest else None},
    )


def start_change_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    products: DataFrame,
    lateness: datetime.timedelta = datetime.timedelta(days=7),
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream change lines from ``landing_dir`` and keep the products under ``root``.

    ``lateness`` only sets how long lines wait for earlier ones. Whatever it is, the
    products come out as if all lines had arrived in order.
    """
    store = TableSetStore(spark, f"{root}/state")
    if store.latest_version() is None:
        empty = spark.createDataFrame([], CHANGE_LINE_SCHEMA)
        store.commit_tables(
            {"products": replay(products, parse_change_log(empty)).select(*PRODUCT_COLUMNS), "lines": empty},
            {"batch_id": -1, "mark": None, "saved": [[0, None]], "lateness_s": lateness.total_seconds(), "newest": None},
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        meta = store.meta()
        if meta["batch_id"] >= batch_id:
            return
        lines = batch.select("seq", "file", "line_no", "line", "arrived")
        arrived = lines.agg(F.max("arrived")).first()[0]
        seen = datetime.datetime.fromisoformat(meta["newest"]) if meta["newest"] else None
        _advance(store, lines, max((x for x in (arrived, seen) if x), default=None), False, {"batch_id": batch_id})

    stream = spark.readStream.schema(CHANGE_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def release_held_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply every line that still waits, as when the log is complete; returns the products."""
    store = TableSetStore(spark, f"{root}/state")
    newest = store.meta()["newest"]
    empty = spark.createDataFrame([], CHANGE_LINE_SCHEMA)
    _advance(store, empty, datetime.datetime.fromisoformat(newest) if newest else None, True, {})
    return store.read_table("products")


def current_products(spark: SparkSession, root: str) -> DataFrame:
    return TableSetStore(spark, f"{root}/state").read_table("products")
