"""Buildings loaded continuously as key-value files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordmill.plans.buildings import split_typed_buildings, typed_buildings
from recordmill.sinks.store import AppendStore, TableSetStore

LINE_SCHEMA = "line_id bigint, file string, line_no bigint, line string"


def start_building_stream(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Stream whole key-value files (one Parquet file of lines per source file) from
    ``landing_dir`` into the buildings table and quarantine under ``root``.

    Each batch types its closed records and appends them to the record log; the
    buildings and the quarantine are then derived from all records, so a record
    with a smaller line_id that lands later still wins its id and the one it
    displaces moves to the quarantine.
    """
    records = AppendStore(spark, f"{root}/records")
    published = TableSetStore(spark, f"{root}/published")

    def merge(batch: DataFrame, batch_id: int) -> None:
        meta = records.meta()
        if meta is None or meta["batch_id"] < batch_id:
            records.commit(typed_buildings(batch), {"batch_id": batch_id})
        done = published.meta()
        if done is not None and done["batch_id"] >= batch_id:
            return
        buildings, quarantine = split_typed_buildings(records.read_all())
        published.commit_tables({"buildings": buildings, "quarantine": quarantine}, {"batch_id": batch_id})

    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_buildings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    store = TableSetStore(spark, f"{root}/published")
    return store.read_table("buildings"), store.read_table("quarantine")
