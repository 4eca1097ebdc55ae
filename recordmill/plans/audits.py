"""Cross-source audits: schema drift in raw records and per-source load health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmill.plans import buildings as B
from recordmill.plans import cinema as C
from recordmill.plans import products as P
from recordmill.plans import reviews as R
from recordmill.plans import tracks as T
from recordmill.schemas import BUILDING_COLUMNS
from recordmill.sources import jsondocs as J
from recordmill.sources.keyvalue import kv_records

PRODUCT_KEYS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]


def _untaken(keys_per_record: DataFrame, feed: str, taken: list[str]) -> DataFrame:
    """``keys_per_record`` has one array column ``keys`` (distinct keys of a record)."""
    return (
        keys_per_record.select(F.explode("keys").alias("key"))
        .filter(~F.col("key").isin(*taken))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(F.lit(feed).alias("feed"), "key", "record_count")
    )


def unknown_record_keys(building_lines: DataFrame, track_lines: DataFrame, track_docs: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Per feed, keys that arrive in raw records but that the target table does not take."""

    def kv_keys(lines):
        return kv_records(lines).select(F.map_keys("fields").alias("keys"))

    def doc_keys(docs):
        v = J.parse_doc(F.col("doc"))
        return docs.select(v.alias("_v"), "doc").filter(J.is_object(F.col("_v"))).select(
            J.object_keys(F.col("doc")).alias("keys")
        )

    parts = [
        _untaken(kv_keys(building_lines), "buildings", BUILDING_COLUMNS),
        _untaken(kv_keys(track_lines), "tracks_text", T.TEXT_KEYS),
        _untaken(doc_keys(track_docs), "tracks_json", T.JSON_KEYS),
        _untaken(doc_keys(product_docs), "products", PRODUCT_KEYS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _health(source: str, read: DataFrame, loaded: DataFrame) -> DataFrame:
    tagged = read.select(F.lit(1).alias("_r"), F.lit(0).alias("_l")).unionByName(
        loaded.select(F.lit(0).alias("_r"), F.lit(1).alias("_l"))
    )
    counts = tagged.agg(
        F.sum("_r").cast("bigint").alias("records_read"), F.sum("_l").cast("bigint").alias("loaded_rows")
    )
    return counts.select(
        F.lit(source).alias("source"),
        F.coalesce("records_read", F.lit(0).cast("bigint")).alias("records_read"),
        F.coalesce("loaded_rows", F.lit(0).cast("bigint")).alias("loaded_rows"),
        (F.coalesce("records_read", F.lit(0)) - F.coalesce("loaded_rows", F.lit(0))).cast("bigint").alias("turned_away"),
    )


def ingest_load_summary(
    building_lines: DataFrame,
    reviews: DataFrame,
    track_lines: DataFrame,
    track_docs: DataFrame,
    product_docs: DataFrame,
    cinema_raw: tuple[DataFrame, DataFrame, DataFrame],
) -> DataFrame:
    """One health line per source: records read, rows loaded and records turned away."""
    tracks = T.load_tracks_with_feed(track_lines, track_docs)[0]
    tables = C.load_cinema_tables(*cinema_raw)
    parts = [
        _health("buildings", kv_records(building_lines), B.load_buildings(building_lines)),
        _health("reviews", reviews, R.load_reviews(reviews)),
        _health("tracks_text", kv_records(track_lines), tracks.filter(F.col("feed") == "text")),
        _health("tracks_json", track_docs, tracks.filter(F.col("feed") == "json")),
        _health("products", product_docs, P.load_products(product_docs)),
        _health("films", cinema_raw[0], tables["films"][0]),
        _health("sessions", cinema_raw[1], tables["sessions"][0]),
        _health("tickets", cinema_raw[2], tables["tickets"][0]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
