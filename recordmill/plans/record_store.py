"""The record store: the seven loaded tables under lasting names, for later jobs to read.

Each table is declared before it is loaded, and every write is checked against that. A
table is replaced as a whole, so readers see either the earlier rows or the new ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from recordmill import schemas as S
from recordmill.plans import buildings, cinema, products, reviews, tracks
from recordmill.session import ensure_checkpoint_dir
from recordmill.sinks.declared import Declaration, RecordStore

DECLARATIONS = {
    "items": Declaration(S.BUILDINGS, ("id",), (("id",),)),
    "subitems": Declaration(S.REVIEWS, ("id", "name"), (("id",),)),
    "tracks": Declaration(S.TRACKS, ("id", "artist", "song"), (("id",),)),
    "products": Declaration(S.PRODUCTS, ("id",), (("id",), ("name",))),
    "films": Declaration(S.FILMS, ("film_id", "title"), (("film_id",),)),
    "sessions": Declaration(S.SESSIONS, tuple(S.SESSIONS.names), (("session_id",),)),
    "tickets": Declaration(S.TICKETS, tuple(S.TICKETS.names), (("ticket_id",),)),
}
#: Tables whose ids are numbers given while loading.
NUMBERED = {"subitems", "tracks", "products"}


def load_all(spark: SparkSession, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables from the nine raw inputs, the change log applied and film 1 rated anew."""
    ensure_checkpoint_dir(spark)
    # Numbering and removing repeats read these records more than once.
    typed = tracks.typed_tracks(raw["track_lines"], raw["track_docs"]).checkpoint()
    catalogue = products.split_catalogue(products.catalogue_records(raw["product_docs"]).checkpoint())[0]
    films, screenings, tickets = (
        raw[name].select(*columns)
        for name, columns in (("films", S.FILMS.names), ("screenings", S.SESSIONS.names), ("tickets", S.TICKETS.names))
    )
    shown = cinema.load_cinema_tables(films, screenings, tickets)
    return {
        "items": buildings.load_buildings(raw["building_lines"]),
        "subitems": reviews.load_reviews(raw["reviews"]),
        "tracks": tracks.split_tracks(typed)[0],
        "products": products.replay_product_changes(catalogue, raw["product_changes"]),
        "films": cinema.rerate_film_one(shown["films"][0]),
        "sessions": shown["sessions"][0],
        "tickets": shown["tickets"][0],
    }


def publish_record_store(spark: SparkSession, raw: Mapping[str, DataFrame], location: str) -> RecordStore:
    """Load all tables and publish them at ``location``; earlier ones are replaced."""
    store = RecordStore(spark, location)
    for name, declaration in DECLARATIONS.items():
        store.declare(name, declaration)
    for name, rows in load_all(spark, raw).items():
        store.write(name, rows)
    return store


def describe_record_store(store: RecordStore) -> DataFrame:
    """One row for each table and column: its type, and how many rows, nulls and distinct values it has."""
    found = None
    for name in DECLARATIONS:
        rows = store.read(name)
        counts = [F.count("*").alias("rows")]
        for field in rows.schema:
            counted = F.lit(None) if isinstance(field.dataType, DoubleType) else F.count_distinct(field.name)
            counts.append(F.struct(F.count_if(F.col(field.name).isNull()).alias("nulls"), counted.cast("bigint").alias("values")).alias(field.name))
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(field.dataType.simpleString().upper()).alias("column_type"),
                F.col("rows").alias("row_count"),
                F.col(field.name)["nulls"].alias("null_count"),
                F.col(field.name)["values"].alias("distinct_count"),
            )
            for i, field in enumerate(rows.schema)
        ]
        one = rows.agg(*counts).select(F.inline(F.array(*columns)))
        found = one if found is None else found.unionByName(one)
    return found


def refresh_record_store(spark: SparkSession, raw: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Bring the store at ``location`` up to date with all of ``raw``, and count what changed.

    One row for each table: ``rows_before``, ``rows_after``, ``added_rows`` and
    ``removed_rows``. A changed row counts as one removed and one added. Ids that were
    numbered while loading are not compared, as an earlier row may move them.
    """
    store, found = RecordStore(spark, location), None
    for name, rows in load_all(spark, raw).items():
        before = store.read(name)
        after = store.write(name, rows)
        compared = [c for c in after.columns if not (name in NUMBERED and c == "id")]
        side = lambda table, new: table.select(*compared, F.lit(new).alias("_new"))
        counts = side(after, 1).unionByName(side(before, 0)).groupBy(*compared)
        counts = counts.agg(F.sum("_new").alias("after"), F.sum(1 - F.col("_new")).alias("before"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        one = counts.agg(
            total(F.col("before")).alias("rows_before"),
            total(F.col("after")).alias("rows_after"),
            total(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added_rows"),
            total(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        found = one if found is None else found.unionByName(one)
    return found
