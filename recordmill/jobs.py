"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
(``<name>.parquet``), reads what it needs and returns the result DataFrame.

Jobs that publish tables, quarantines or exports write them below a fresh folder
under the cluster's shared ``spark.checkpoint.dir`` and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.plans import buildings as B
from recordmill.plans import cinema as C
from recordmill.plans import product_analyses as PA
from recordmill.plans import products as P
from recordmill.plans import reviews as R
from recordmill.plans import track_analyses as TA
from recordmill.plans import tracks as T
from recordmill.plans import audits as A
from recordmill.session import ensure_checkpoint_dir, job_dir
from recordmill.sinks.export import export_json
from recordmill.sinks.store import publish


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _out(spark: SparkSession, name: str) -> str:
    ensure_checkpoint_dir(spark)
    return job_dir(spark, name)


def _export(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Publish a top-k result, export it as JSON in result order and return it; the
    rows are computed once."""
    out = _out(spark, name)
    # A top-k result comes out of one task in order, so the row ids keep that order.
    published = publish(spark, rows.withColumn("_row", F.monotonically_increasing_id()), f"{out}/rows")
    ordered = published.orderBy("_row").drop("_row")
    export_json(ordered, f"{out}/export")
    return ordered


# Buildings


def _buildings(spark, d) -> DataFrame:
    return B.load_buildings(read_table(spark, d, "building_lines"))


def load_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, type and check the building records; publish the table and quarantine."""
    out = _out(spark, "buildings")
    typed = publish(spark, B.typed_buildings(read_table(spark, tables_dir, "building_lines")), f"{out}/records")
    table, quarantine = B.split_typed_buildings(typed)
    publish(spark, quarantine, f"{out}/building_quarantine")
    return publish(spark, table, f"{out}/buildings")


def building_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.building_quarantine(read_table(spark, tables_dir, "building_lines"))


def parse_building_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.parse_building_records(read_table(spark, tables_dir, "building_lines"))


def infer_building_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.infer_building_values(read_table(spark, tables_dir, "building_lines"))


def cheapest_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, B.cheapest_buildings(_buildings(spark, tables_dir)), "cheapest_buildings")


def building_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.building_price_stats(_buildings(spark, tables_dir))


def buildings_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.buildings_per_city(_buildings(spark, tables_dir))


def least_viewed_buildings_after_1800(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, B.least_viewed_buildings_after_1800(_buildings(spark, tables_dir)), "least_viewed_buildings")


def building_price_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.building_price_stats_by_city(_buildings(spark, tables_dir))


def buildings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.buildings_report_job(spark, read_table(spark, tables_dir, "building_lines"), _out(spark, "buildings_job"))


# Cinema


def _cinema_raw(spark, d):
    return (
        read_table(spark, d, "films").select(*C.FILM_COLUMNS),
        read_table(spark, d, "screenings").select(*C.SESSION_COLUMNS),
        read_table(spark, d, "tickets").select(*C.TICKET_COLUMNS),
    )


def _cinema(spark, d) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = C.load_cinema_tables(*_cinema_raw(spark, d))
    return tables["films"][0], tables["sessions"][0], tables["tickets"][0]


def load_cinema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the three cinema tables, publish them with their quarantines and orphan
    audits, and return one count row per table."""
    out = _out(spark, "cinema")
    raw = _cinema_raw(spark, tables_dir)
    tables = C.load_cinema_tables(*raw)
    counts, published = [], {}
    for name, (table, quarantine) in tables.items():
        loaded = published[name] = publish(spark, table, f"{out}/{name}")
        held = publish(spark, quarantine.withColumn("table_name", F.lit(name)), f"{out}/quarantine/{name}")
        counts.append(
            loaded.select(F.lit(1).alias("_l"), F.lit(0).alias("_q"))
            .unionByName(held.select(F.lit(0).alias("_l"), F.lit(1).alias("_q")))
            .agg(F.sum("_l").alias("loaded_rows"), F.sum("_q").alias("quarantined_rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
                F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
            )
        )
    publish(spark, C.session_orphans(published["films"], published["sessions"]), f"{out}/audit/session_orphans")
    publish(spark, C.ticket_orphans(published["sessions"], published["tickets"]), f"{out}/audit/ticket_orphans")
    out_counts = counts[0]
    for c in counts[1:]:
        out_counts = out_counts.unionByName(c)
    return out_counts


def cinema_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cinema_constraint_violations(*_cinema_raw(spark, tables_dir))


def top_rated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_rated_films(_cinema(spark, tables_dir)[0])


def tickets_over_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tickets_over_10(_cinema(spark, tables_dir)[2])


def sessions_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sessions_per_film(_cinema(spark, tables_dir)[1])


def avg_ticket_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.avg_ticket_price(_cinema(spark, tables_dir)[2])


def rerate_film_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = _cinema(spark, tables_dir)[0]
    return publish(spark, C.rerate_film_one(films), f"{_out(spark, 'films_rerated')}/films")


def action_showtimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, sessions, _ = _cinema(spark, tables_dir)
    return C.action_showtimes(C.rerate_film_one(films), sessions)


def films_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, sessions, _ = _cinema(spark, tables_dir)
    return C.films_on_date(C.rerate_film_one(films), sessions)


def cinema_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cinema_report_job(spark, *_cinema_raw(spark, tables_dir), _out(spark, "cinema_job"))


def session_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, sessions, _ = _cinema(spark, tables_dir)
    return C.session_orphans(films, sessions)


def ticket_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sessions, tickets = _cinema(spark, tables_dir)
    return C.ticket_orphans(sessions, tickets)


def films_without_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, sessions, _ = _cinema(spark, tables_dir)
    return C.films_without_sessions(films, sessions)


def tickets_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sessions, tickets = _cinema(spark, tables_dir)
    return C.tickets_per_session(sessions, tickets)


def double_booked_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.double_booked_seats(_cinema(spark, tables_dir)[2])


def ticket_revenue_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sessions, tickets = _cinema(spark, tables_dir)
    return C.ticket_revenue_per_film(sessions, tickets)


def ticket_sales_by_hall_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sessions, tickets = _cinema(spark, tables_dir)
    return C.ticket_sales_by_hall_and_date(sessions, tickets)


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    films, sessions, _ = _cinema(spark, tables_dir)
    return C.overlapping_sessions(films, sessions)


# Reviews


def _reviews(spark, d) -> DataFrame:
    return R.load_reviews(read_table(spark, d, "reviews"))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the review rows; publish the table, the quarantine and the orphan audit."""
    out = _out(spark, "reviews")
    table, quarantine = R.load_reviews_with_quarantine(read_table(spark, tables_dir, "reviews"))
    publish(spark, quarantine, f"{out}/review_quarantine")
    published = publish(spark, table, f"{out}/reviews")
    publish(spark, R.review_orphans(published, _buildings(spark, tables_dir)), f"{out}/audit/review_orphans")
    return published


def review_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_orphans(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def high_rated_reviews_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_rated_reviews_with_address(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def avg_convenience_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_convenience_by_city(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def high_security_reviews_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_security_reviews_by_city(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def avg_convenience_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_convenience_all_cities(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def high_security_counts_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_security_counts_all_cities(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def reviews_per_building_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reviews_per_building_name(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def review_scores_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_scores_by_city(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def review_scores_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_scores_by_building(_reviews(spark, tables_dir), _buildings(spark, tables_dir))


def reviews_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reviews_report_job(
        spark, read_table(spark, tables_dir, "reviews"), _buildings(spark, tables_dir), _out(spark, "reviews_job")
    )


# Tracks


def _track_inputs(spark, d):
    return read_table(spark, d, "track_lines"), read_table(spark, d, "track_docs")


def _tracks(spark, d) -> DataFrame:
    # Typed once and checkpointed: numbering reads the records twice.
    ensure_checkpoint_dir(spark)
    typed = T.typed_tracks(*_track_inputs(spark, d)).checkpoint()
    return T.split_tracks(typed)[0].drop("feed")


def load_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both track feeds; publish the table and the quarantine."""
    out = _out(spark, "tracks")
    typed = publish(spark, T.typed_tracks(*_track_inputs(spark, tables_dir)), f"{out}/records")
    table, quarantine = T.split_tracks(typed)
    publish(spark, quarantine, f"{out}/track_quarantine")
    return publish(spark, table.drop("feed"), f"{out}/tracks")


def track_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.track_quarantine(*_track_inputs(spark, tables_dir))


def shortest_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, T.shortest_tracks(_tracks(spark, tables_dir)), "shortest_tracks")


def track_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.track_duration_stats(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def tracks_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tracks_per_genre(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def slowest_recent_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, T.slowest_recent_tracks(_tracks(spark, tables_dir)), "slowest_recent_tracks")


def infer_track_values_lossy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.infer_track_values_lossy(read_table(spark, tables_dir, "track_lines"))


def track_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.track_stats_by_genre(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def tracks_in_both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tracks_in_both_feeds(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def approx_distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_distinct_artists(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def approx_track_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_track_duration_quantiles(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def consolidate_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one row per artist and song; the merged tracks stay as they are."""
    return publish(spark, TA.consolidate_tracks(_tracks(spark, tables_dir)), f"{_out(spark, 'tracks_consolidated')}/tracks")


def genre_trends_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TA.genre_trends_by_year(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TA.artist_collaborations(T.unnumbered_tracks(*_track_inputs(spark, tables_dir)))


def tracks_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tracks_report_job(spark, *_track_inputs(spark, tables_dir), _out(spark, "tracks_job"))


# Products


def _products(spark, d) -> DataFrame:
    # Parsed once and checkpointed: deduplication and numbering read the records
    # more than once.
    ensure_checkpoint_dir(spark)
    records = P.catalogue_records(read_table(spark, d, "product_docs")).checkpoint()
    return P.split_catalogue(records)[0]


def _log(spark, d) -> DataFrame:
    return read_table(spark, d, "product_changes")


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalogue; publish the table, the quarantine and the name conflicts."""
    out = _out(spark, "products")
    records = publish(spark, P.catalogue_records(read_table(spark, tables_dir, "product_docs")), f"{out}/records")
    table, quarantine, conflicts = P.split_catalogue(records)
    publish(spark, quarantine, f"{out}/product_quarantine")
    publish(spark, conflicts, f"{out}/product_name_conflicts")
    return publish(spark, table, f"{out}/products")


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_name_conflicts(read_table(spark, tables_dir, "product_docs"))


def parse_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from recordmill.sources.changelog import parse_change_log as parse

    return parse(_log(spark, tables_dir))


def _replayed(spark, d) -> DataFrame:
    return P.replay_product_changes(_products(spark, d), _log(spark, d))


def replay_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the change log onto the loaded catalogue and publish the new snapshot."""
    return publish(spark, _replayed(spark, tables_dir), f"{_out(spark, 'products_replayed')}/products")


def change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.change_outcomes(_products(spark, tables_dir), _log(spark, tables_dir))


def unknown_change_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unknown_change_targets(_products(spark, tables_dir), _log(spark, tables_dir))


def most_updated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.most_updated_products(_replayed(spark, tables_dir))


def price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_by_category(_replayed(spark, tables_dir))


def stock_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stock_by_category(_replayed(spark, tables_dir))


def top_cheap_cosmetics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_cheap_cosmetics(_replayed(spark, tables_dir))


def products_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.products_report_job(
        spark, read_table(spark, tables_dir, "product_docs"), _log(spark, tables_dir), _out(spark, "products_job")
    )


def product_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_state_history(_products(spark, tables_dir), _log(spark, tables_dir))


def product_state_at_seq(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """Products as of a log position; by default the median seq of the log."""
    log = _log(spark, tables_dir)
    if as_of_seq is None:
        as_of_seq = int(log.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0])
    return P.product_state_at_seq(_products(spark, tables_dir), log, as_of_seq)


def busiest_change_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.busiest_change_targets(_log(spark, tables_dir))


def approx_heavy_change_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_heavy_change_targets(_log(spark, tables_dir))


def late_change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_change_lines(_log(spark, tables_dir))


def change_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.change_outcome_summary(_products(spark, tables_dir), _log(spark, tables_dir))


def catalogue_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = _products(spark, tables_dir)
    return PA.catalogue_before_after(products, P.replay_product_changes(products, _log(spark, tables_dir)))


def product_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.product_stock_ledger(_products(spark, tables_dir), _log(spark, tables_dir))


def change_outcomes_hot_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.change_outcomes_hot_product(_products(spark, tables_dir), _log(spark, tables_dir))


def product_price_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.product_price_history_by_day(_products(spark, tables_dir), _log(spark, tables_dir))


# Cross-source audits


def unknown_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unknown_record_keys(
        read_table(spark, tables_dir, "building_lines"),
        read_table(spark, tables_dir, "track_lines"),
        read_table(spark, tables_dir, "track_docs"),
        read_table(spark, tables_dir, "product_docs"),
    )


def ingest_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_load_summary(
        building_lines=read_table(spark, tables_dir, "building_lines"),
        reviews=read_table(spark, tables_dir, "reviews"),
        track_lines=read_table(spark, tables_dir, "track_lines"),
        track_docs=read_table(spark, tables_dir, "track_docs"),
        product_docs=read_table(spark, tables_dir, "product_docs"),
        cinema_raw=_cinema_raw(spark, tables_dir),
    )


def replay_changes_in_rounds(spark: SparkSession, tables_dir: str, round_size: int | None = None) -> DataFrame:
    """Replay the change log in rounds; by default four rounds of equal line counts."""
    from recordmill.plans.product_snapshots import replay_changes_in_rounds as rounds

    log = _log(spark, tables_dir)
    if round_size is None:
        round_size = max(1, -(-log.count() // 4))
    return rounds(spark, _products(spark, tables_dir), log, round_size, _out(spark, "products_rounds"))


RAW_TABLES = ["building_lines", "reviews", "track_lines", "track_docs", "product_docs", "product_changes",
              "films", "screenings", "tickets"]


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five report jobs from the raw tables in ``tables_dir``."""
    from recordmill.plans.reports import run_all_reports as run

    inputs = {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
    return run(spark, inputs, _out(spark, "all_reports"))


def publish_record_store(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Publish all loaded tables under lasting names at ``location`` and describe them as read back."""
    from recordmill.plans import record_store

    inputs = {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
    return record_store.describe_record_store(
        record_store.publish_record_store(spark, inputs, location or _out(spark, "record_store"))
    )
