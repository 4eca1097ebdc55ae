"""Every job with DuckDB SQL returns exactly the rows DuckDB computes from the
same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from recordmill import jobs
from recordmill.plans import buildings, cinema, product_analyses, products, reviews, track_analyses, tracks

from helpers import assert_same_rows

TABLES = ["building_lines", "track_lines", "track_docs", "product_docs", "reviews", "product_changes",
          "films", "screenings", "tickets"]

CASES = [
    (jobs.load_buildings, buildings.LOADED_BUILDINGS_SQL),
    (jobs.building_quarantine, buildings.BUILDING_QUARANTINE_SQL),
    (jobs.infer_building_values, buildings.BUILDING_VALUE_TYPES_SQL),
    (jobs.cheapest_buildings, buildings.CHEAPEST_BUILDINGS_SQL),
    (jobs.building_price_stats, buildings.BUILDING_PRICE_STATS_SQL),
    (jobs.buildings_per_city, buildings.BUILDINGS_PER_CITY_SQL),
    (jobs.least_viewed_buildings_after_1800, buildings.LEAST_VIEWED_AFTER_1800_SQL),
    (jobs.building_price_stats_by_city, buildings.BUILDING_PRICE_STATS_BY_CITY_SQL),
    (jobs.load_cinema, cinema.CINEMA_LOAD_COUNTS_SQL),
    (jobs.cinema_constraint_violations, cinema.CINEMA_CONSTRAINT_VIOLATIONS_SQL),
    (jobs.top_rated_films, cinema.TOP_RATED_FILMS_SQL),
    (jobs.tickets_over_10, cinema.TICKETS_OVER_10_SQL),
    (jobs.sessions_per_film, cinema.SESSIONS_PER_FILM_SQL),
    (jobs.avg_ticket_price, cinema.AVG_TICKET_PRICE_SQL),
    (jobs.rerate_film_one, cinema.RERATED_FILMS_SQL),
    (jobs.action_showtimes, cinema.ACTION_SHOWTIMES_SQL),
    (jobs.films_on_date, cinema.FILMS_ON_DATE_SQL),
    (jobs.session_orphans, cinema.SESSION_ORPHANS_SQL),
    (jobs.ticket_orphans, cinema.TICKET_ORPHANS_SQL),
    (jobs.films_without_sessions, cinema.FILMS_WITHOUT_SESSIONS_SQL),
    (jobs.tickets_per_session, cinema.TICKETS_PER_SESSION_SQL),
    (jobs.double_booked_seats, cinema.DOUBLE_BOOKED_SEATS_SQL),
    (jobs.ticket_revenue_per_film, cinema.TICKET_REVENUE_PER_FILM_SQL),
    (jobs.ticket_sales_by_hall_and_date, cinema.TICKET_SALES_BY_HALL_AND_DATE_SQL),
    (jobs.load_reviews, reviews.LOADED_REVIEWS_SQL),
    (jobs.review_scores_by_building, reviews.REVIEW_SCORES_BY_BUILDING_SQL),
    (jobs.review_orphans, reviews.REVIEW_ORPHANS_SQL),
    (jobs.high_rated_reviews_with_address, reviews.HIGH_RATED_REVIEWS_SQL),
    (jobs.avg_convenience_by_city, reviews.AVG_CONVENIENCE_FIRST_CITIES_SQL),
    (jobs.high_security_reviews_by_city, reviews.HIGH_SECURITY_FIRST_CITIES_SQL),
    (jobs.avg_convenience_all_cities, reviews.AVG_CONVENIENCE_ALL_CITIES_SQL),
    (jobs.high_security_counts_all_cities, reviews.HIGH_SECURITY_ALL_CITIES_SQL),
    (jobs.reviews_per_building_name, reviews.REVIEWS_PER_BUILDING_NAME_SQL),
    (jobs.review_scores_by_city, reviews.REVIEW_SCORES_BY_CITY_SQL),
    (jobs.load_tracks, tracks.LOADED_TRACKS_SQL),
    (jobs.track_quarantine, tracks.TRACK_QUARANTINE_SQL),
    (jobs.shortest_tracks, tracks.SHORTEST_TRACKS_SQL),
    (jobs.track_duration_stats, tracks.TRACK_DURATION_STATS_SQL),
    (jobs.tracks_per_genre, tracks.TRACKS_PER_GENRE_SQL),
    (jobs.slowest_recent_tracks, tracks.SLOWEST_RECENT_TRACKS_SQL),
    (jobs.track_stats_by_genre, tracks.TRACK_STATS_BY_GENRE_SQL),
    (jobs.tracks_in_both_feeds, tracks.TRACKS_IN_BOTH_FEEDS_SQL),
    (jobs.infer_track_values_lossy, tracks.LOSSY_TRACK_VALUE_TYPES_SQL),
    (jobs.load_products, products.LOADED_PRODUCTS_SQL),
    (jobs.product_name_conflicts, products.PRODUCT_NAME_CONFLICTS_SQL),
    (jobs.parse_change_log, products.CHANGE_LOG_SQL),
    (jobs.replay_product_changes, products.REPLAYED_PRODUCTS_SQL),
    (jobs.change_outcomes, products.CHANGE_OUTCOMES_SQL),
    (jobs.product_state_history, products.PRODUCT_STATE_HISTORY_SQL),
    (jobs.unknown_change_targets, products.UNKNOWN_CHANGE_TARGETS_SQL),
    (jobs.busiest_change_targets, products.BUSIEST_CHANGE_TARGETS_SQL),
    (jobs.most_updated_products, products.MOST_UPDATED_PRODUCTS_SQL),
    (jobs.price_by_category, products.PRICE_BY_CATEGORY_SQL),
    (jobs.stock_by_category, products.STOCK_BY_CATEGORY_SQL),
    (jobs.top_cheap_cosmetics, products.TOP_CHEAP_COSMETICS_SQL),
    (jobs.late_change_lines, products.LATE_CHANGE_LINES_SQL),
    (jobs.change_outcome_summary, products.CHANGE_OUTCOME_SUMMARY_SQL),
    (jobs.consolidate_tracks, track_analyses.CONSOLIDATED_TRACKS_SQL),
    (jobs.genre_trends_by_year, track_analyses.GENRE_TRENDS_BY_YEAR_SQL),
    (jobs.artist_collaborations, track_analyses.ARTIST_COLLABORATIONS_SQL),
    (jobs.overlapping_sessions, cinema.OVERLAPPING_SESSIONS_SQL),
    (jobs.catalogue_before_after, product_analyses.CATALOGUE_BEFORE_AFTER_SQL),
    (jobs.product_stock_ledger, product_analyses.PRODUCT_STOCK_LEDGER_SQL),
    (jobs.change_outcomes_hot_product, product_analyses.CHANGE_OUTCOMES_HOT_PRODUCT_SQL),
    (jobs.product_price_history_by_day, product_analyses.PRODUCT_PRICE_HISTORY_BY_DAY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, tables, job, sql):
    path, con = tables
    expected = con.sql(sql).fetchall()
    got = [tuple(r) for r in job(spark, path).collect()]
    assert_same_rows(got, expected)
