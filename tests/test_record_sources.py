"""Key-value records, catalogue docs and cinema checks on small hand-built rows,
including odd rows: CRLF endings, padding, repeated keys, values holding ``::``,
unclosed final records, absent versus null JSON keys and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordmill.plans import buildings as B
from recordmill.plans import cinema as C
from recordmill.plans import products as P
from recordmill.plans import tracks as T
from recordmill.sources.changelog import parse_change_log
from recordmill.sources.keyvalue import kv_records

LINE_SCHEMA = "line_id bigint, file string, line_no bigint, line string"


def _lines(spark, files):
    rows, line_id = [], 0
    for name, text_lines in files:
        for no, line in enumerate(text_lines, start=1):
            rows.append((line_id, name, no, line))
            line_id += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


BUILDING = ["id::{id}", "name::House {id}", "street::Main 1", "city::Town", "zipcode::100", "floors::3",
            "year::1900", "parking::TRUE", "prob_price::500", "views::7"]


def test_records_split_on_separators_and_keep_last_key(spark):
    a = ["  key :: value with :: inside \r", "key2::x", "key2::y", "# comment", "", "=====",
         "=====", "orphan::lost"]
    lines = _lines(spark, [("a.text", a)])
    for chunk in (2, 3, 1 << 16):
        recs = {(r.end_line_no, tuple(sorted(r.fields.items()))) for r in kv_records(lines, chunk_lines=chunk).collect()}
        assert recs == {(6, (("key", "value with :: inside"), ("key2", "y"))), (7, ())}


def test_buildings_quarantine_reasons(spark):
    good = [l.format(id=1) for l in BUILDING] + ["====="]
    dup = [l.format(id=1) for l in BUILDING] + ["====="]
    bad = [l.format(id=2) for l in BUILDING if not l.startswith("floors")] + ["floors::5.5", "====="]
    missing = [l.format(id=3) for l in BUILDING if not l.startswith("views")] + ["====="]
    unclosed = [l.format(id=4) for l in BUILDING]
    lines = _lines(spark, [("f1", good + bad), ("f2", dup + missing + unclosed)])
    loaded, quarantine = B.load_buildings_with_quarantine(lines)
    assert [(r.id, r.parking, r.prob_price) for r in loaded.collect()] == [(1, True, 500)]
    reasons = sorted((r.file, r.reason) for r in quarantine.collect())
    assert reasons == [("f1", "bad_value"), ("f2", "duplicate_id"), ("f2", "missing_field")]


def test_catalogue_defaults_keep_absent_and_null_apart(spark):
    docs = spark.createDataFrame(
        [
            (0, "c", 0, '{"name": "lamp", "price": 5}'),
            (1, "c", 1, '{"name": "lamp", "price": 9.5}'),
            (2, "c", 2, '{"name": "desk", "category": null, "quantity": 2, "isAvailable": false}'),
            (3, "c", 3, '{"name": null}'),
            (4, "c", 4, '{"price": "cheap"}'),
            (5, "c", 5, '[1, 2]'),
            (6, "c", 6, '{"price": 1}'),
        ],
        "seq bigint, file string, pos bigint, doc string",
    )
    products, quarantine, conflicts = P.load_products_with_audits(docs)
    rows = {r.id: r for r in products.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].name, rows[1].price, rows[1].category, rows[1].isAvailable) == ("lamp", 5.0, "Unknown", True)
    assert (rows[2].category, rows[2].quantity, rows[2].isAvailable, rows[2].fromCity) == (None, 2, False, "Unknown")
    assert rows[3].name is None and rows[4].name is None and rows[4].price == 1.0
    assert sorted((r.seq, r.reason) for r in quarantine.collect()) == [(4, "bad_value"), (5, "not_object")]
    assert [(r.seq, r.name, r.kept_seq) for r in conflicts.collect()] == [(1, "lamp", 0)]


def test_cinema_conflicts_quarantine_whole_key(spark):
    films = spark.createDataFrame(
        [(1, "A", "Action", 90, 8.0), (1, "A", "Action", 90, 8.0), (2, "B", "Drama", 80, 7.0),
         (2, "B", "Drama", 80, 7.5), (3, None, "Action", 70, 9.0), (4, "D, the film", "Action ", 60, 8.6)],
        "film_id bigint, title string, genre string, duration bigint, rating double",
    )
    flagged = C.flag_rows(films, "film_id", ["title"], C.FILM_COLUMNS)
    got = sorted((r.film_id, r.problem, r.row_count) for r in flagged.collect())
    assert got == [(1, None, 1), (2, "conflicting_duplicate", 2), (2, "conflicting_duplicate", 2), (3, "null_required", 1), (4, None, 1)]
    loaded = flagged.filter(F.col("problem").isNull()).select(*C.FILM_COLUMNS)
    assert [r.title for r in C.top_rated_films(loaded).collect()] == ["D, the film"]
    sessions = spark.createDataFrame([(10, 4, "2024-03-08", "18:45", 1)], "session_id bigint, film_id bigint, date string, time string, hall bigint")
    assert C.action_showtimes(loaded, sessions).count() == 0
    assert [r.title for r in C.films_on_date(loaded, sessions).collect()] == ["D, the film"]


def _plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_record_over_many_chunks_closes_in_the_next_chunk_with_a_separator(spark):
    first = ["a::1", "=====", *[f"k{i}::{i}" for i in range(9)], "=====", "b::2", "=====", "lost::3"]
    lines = _lines(spark, [("one", first), ("two", ["c::4", "====="])])
    whole = {"k" + str(i): str(i) for i in range(9)}
    for chunk in (1, 2, 3, 5, 1 << 16):
        found = sorted((r.file, r.end_line_no, r.end_line_id, sorted(r.fields.items())) for r in kv_records(lines, chunk).collect())
        assert found == [
            ("one", 2, 1, [("a", "1")]), ("one", 12, 11, sorted(whole.items())), ("one", 14, 13, [("b", "2")]), ("two", 2, 16, [("c", "4")])
        ]


def test_lines_are_put_in_order_once(spark):
    plan = _plan(kv_records(_lines(spark, [("one", ["a::1", "====="])])))
    # One window over the lines, and one over the table of chunks.
    assert plan.count("Window [") == 2


def test_documents_are_searched_once_for_each_key(spark):
    docs = spark.createDataFrame([(0, "f", 0, '{"name": "lamp"}')], "seq bigint, file string, pos bigint, doc string")
    assert _plan(P.catalogue_records(docs)).count("variant_get(_v#") == 7
    assert _plan(T.json_feed(docs)).count("variant_get(_v#") == len(T.JSON_KEYS)


def test_change_lines_are_split_once(spark):
    log = spark.createDataFrame([(0, " lamp::remove:: "), (1, "lamp::remove")], "seq bigint, line string")
    changes = parse_change_log(log)
    assert [tuple(r) for r in changes.collect()] == [(0, "lamp", "remove", "")]
    assert _plan(changes).count("split(") == 1
