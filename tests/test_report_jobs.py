"""Report jobs: each step's rows, in order, are the rows of the statement it runs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recordmill import jobs
from recordmill.plans import buildings as B
from recordmill.plans import cinema as C
from recordmill.plans import products as P
from recordmill.plans import reviews as R
from recordmill.plans import tracks as T


def _steps(report):
    out = {}
    for r in report.orderBy("step", "row_no").collect():
        out.setdefault(r.step, []).append((r.row_no, None if r.row is None else json.loads(r.row)))
    for step, rows in out.items():
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1)), step
    return {step: [row for _, row in rows] for step, rows in out.items()}


def _objects(df, order):
    ordered = df.orderBy(*order) if order else df
    return [r.asDict() for r in ordered.collect()]


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _same(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        if isinstance(e, dict):
            assert g.keys() == e.keys()
            assert all(_close(g[k], e[k]) for k in e), (g, e)
        else:
            assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), (g, e)


def test_buildings_report(spark, data_root, out_dir):
    lines = jobs.read_table(spark, f"{data_root}/sf0.001", "building_lines")
    steps = _steps(B.buildings_report_job(spark, lines, out_dir))
    b = B.load_buildings(lines)
    _same(steps[1], _objects(B.cheapest_buildings(b), ["prob_price", "id"]))
    _same(steps[2], _objects(B.building_price_stats(b), []))
    _same(steps[3], _objects(B.buildings_per_city(b), ["city"]))
    _same(steps[4], _objects(B.least_viewed_buildings_after_1800(b), ["views", "id"]))
    exported = [json.loads(x) for x in spark.read.text(f"{out_dir}/exports/cheapest_buildings").collect() for x in [x.value]]
    _same(exported, steps[1])


def test_cinema_report(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    raw = [jobs.read_table(spark, d, t) for t in ("films", "screenings", "tickets")]
    raw = [raw[0].select(*C.FILM_COLUMNS), raw[1].select(*C.SESSION_COLUMNS), raw[2].select(*C.TICKET_COLUMNS)]
    steps = _steps(C.cinema_report_job(spark, *raw, out_dir))
    tables = C.load_cinema_tables(*raw)
    f, s, t = (tables[n][0] for n in ("films", "sessions", "tickets"))
    _same(steps[1], [list(r) for r in C.top_rated_films(f).collect()])
    _same(steps[2], [list(r) for r in C.tickets_over_10(t).collect()])
    _same(steps[3], [list(r) for r in C.sessions_per_film(s).orderBy("film_id").collect()])
    assert steps[5] == [None]
    rerated = C.rerate_film_one(f)
    six = C.action_showtimes(rerated, s)
    _same(steps[6], [list(r) for r in six.orderBy(*six.columns).collect()])
    seven = C.films_on_date(rerated, s)
    _same(steps[7], [list(r) for r in seven.orderBy("title").collect()])
    texts = spark.read.json(f"{out_dir}/report_json").select("step", "query").distinct().count()
    assert texts == 7


def test_products_report(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    docs, log = jobs.read_table(spark, d, "product_docs"), jobs.read_table(spark, d, "product_changes")
    steps = _steps(P.products_report_job(spark, docs, log, out_dir))
    replayed = P.replay_product_changes(P.load_products(docs), log)
    _same(steps[1], [r.asDict() for r in P.most_updated_products(replayed).collect()])
    _same(steps[2], _objects(P.price_by_category(replayed), [F.col("category").asc_nulls_first()]))
    _same(steps[3], _objects(P.stock_by_category(replayed), [F.col("category").asc_nulls_first()]))
    _same(steps[4], [r.asDict() for r in P.top_cheap_cosmetics(replayed).collect()])
    # A rerun over the same output folder reuses the replayed snapshot.
    again = _steps(P.products_report_job(spark, docs, log, out_dir))
    assert again[1] == steps[1]


def test_reviews_and_tracks_reports(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    lines, rows = jobs.read_table(spark, d, "building_lines"), jobs.read_table(spark, d, "reviews")
    b = B.load_buildings(lines)
    steps = _steps(R.reviews_report_job(spark, rows, b, f"{out_dir}/reviews"))
    r = R.load_reviews(rows)
    _same(steps[1], [x.asDict() for x in R.high_rated_reviews_with_address(r, b).collect()])
    _same(steps[2], _objects(R.avg_convenience_by_city(r, b), ["city"]))
    _same(steps[3], _objects(R.high_security_reviews_by_city(r, b), ["city"]))
    tl, td = jobs.read_table(spark, d, "track_lines"), jobs.read_table(spark, d, "track_docs")
    tsteps = _steps(T.tracks_report_job(spark, tl, td, f"{out_dir}/tracks"))
    tr = T.load_tracks(tl, td)
    _same(tsteps[1], _objects(T.shortest_tracks(tr), ["duration_ms", "id"]))
    _same(tsteps[3], _objects(T.tracks_per_genre(tr), [F.col("genre").asc_nulls_first()]))
    _same(tsteps[4], _objects(T.slowest_recent_tracks(tr), ["tempo", "id"]))
