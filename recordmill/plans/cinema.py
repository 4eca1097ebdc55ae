"""Cinema: films, sessions and tickets loaded from CSV rows into checked tables,
the seven cinema statements, orphan audits and per-session figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.operators.summary import top_k
from recordmill.plans import sql_blocks as S
from recordmill.sinks.export import empty_step, report_rows
from recordmill.sinks.store import publish

FILM_COLUMNS = ["film_id", "title", "genre", "duration", "rating"]
SESSION_COLUMNS = ["session_id", "film_id", "date", "time", "hall"]
TICKET_COLUMNS = ["ticket_id", "session_id", "seat", "price"]

# Table name -> (key column, required columns, all columns).
CINEMA_TABLES = {
    "films": ("film_id", ["title"], FILM_COLUMNS),
    "sessions": ("session_id", ["film_id", "date", "time", "hall"], SESSION_COLUMNS),
    "tickets": ("ticket_id", ["session_id", "seat", "price"], TICKET_COLUMNS),
}

# The statement texts of the cinema report, in step order.
STATEMENTS = {
    1: "SELECT title, genre, rating FROM films WHERE rating > 8.5 ORDER BY rating DESC LIMIT 2",
    2: "SELECT COUNT(*) FROM tickets WHERE price > 10",
    3: "SELECT film_id, COUNT(*) AS session_count FROM sessions GROUP BY film_id",
    4: "SELECT AVG(price) FROM tickets",
    5: "UPDATE films SET rating = 9.1 WHERE film_id = 1",
    6: "SELECT f.title, s.date, s.time FROM films f JOIN sessions s ON f.film_id = s.film_id WHERE f.genre = 'Action'",
    7: "SELECT title FROM films WHERE film_id IN (SELECT film_id FROM sessions WHERE date = '2024-03-08')",
}


def flag_rows(rows: DataFrame, key: str, required: list[str], columns: list[str]) -> DataFrame:
    """Distinct rows of one table with ``problem`` (null when the row loads) and
    ``row_count``, the number of distinct rows sharing its key.

    Exact repeats count once. A key with two or more distinct rows is quarantined
    whole as ``conflicting_duplicate``; otherwise a row with a null required column
    is quarantined as ``null_required``. The quarantine has the row's columns plus
    ``problem`` and ``row_count`` (distinct rows of the key).
    """
    distinct = rows.select(*columns).dropDuplicates()
    # One row per key with its number of distinct rows; partial aggregation keeps a
    # key with a large share of the rows cheap.
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    counted = distinct.join(per_key, key, "inner")
    null_required = F.lit(False)
    for c in required:
        null_required = null_required | F.col(c).isNull()
    problem = (
        F.when(F.col("row_count") > 1, F.lit("conflicting_duplicate"))
        .when(null_required, F.lit("null_required"))
    )
    return counted.withColumn("problem", problem)


def check_table(rows: DataFrame, key: str, required: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) of one table under its key and required columns (see
    :func:`flag_rows`)."""
    flagged = flag_rows(rows, key, required, columns)
    loaded = flagged.filter(F.col("problem").isNull()).select(*columns)
    quarantine = flagged.filter(F.col("problem").isNotNull())
    return loaded, quarantine


def load_cinema_tables(films: DataFrame, sessions: DataFrame, tickets: DataFrame) -> dict:
    """``{table_name: (loaded, quarantine, distinct_rows)}`` for the three tables."""
    out = {}
    for name, raw in (("films", films), ("sessions", sessions), ("tickets", tickets)):
        key, required, columns = CINEMA_TABLES[name]
        loaded, quarantine = check_table(raw, key, required, columns)
        out[name] = (loaded, quarantine)
    return out


def load_cinema(films: DataFrame, sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per table: table_name, loaded_rows, quarantined_rows (after exact
    repeats are collapsed)."""
    parts = []
    for name, raw in (("films", films), ("sessions", sessions), ("tickets", tickets)):
        key, required, columns = CINEMA_TABLES[name]
        flagged = flag_rows(raw, key, required, columns)
        parts.append(
            flagged.agg(
                F.count_if(F.col("problem").isNull()).alias("loaded_rows"),
                F.count_if(F.col("problem").isNotNull()).alias("quarantined_rows"),
            ).select(F.lit(name).alias("table_name"), "loaded_rows", "quarantined_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cinema_constraint_violations(films: DataFrame, sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per quarantined key: table_name, key_value, problem, row_count."""
    tables = load_cinema_tables(films, sessions, tickets)
    parts = []
    for name, (_, quarantine) in tables.items():
        key = CINEMA_TABLES[name][0]
        parts.append(
            quarantine.groupBy(F.col(key).alias("key_value"))
            .agg(F.first("problem").alias("problem"), F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "key_value", "problem", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _top_rated_order() -> list:
    return [F.col("rating").desc(), F.col("film_id").asc()]


def top_rated_with_ids(films: DataFrame, k: int = 2) -> DataFrame:
    return top_k(films.filter(F.col("rating") > 8.5), _top_rated_order(), k)


def top_rated_films(films: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` best-rated films above 8.5, ties broken by the smaller film_id."""
    return top_rated_with_ids(films, k).select("title", "genre", "rating")


def tickets_over_10(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("price") > 10.0).agg(F.count(F.lit(1)).alias("ticket_count"))


def sessions_per_film(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("film_id").agg(F.count(F.lit(1)).alias("session_count"))


def avg_ticket_price(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.avg("price").alias("avg_price"))


def rerate_film_one(films: DataFrame, film_id: int = 1, rating: float = 9.1) -> DataFrame:
    """Films with one film's rating set; every other value unchanged."""
    return films.withColumn(
        "rating", F.when(F.col("film_id") == F.lit(film_id), F.lit(rating)).otherwise(F.col("rating"))
    )


def action_showtimes(films: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every (action film, session) pair; the genre must be exactly ``Action``.

    Film 1 may hold a large share of the sessions; adaptive execution splits that
    key's partition of the join instead of sending it to one task.
    """
    action = films.filter(F.col("genre") == "Action").select("film_id", "title")
    return sessions.join(action, "film_id", "inner").select("title", "date", "time")


def films_on_date(films: DataFrame, sessions: DataFrame, date: str = "2024-03-08") -> DataFrame:
    """Films with at least one session on ``date``: a semi join, so a film appears once."""
    # Distinct film ids first: a film with many sessions is reduced on the mappers.
    on_date = sessions.filter(F.col("date") == date).select("film_id").distinct()
    return films.join(on_date, "film_id", "left_semi").select("title")


def session_orphans(films: DataFrame, sessions: DataFrame) -> DataFrame:
    return sessions.join(films.select("film_id"), "film_id", "left_anti").select("session_id", "film_id")


def ticket_orphans(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    return tickets.join(sessions.select("session_id"), "session_id", "left_anti").select("ticket_id", "session_id")


def films_without_sessions(films: DataFrame, sessions: DataFrame) -> DataFrame:
    shown = sessions.select("film_id").distinct()
    return films.join(shown, "film_id", "left_anti").select("film_id", "title")


def overlapping_sessions(films: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that share their hall with others at the same time, with the number of these.

    A session overlaps all that start before its end, but those that end by its start. Both
    numbers come from running counts over one hall and day, added to the counts of the days
    before, so a busy hall spreads over many tasks. Sessions without a real date, time or
    duration are left out.
    """
    date = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("date").try_cast("date"))
    time = F.when(F.col("time").rlike(r"^(\d|[01]\d|2[0-3]):[0-5]\d\z"), F.split("time", ":"))
    start = F.unix_date(date).cast("bigint") * 1440 + time[0].cast("int") * 60 + time[1].cast("int")
    running = films.where("duration > 0").select("film_id", "duration")
    timed = sessions.withColumn("start", start).where("start IS NOT NULL").join(running, "film_id")
    point = lambda at, starts: F.struct(at.alias("at"), F.lit(starts).alias("starts"))
    points = timed.select(
        "session_id", "hall", F.inline(F.array(point(F.col("start"), 1), point(F.col("start") + F.col("duration"), 0)))
    ).withColumn("day", F.floor(F.col("at") / 1440))
    # At one minute ends come before starts: sessions that only touch do not overlap.
    so_far = Window.partitionBy("hall", "day").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, 0)
    counted = points.withColumn("n_starts", F.sum("starts").over(so_far)).withColumn("n_ends", F.sum(1 - F.col("starts")).over(so_far))
    days = points.groupBy("hall", "day").agg(F.sum("starts").alias("s"), F.sum(1 - F.col("starts")).alias("e"))
    earlier = Window.partitionBy("hall").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("hall", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("s", "e")])
    whole = counted.join(before, ["hall", "day"])
    started = F.max(F.when(F.col("starts") == 0, F.col("n_starts") + F.col("s")))
    ended = F.max(F.when(F.col("starts") == 1, F.col("n_ends") + F.col("e")))
    overlaps = whole.groupBy("session_id", "hall").agg((started - ended - 1).alias("overlap_count"))
    return overlaps.where("overlap_count > 0")


def tickets_per_session(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets and revenue per loaded session, zero for sessions without tickets.

    Tickets are aggregated per session first, so the join sees one row per session.
    """
    per = tickets.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("price").alias("revenue")
    )
    return sessions.select("session_id").join(per, "session_id", "left").select(
        "session_id",
        F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def double_booked_seats(tickets: DataFrame) -> DataFrame:
    return (
        tickets.groupBy("session_id", "seat")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .filter(F.col("ticket_count") >= 2)
    )


def ticket_revenue_per_film(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticket count and price summary per film of each ticket's session.

    Tickets are first reduced to one row per session (count, sum, min, max), so the
    join to sessions and the regrouping by film move one row per session.
    """
    per_session = tickets.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("s"),
        F.count("price").alias("nn"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    joined = per_session.join(sessions.select("session_id", "film_id"), "session_id", "inner")
    return joined.groupBy("film_id").agg(
        F.sum("n").cast("bigint").alias("ticket_count"),
        F.sum("s").alias("total_price"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        (F.sum("s") / F.sum("nn")).alias("avg_price"),
    )


def ticket_sales_by_hall_and_date(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets sold and revenue per (hall, date) of each ticket's loaded session.

    Tickets are reduced to one row per session first, then regrouped by the
    session's hall and date; tickets of missing sessions are left out.
    """
    per_session = tickets.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("s")
    )
    joined = per_session.join(sessions.select("session_id", "hall", "date"), "session_id", "inner")
    return joined.groupBy("hall", "date").agg(
        F.sum("n").cast("bigint").alias("ticket_count"), F.sum("s").alias("revenue")
    )


def _order_all(df: DataFrame) -> list:
    return [F.col(c).asc_nulls_first() for c in df.columns]


def cinema_report_job(
    spark: SparkSession, films: DataFrame, sessions: DataFrame, tickets: DataFrame, out_dir: str
) -> DataFrame:
    """Load the three tables, run the seven statements in order and write the report.

    Writes the loaded tables, the quarantine, the orphan audits, the re-rated films
    snapshot and the report (step, row_no, row and the statement text) under
    ``out_dir``; returns the report rows (step, row_no, row). Steps 6 and 7 read the
    re-rated snapshot.
    """
    tables = load_cinema_tables(films, sessions, tickets)
    loaded = {}
    for name, (table, quarantine) in tables.items():
        loaded[name] = publish(spark, table, f"{out_dir}/{name}")
        publish(
            spark,
            quarantine.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*CINEMA_TABLES[name][2])).alias("row"), "problem"),
            f"{out_dir}/quarantine/{name}",
        )
    f, s, t = loaded["films"], loaded["sessions"], loaded["tickets"]
    publish(spark, session_orphans(f, s), f"{out_dir}/audit/session_orphans")
    publish(spark, ticket_orphans(s, t), f"{out_dir}/audit/ticket_orphans")

    steps = [
        report_rows(1, top_rated_with_ids(f), _top_rated_order(), as_array=True, columns=["title", "genre", "rating"]),
        report_rows(2, tickets_over_10(t), [F.lit(1)], as_array=True),
        report_rows(3, sessions_per_film(s), [F.col("film_id").asc_nulls_first()], as_array=True),
        report_rows(4, avg_ticket_price(t), [F.lit(1)], as_array=True),
    ]
    rerated = publish(spark, rerate_film_one(f), f"{out_dir}/films_rerated")
    steps.append(empty_step(spark, 5))
    six = action_showtimes(rerated, s)
    steps.append(report_rows(6, six, _order_all(six), as_array=True))
    seven = films_on_date(rerated, s)
    steps.append(report_rows(7, seven, _order_all(seven), as_array=True))
    report = steps[0]
    for st in steps[1:]:
        report = report.unionByName(st)
    texts = spark.createDataFrame(sorted(STATEMENTS.items()), "step bigint, query string")
    written = publish(spark, report.join(F.broadcast(texts), "step", "inner"), f"{out_dir}/report")
    # The report as JSON Lines: one object per row with its statement text.
    written.orderBy("step", "row_no").write.mode("overwrite").option("ignoreNullFields", False).json(
        f"{out_dir}/report_json"
    )
    return written.select("step", "row_no", "row")


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_C = S.cinema()
_CR = f"{_C},{S.rerated()}"
CINEMA_LOAD_COUNTS_SQL = f"""WITH {_C}
SELECT 'films' AS table_name, count(*) FILTER (WHERE problem IS NULL) AS loaded_rows,
  count(*) FILTER (WHERE problem IS NOT NULL) AS quarantined_rows FROM f_films
UNION ALL
SELECT 'sessions', count(*) FILTER (WHERE problem IS NULL), count(*) FILTER (WHERE problem IS NOT NULL) FROM f_sessions
UNION ALL
SELECT 'tickets', count(*) FILTER (WHERE problem IS NULL), count(*) FILTER (WHERE problem IS NOT NULL) FROM f_tickets"""
CINEMA_CONSTRAINT_VIOLATIONS_SQL = f"""WITH {_C}
SELECT DISTINCT 'films' AS table_name, film_id AS key_value, problem, row_count FROM f_films WHERE problem IS NOT NULL
UNION ALL
SELECT DISTINCT 'sessions', session_id, problem, row_count FROM f_sessions WHERE problem IS NOT NULL
UNION ALL
SELECT DISTINCT 'tickets', ticket_id, problem, row_count FROM f_tickets WHERE problem IS NOT NULL"""
TOP_RATED_FILMS_SQL = f"""WITH {_C}
SELECT title, genre, rating FROM l_films WHERE rating > 8.5 ORDER BY rating DESC, film_id LIMIT 2"""
TICKETS_OVER_10_SQL = f"WITH {_C} SELECT count(*) AS ticket_count FROM l_tickets WHERE price > 10"
SESSIONS_PER_FILM_SQL = f"WITH {_C} SELECT film_id, count(*) AS session_count FROM l_sessions GROUP BY film_id"
AVG_TICKET_PRICE_SQL = f"WITH {_C} SELECT avg(price) AS avg_price FROM l_tickets"
RERATED_FILMS_SQL = f"WITH {_CR} SELECT * FROM r_films"
ACTION_SHOWTIMES_SQL = f"""WITH {_CR}
SELECT f.title, s.date, s.time FROM r_films f JOIN l_sessions s ON f.film_id = s.film_id WHERE f.genre = 'Action'"""
FILMS_ON_DATE_SQL = f"""WITH {_CR}
SELECT title FROM r_films WHERE film_id IN (SELECT film_id FROM l_sessions WHERE date = '2024-03-08')"""
SESSION_ORPHANS_SQL = f"""WITH {_C}
SELECT session_id, film_id FROM l_sessions WHERE film_id NOT IN (SELECT film_id FROM l_films)"""
TICKET_ORPHANS_SQL = f"""WITH {_C}
SELECT ticket_id, session_id FROM l_tickets WHERE session_id NOT IN (SELECT session_id FROM l_sessions)"""
FILMS_WITHOUT_SESSIONS_SQL = f"""WITH {_C}
SELECT film_id, title FROM l_films f WHERE NOT EXISTS (SELECT 1 FROM l_sessions s WHERE s.film_id = f.film_id)"""
TICKETS_PER_SESSION_SQL = f"""WITH {_C}
SELECT s.session_id, count(t.ticket_id) AS ticket_count, coalesce(sum(t.price), 0.0) AS revenue
FROM l_sessions s LEFT JOIN l_tickets t ON t.session_id = s.session_id GROUP BY s.session_id"""
DOUBLE_BOOKED_SEATS_SQL = f"""WITH {_C}
SELECT session_id, seat, count(*) AS ticket_count FROM l_tickets GROUP BY session_id, seat HAVING count(*) >= 2"""
TICKET_REVENUE_PER_FILM_SQL = f"""WITH {_C}
SELECT s.film_id, count(*) AS ticket_count, sum(t.price) AS total_price, min(t.price) AS min_price,
  max(t.price) AS max_price, avg(t.price) AS avg_price
FROM l_tickets t JOIN l_sessions s ON s.session_id = t.session_id GROUP BY s.film_id"""
TICKET_SALES_BY_HALL_AND_DATE_SQL = f"""WITH {_C}
SELECT s.hall, s.date, count(*) AS ticket_count, sum(t.price) AS revenue
FROM l_tickets t JOIN l_sessions s ON s.session_id = t.session_id GROUP BY s.hall, s.date"""
OVERLAPPING_SESSIONS_SQL = f"""WITH {S.cinema()},
timed AS (
  SELECT s.session_id, s.hall, f.duration,
    (TRY_CAST(s.date AS DATE) - DATE '1970-01-01') * 1440
      + split_part(s.time, ':', 1)::BIGINT * 60 + split_part(s.time, ':', 2)::BIGINT AS start
  FROM l_sessions s JOIN l_films f ON f.film_id = s.film_id
  WHERE f.duration > 0 AND regexp_full_match(s.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(s.date AS DATE) IS NOT NULL
    AND regexp_full_match(s.time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]')
)
SELECT a.session_id, a.hall, count(*) AS overlap_count
FROM timed a JOIN timed b ON a.hall = b.hall AND a.session_id <> b.session_id
  AND a.start < b.start + b.duration AND b.start < a.start + a.duration
GROUP BY a.session_id, a.hall"""
