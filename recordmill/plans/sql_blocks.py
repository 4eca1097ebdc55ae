"""Shared pieces of the DuckDB SQL that states what the jobs return; the tests compare
the jobs with it.

Each piece is a list of common table expressions; the statements start
with ``WITH`` and join the pieces they need.
"""

from __future__ import annotations

# Surrounding white space, removed from lines, keys, values and parameters.
STRIP = "'^\\s+|\\s+$'"
# Optional sign and ASCII digits.
INT_PATTERN = "'[+-]?[0-9]+'"
# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
# Decimal number with a dot.
DOTTED_PATTERN = "'[+-]?([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, {STRIP}, '', 'g')"


def as_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INT_PATTERN}) THEN TRY_CAST({expr} AS BIGINT) END"


def as_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN TRY_CAST({expr} AS DOUBLE) END"


def kv_records(table: str, p: str) -> str:
    """CTEs ``{p}_ends`` (file, end_line_no, end_line_id: one row per closed record)
    and ``{p}_fields`` (file, end_line_no, key, value: the last value per key)."""
    return f"""
{p}_lines AS (
  SELECT file, line_no, line_id, {strip('line')} AS s FROM {table}
),
{p}_marked AS (
  SELECT *, min(CASE WHEN s = '=====' THEN line_no END) OVER (
    PARTITION BY file ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_line_no
  FROM {p}_lines
),
{p}_ends AS (
  SELECT file, line_no AS end_line_no, line_id AS end_line_id FROM {p}_lines WHERE s = '====='
),
{p}_entries AS (
  SELECT file, end_line_no, line_no,
         {strip("substr(s, 1, instr(s, '::') - 1)")} AS key,
         {strip("substr(s, instr(s, '::') + 2)")} AS value
  FROM {p}_marked
  WHERE s <> '=====' AND instr(s, '::') > 0 AND end_line_no IS NOT NULL
),
{p}_fields AS (
  SELECT file, end_line_no, key, arg_max(value, line_no) AS value FROM {p}_entries GROUP BY ALL
)"""


def pivot(p: str, keys: list[str]) -> str:
    """CTE ``{p}_rec``: one row per closed record with one text column per key."""
    cols = ",\n    ".join(f"max(f.value) FILTER (WHERE f.key = '{k}') AS t_{k}" for k in keys)
    return f"""
{p}_rec AS (
  SELECT e.file, e.end_line_no, e.end_line_id,
    {cols}
  FROM {p}_ends e LEFT JOIN {p}_fields f USING (file, end_line_no)
  GROUP BY e.file, e.end_line_no, e.end_line_id
)"""


BUILDING_KEYS = ["id", "name", "street", "city", "zipcode", "floors", "year", "parking", "prob_price", "views"]
BUILDING_INTS = ["id", "zipcode", "floors", "year", "prob_price", "views"]


def buildings() -> str:
    """CTEs ending in ``b_typed`` (every closed record with ``reason``) and
    ``buildings`` (the loaded rows)."""
    missing = " OR ".join(f"t_{k} IS NULL" for k in BUILDING_KEYS)
    bad = " OR ".join(f"{as_int('t_' + k)} IS NULL" for k in BUILDING_INTS)
    ints = ", ".join(f"{as_int('t_' + k)} AS {k}" for k in BUILDING_INTS)
    return f"""{kv_records('building_lines', 'b')},{pivot('b', BUILDING_KEYS)},
b_typed AS (
  SELECT file, end_line_no, end_line_id,
    CASE WHEN {missing} THEN 'missing_field'
         WHEN {bad} OR lower(t_parking) NOT IN ('true', 'false') THEN 'bad_value' END AS reason,
    {ints}, t_name AS name, t_street AS street, t_city AS city, lower(t_parking) = 'true' AS parking
  FROM b_rec
),
b_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY end_line_id) AS rn FROM b_typed WHERE reason IS NULL
),
buildings AS (
  SELECT id, name, street, city, zipcode, floors, year, parking, prob_price, views FROM b_ranked WHERE rn = 1
)"""


def reviews() -> str:
    """CTE ``loaded_reviews``: rows with a name, numbered by seq."""
    return """
loaded_reviews AS (
  SELECT row_number() OVER (ORDER BY seq) AS id, name, comment, convenience, functionality, rating, security
  FROM reviews WHERE name IS NOT NULL
)"""


def cinema() -> str:
    """CTEs ``l_films``, ``l_sessions`` and ``l_tickets`` (loaded rows) and
    ``cinema_flags`` (table_name, key_value, problem, row_count per distinct row)."""
    parts = []
    specs = [
        ("films", "films", "film_id", ["title"], "film_id, title, genre, duration, rating"),
        ("sessions", "screenings", "session_id", ["film_id", "date", "time", "hall"], "session_id, film_id, date, time, hall"),
        ("tickets", "tickets", "ticket_id", ["session_id", "seat", "price"], "ticket_id, session_id, seat, price"),
    ]
    for name, table, key, required, cols in specs:
        nulls = " OR ".join(f"{c} IS NULL" for c in required)
        parts.append(f"""
d_{name} AS (SELECT DISTINCT {cols} FROM {table}),
f_{name} AS (
  SELECT *, count(*) OVER (PARTITION BY {key}) AS row_count,
    CASE WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'conflicting_duplicate'
         WHEN {nulls} THEN 'null_required' END AS problem
  FROM d_{name}
),
l_{name} AS (SELECT {cols} FROM f_{name} WHERE problem IS NULL)""")
    return ",".join(parts)


def rerated() -> str:
    return """
r_films AS (
  SELECT film_id, title, genre, duration, CASE WHEN film_id = 1 THEN 9.1 ELSE rating END AS rating FROM l_films
)"""


TRACK_TEXT_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "explicit", "loudness"]
TRACK_JSON_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "explicit", "popularity", "danceability"]


def _json_int(k: str) -> str:
    t = f"json_type(j, '$.\"{k}\"')"
    v = f"(j->>'$.\"{k}\"')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' THEN {as_int(v)} END"
    )


def _json_dec(k: str) -> str:
    t = f"json_type(j, '$.\"{k}\"')"
    v = f"(j->>'$.\"{k}\"')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' THEN {as_decimal(v)} END"
    )


def _json_str(k: str) -> str:
    return f"CASE WHEN json_type(j, '$.\"{k}\"') = 'VARCHAR' THEN j->>'$.\"{k}\"' END"


def tracks() -> str:
    """CTEs ending in ``t_all`` (every record of both feeds with feed, file, position,
    ord and reason) and ``tracks`` (loaded rows with ids and feed)."""
    missing_text = " OR ".join(f"t_{k} IS NULL" for k in TRACK_TEXT_KEYS)
    bad_text = " OR ".join(
        f"{fn('t_' + k)} IS NULL" for k, fn in
        [("duration_ms", as_int), ("year", as_int), ("tempo", as_decimal), ("loudness", as_decimal)]
    )
    present = " OR ".join(f"json_type(j, '$.\"{k}\"') IS NULL" for k in TRACK_JSON_KEYS)
    bad_json = " OR ".join(
        [f"({_json_int(k)}) IS NULL" for k in ("duration_ms", "year", "popularity")]
        + [f"({_json_dec(k)}) IS NULL" for k in ("tempo", "danceability")]
        + [f"coalesce(json_type(j, '$.\"{k}\"') NOT IN ('VARCHAR', 'NULL'), TRUE)" for k in ("artist", "song", "genre")]
    )
    return f"""{kv_records('track_lines', 't')},{pivot('t', TRACK_TEXT_KEYS)},
t_text AS (
  SELECT 'text' AS feed, file, end_line_no AS position, end_line_id AS ord,
    CASE WHEN {missing_text} THEN 'missing_field' WHEN {bad_text} THEN 'bad_value' END AS reason,
    t_artist AS artist, t_song AS song, {as_int('t_duration_ms')} AS duration_ms, {as_int('t_year')} AS year,
    {as_decimal('t_tempo')} AS tempo, t_genre AS genre, coalesce(lower(t_explicit) = 'true', FALSE) AS explicit,
    {as_decimal('t_loudness')} AS loudness, NULL::BIGINT AS popularity, NULL::DOUBLE AS danceability
  FROM t_rec
),
t_docs AS (
  SELECT seq, file, pos, CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM track_docs
),
t_json AS (
  SELECT 'json' AS feed, file, pos AS position, seq AS ord,
    CASE WHEN j IS NULL THEN 'bad_value'
         WHEN {present} THEN 'missing_field'
         WHEN json_type(j, '$.artist') = 'NULL' OR json_type(j, '$.song') = 'NULL' THEN 'null_required'
         WHEN {bad_json} THEN 'bad_value' END AS reason,
    {_json_str('artist')} AS artist, {_json_str('song')} AS song, {_json_int('duration_ms')} AS duration_ms,
    {_json_int('year')} AS year, {_json_dec('tempo')} AS tempo, {_json_str('genre')} AS genre,
    coalesce(json_type(j, '$.explicit') = 'VARCHAR' AND (j->>'$.explicit') = 'True', FALSE) AS explicit,
    NULL::DOUBLE AS loudness, {_json_int('popularity')} AS popularity, {_json_dec('danceability')} AS danceability
  FROM t_docs
),
t_all AS (SELECT * FROM t_text UNION ALL SELECT * FROM t_json),
tracks AS (
  SELECT row_number() OVER (ORDER BY CASE WHEN feed = 'text' THEN 0 ELSE 1 END, ord) AS id,
    artist, song, duration_ms, year, tempo, genre, explicit, loudness, popularity, danceability, feed
  FROM t_all WHERE reason IS NULL
)"""


PRODUCT_FIELDS = {
    "name": ("VARCHAR", "NULL::VARCHAR"),
    "price": ("NUMBER", "0.0::DOUBLE"),
    "quantity": ("INTEGER", "0::BIGINT"),
    "category": ("VARCHAR", "'Unknown'"),
    "fromCity": ("VARCHAR", "'Unknown'"),
    "isAvailable": ("BOOLEAN", "TRUE"),
    "views": ("INTEGER", "0::BIGINT"),
}


def products() -> str:
    """CTEs ending in ``p_docs`` (every doc with reason and typed fields),
    ``p_marked`` (well-formed docs with kept_seq) and ``products`` (loaded rows)."""
    cols, ok = [], []
    for k, (kind, default) in PRODUCT_FIELDS.items():
        t = f"json_type(j, '$.\"{k}\"')"
        v = f"(j->>'$.\"{k}\"')"
        if kind == "VARCHAR":
            val, good = v, f"{t} = 'VARCHAR'"
        elif kind == "NUMBER":
            val, good = f"TRY_CAST({v} AS DOUBLE)", f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        elif kind == "INTEGER":
            val, good = f"TRY_CAST({v} AS BIGINT)", f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"
        else:
            val, good = f"TRY_CAST({v} AS BOOLEAN)", f"{t} = 'BOOLEAN'"
        cols.append(f"CASE WHEN {t} IS NULL THEN {default} WHEN {t} = 'NULL' THEN NULL ELSE {val} END AS \"{k}\"")
        ok.append(f"({t} IS NULL OR {t} = 'NULL' OR {good})")
    fields = ",\n    ".join(cols)
    good = " AND ".join(ok)
    return f"""
p_parsed AS (
  SELECT seq, file, pos, CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM product_docs
),
p_docs AS (
  SELECT seq, file, pos,
    CASE WHEN j IS NULL THEN 'not_object' WHEN NOT ({good}) THEN 'bad_value' END AS reason,
    {fields}
  FROM p_parsed
),
p_marked AS (
  SELECT *, CASE WHEN name IS NOT NULL THEN min(seq) OVER (PARTITION BY name) END AS kept_seq
  FROM p_docs WHERE reason IS NULL
),
products AS (
  SELECT row_number() OVER (ORDER BY seq) AS id, name, price, quantity, category, "fromCity", "isAvailable",
    views, 0::BIGINT AS update_count
  FROM p_marked WHERE kept_seq IS NULL OR seq = kept_seq
)"""


def changes() -> str:
    """CTEs ``c_split`` (seq, parts, field_count per line) and ``changes`` (three-field lines)."""
    return f"""
c_split AS (
  SELECT seq, string_split({strip('line')}, '::') AS parts FROM product_changes
),
changes AS (
  SELECT seq, parts[1] AS name, parts[2] AS method, parts[3] AS param FROM c_split WHERE len(parts) = 3
)"""


def replay() -> str:
    """CTEs ending in ``steps`` (one row per change of a loaded name: seq, id, the
    state right after it, alive and outcome) and ``replayed`` (final products).

    A recursive walk: step k of a name applies its k-th change to the state after
    step k - 1.
    """
    i = f"CASE WHEN regexp_full_match({strip('c.param')}, {INT_PATTERN}) THEN TRY_CAST({strip('c.param')} AS BIGINT) END"
    d = (
        f"CASE WHEN regexp_full_match(lower({strip('c.param')}), '[+-]?nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match({strip('c.param')}, {DECIMAL_PATTERN}) THEN TRY_CAST({strip('c.param')} AS DOUBLE) END"
    )
    return f"""
c_numbered AS (
  SELECT seq, name, method, param, row_number() OVER (PARTITION BY name ORDER BY seq) AS k FROM changes
),
c_eval AS (
  SELECT c.*, {i} AS i, {d} AS d FROM c_numbered c
),
walk AS (
  SELECT name, id, price, quantity, "isAvailable", update_count, TRUE AS alive, 0::BIGINT AS k,
    NULL::BIGINT AS seq, NULL::VARCHAR AS outcome
  FROM products WHERE name IS NOT NULL
  UNION ALL
  SELECT name, id,
    CASE WHEN outcome = 'applied' AND method IN ('price_percent', 'price_abs') THEN new_price ELSE price END,
    CASE WHEN outcome = 'applied' AND method IN ('quantity_add', 'quantity_sub') THEN new_quantity ELSE quantity END,
    CASE WHEN outcome = 'applied' AND method = 'available' THEN param = 'True' ELSE "isAvailable" END,
    update_count + CASE WHEN outcome = 'applied' THEN 1 ELSE 0 END,
    alive AND outcome <> 'removed',
    k + 1, c_seq, outcome
  FROM (
    SELECT y.*,
      CASE
        WHEN NOT alive THEN 'skipped'
        WHEN method = 'remove' THEN 'removed'
        WHEN method = 'available' THEN 'applied'
        WHEN method IN ('quantity_add', 'quantity_sub') AND (i IS NULL OR quantity IS NULL) THEN 'skipped'
        WHEN method = 'quantity_add' THEN 'applied'
        WHEN method = 'quantity_sub' THEN CASE WHEN new_quantity < 0 THEN 'rejected' ELSE 'applied' END
        WHEN method IN ('price_percent', 'price_abs') AND (d IS NULL OR price IS NULL) THEN 'skipped'
        WHEN method IN ('price_percent', 'price_abs') THEN
          CASE WHEN isnan(new_price) OR new_price < 0 THEN 'rejected' ELSE 'applied' END
        ELSE 'skipped'
      END AS outcome
    FROM (
      SELECT w.name, w.id, w.price, w.quantity, w."isAvailable", w.update_count, w.alive, w.k,
        c.seq AS c_seq, c.method, c.param, c.i, c.d,
        CASE c.method WHEN 'quantity_add' THEN w.quantity + c.i WHEN 'quantity_sub' THEN w.quantity - c.i END AS new_quantity,
        CASE c.method WHEN 'price_percent' THEN w.price * (1 + c.d) WHEN 'price_abs' THEN w.price + c.d END AS new_price
      FROM walk w JOIN c_eval c ON c.name = w.name AND c.k = w.k + 1
    ) y
  ) z
),
steps AS (SELECT * FROM walk WHERE k > 0),
last_state AS (
  SELECT * FROM walk QUALIFY k = max(k) OVER (PARTITION BY name)
),
replayed AS (
  SELECT p.id, p.name, l.price, l.quantity, p.category, p."fromCity", l."isAvailable", p.views, l.update_count
  FROM products p JOIN last_state l ON l.name = p.name
  WHERE l.alive
  UNION ALL
  SELECT * FROM products WHERE name IS NULL
)"""
