"""Tracks: a key-value text feed and a JSON feed merged into one typed table, the
four track statements, per-genre figures and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.infer import INFERRED_FIELDS, infer_value_lossy
from recordmill.functions.project import project_once
from recordmill.functions.text import parse_decimal, parse_long
from recordmill.operators.numbering import dense_number
from recordmill.operators.summary import summary, top_k
from recordmill.plans import sql_blocks as S
from recordmill.schemas import TRACK_COLUMNS
from recordmill.sinks.export import export_json, report_rows
from recordmill.sinks.store import publish
from recordmill.sources import jsondocs as J
from recordmill.sources.keyvalue import kv_records, lacks_keys

TEXT_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "explicit", "loudness"]
JSON_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "explicit", "popularity", "danceability"]
INTEGER_FIELDS = {"duration_ms", "year", "popularity"}
DECIMAL_FIELDS = {"tempo", "loudness", "danceability"}


def _reason(missing: Column, null_required: Column, bad: Column) -> Column:
    return (
        F.when(missing, F.lit("missing_field"))
        .when(null_required, F.lit("null_required"))
        .when(bad, F.lit("bad_value"))
    )


def text_feed(lines: DataFrame) -> DataFrame:
    """Closed key-value records typed as tracks, with feed, file, position, order
    (the closing line's line_id) and reason (null when the record loads)."""
    recs = kv_records(lines)
    f = F.col("fields")
    missing = lacks_keys(f, TEXT_KEYS)
    cols = {
        "artist": f["artist"],
        "song": f["song"],
        "duration_ms": parse_long(f["duration_ms"]),
        "year": parse_long(f["year"]),
        "tempo": parse_decimal(f["tempo"]),
        "genre": f["genre"],
        "explicit": F.coalesce(F.lower(f["explicit"]) == "true", F.lit(False)),
        "loudness": parse_decimal(f["loudness"]),
        "popularity": F.lit(None).cast("bigint"),
        "danceability": F.lit(None).cast("double"),
    }
    bad = F.lit(False)
    for k in ("duration_ms", "year", "tempo", "loudness"):
        bad = bad | cols[k].isNull()
    null_required = f["artist"].isNull() | f["song"].isNull()
    return project_once(
        recs.select(
            F.lit("text").alias("feed"), "file", F.col("end_line_no").alias("position"),
            F.col("end_line_id").alias("_ord"), "fields",
        ),
        ["feed", "file", "position", "_ord"],
        [_reason(missing, null_required, bad).alias("reason"), *[c.alias(k) for k, c in cols.items()]],
    )


def json_feed(docs: DataFrame) -> DataFrame:
    """Track docs typed as tracks, laid out as :func:`text_feed` (order is seq)."""
    found = {k: J.Member(k) for k in JSON_KEYS}
    values = {}
    for k, member in found.items():
        if k in INTEGER_FIELDS:
            values[k] = member.integer_field()
        elif k in DECIMAL_FIELDS:
            values[k] = member.decimal_field()
        elif k == "explicit":
            values[k] = F.coalesce(member.is_string & (member.text == "True"), F.lit(False))
        else:
            values[k] = F.when(member.is_string, member.text)
    values["loudness"] = F.lit(None).cast("double")
    missing, bad = F.lit(False), ~F.col("is_object")
    for k, member in found.items():
        missing = missing | ~member.present
        if k in INTEGER_FIELDS | DECIMAL_FIELDS:
            bad = bad | F.col(k).isNull()
        elif k != "explicit":
            # artist, song and genre are strings; a null is allowed here and makes
            # artist or song a null_required record.
            bad = bad | ~(member.is_string | member.is_null)
    reason = _reason(F.col("is_object") & missing, found["artist"].is_null | found["song"].is_null, bad)
    members = J.read_members(docs, ["seq", "file", "pos"], JSON_KEYS)
    columns = [k for k in TRACK_COLUMNS if k != "id"]
    typed = project_once(members, members.columns, [values[k].alias(k) for k in columns])
    place = [F.lit("json").alias("feed"), "file", F.col("pos").alias("position"), F.col("seq").alias("_ord")]
    return project_once(typed, [*place, *columns], [reason.alias("reason")]).select("feed", "file", "position", "_ord", "reason", *columns)


def load_tracks_with_feed(lines: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tracks with a ``feed`` column, quarantine).

    Ids number the loaded rows 1, 2, 3, ...: the text feed by the line id of each
    record's closing line, then the JSON feed by seq.
    """
    return split_tracks(typed_tracks(lines, docs))


def typed_tracks(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Every record of both feeds typed, with feed, file, position, order and reason."""
    return text_feed(lines).unionByName(json_feed(docs))


def split_tracks(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tracks with feed, quarantine) from :func:`typed_tracks` rows."""
    good = both.filter(F.col("reason").isNull()).withColumn("_feed_no", F.when(F.col("feed") == "text", 0).otherwise(1))
    numbered = dense_number(good, ["_feed_no", "_ord"], name="id", start=1)
    tracks = numbered.select(*TRACK_COLUMNS, "feed")
    quarantine = both.filter(F.col("reason").isNotNull()).select("feed", "file", "position", "reason")
    return tracks, quarantine


def unnumbered_tracks(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The loaded rows without ids, for results that show none: nothing is sorted or stored."""
    loaded = [c for c in TRACK_COLUMNS if c != "id"]
    return typed_tracks(lines, docs).filter(F.col("reason").isNull()).select(*loaded, "feed")


def load_tracks(lines: DataFrame, docs: DataFrame) -> DataFrame:
    return load_tracks_with_feed(lines, docs)[0].select(*TRACK_COLUMNS)


def track_quarantine(lines: DataFrame, docs: DataFrame) -> DataFrame:
    return load_tracks_with_feed(lines, docs)[1]


def infer_track_values_lossy(lines: DataFrame) -> DataFrame:
    """Every field of every closed text-feed record, typed by the lossy rule."""
    recs = kv_records(lines)
    exploded = recs.select("file", "end_line_no", F.explode("fields").alias("key", "value"))
    typed = exploded.select("file", "end_line_no", "key", infer_value_lossy(F.col("value")).alias("t"))
    return typed.select("file", "end_line_no", "key", *[F.col("t")[f].alias(f) for f in INFERRED_FIELDS])


def _by_duration() -> list:
    return [F.col("duration_ms").asc_nulls_first(), F.col("id").asc()]


def _by_tempo() -> list:
    return [F.col("tempo").asc_nulls_first(), F.col("id").asc()]


def shortest_tracks(tracks: DataFrame, k: int = 14) -> DataFrame:
    return top_k(tracks, _by_duration(), k)


def slowest_recent_tracks(tracks: DataFrame, k: int = 19) -> DataFrame:
    return top_k(tracks.filter(F.col("year") > 2015), _by_tempo(), k)


def track_duration_stats(tracks: DataFrame) -> DataFrame:
    return summary(tracks, "duration_ms", ["sum", "min", "max", "avg"])


def tracks_per_genre(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("genre").agg(F.count(F.lit(1)).alias("track_count"))


def track_stats_by_genre(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("genre").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.sum("duration_ms").alias("sum_duration_ms"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def tracks_in_both_feeds(tracks_with_feed: DataFrame) -> DataFrame:
    """(artist, song) pairs loaded from both feeds, with their row count per feed."""
    counts = tracks_with_feed.groupBy("artist", "song").agg(
        F.count_if(F.col("feed") == "text").alias("text_count"),
        F.count_if(F.col("feed") == "json").alias("json_count"),
    )
    return counts.filter((F.col("text_count") > 0) & (F.col("json_count") > 0))


def approx_distinct_artists(tracks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct artists (relative standard error ``rsd``)."""
    return tracks.agg(F.approx_count_distinct("artist", rsd).alias("distinct_artists"))


def approx_track_duration_quantiles(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile from a mergeable quantile sketch; each answer is a
    value of the input within rank error ``1 / accuracy``."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return tracks.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50_duration_ms"), F.col("_q")[1].alias("p90_duration_ms")
    )


def tracks_report_job(spark: SparkSession, lines: DataFrame, docs: DataFrame, out_dir: str) -> DataFrame:
    """Merge both feeds, run the four statements, export steps 1 and 4 as JSON and
    return the labelled report rows."""
    typed = publish(spark, typed_tracks(lines, docs), f"{out_dir}/track_records")
    tracks, quarantine = split_tracks(typed)
    tracks = publish(spark, tracks.select(*TRACK_COLUMNS), f"{out_dir}/tracks")
    publish(spark, quarantine, f"{out_dir}/track_quarantine")
    step1 = shortest_tracks(tracks)
    step4 = slowest_recent_tracks(tracks)
    export_json(step1, f"{out_dir}/exports/shortest_tracks")
    export_json(step4, f"{out_dir}/exports/slowest_recent_tracks")
    report = (
        report_rows(1, step1, _by_duration())
        .unionByName(report_rows(2, track_duration_stats(tracks), [F.lit(1)]))
        .unionByName(report_rows(3, tracks_per_genre(tracks), [F.col("genre").asc_nulls_first()]))
        .unionByName(report_rows(4, step4, _by_tempo()))
    )
    return publish(spark, report, f"{out_dir}/report")


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_T = S.tracks()
_TRACK_COLS = "id, artist, song, duration_ms, year, tempo, genre, explicit, loudness, popularity, danceability"
LOADED_TRACKS_SQL = f"WITH {_T} SELECT {_TRACK_COLS} FROM tracks"
TRACK_QUARANTINE_SQL = f"WITH {_T} SELECT feed, file, position, reason FROM t_all WHERE reason IS NOT NULL"
SHORTEST_TRACKS_SQL = f"WITH {_T} SELECT {_TRACK_COLS} FROM tracks ORDER BY duration_ms NULLS FIRST, id LIMIT 14"
TRACK_DURATION_STATS_SQL = f"""WITH {_T}
SELECT sum(duration_ms)::BIGINT AS sum_duration_ms, min(duration_ms) AS min_duration_ms,
  max(duration_ms) AS max_duration_ms, avg(duration_ms) AS avg_duration_ms FROM tracks"""
TRACKS_PER_GENRE_SQL = f"WITH {_T} SELECT genre, count(*) AS track_count FROM tracks GROUP BY genre"
SLOWEST_RECENT_TRACKS_SQL = f"""WITH {_T}
SELECT {_TRACK_COLS} FROM tracks WHERE year > 2015 ORDER BY tempo NULLS FIRST, id LIMIT 19"""
TRACK_STATS_BY_GENRE_SQL = f"""WITH {_T}
SELECT genre, count(*) AS track_count, sum(duration_ms)::BIGINT AS sum_duration_ms,
  min(duration_ms) AS min_duration_ms, max(duration_ms) AS max_duration_ms, avg(duration_ms) AS avg_duration_ms
FROM tracks GROUP BY genre"""
TRACKS_IN_BOTH_FEEDS_SQL = f"""WITH {_T}
SELECT artist, song, count(*) FILTER (WHERE feed = 'text') AS text_count,
  count(*) FILTER (WHERE feed = 'json') AS json_count
FROM tracks GROUP BY artist, song
HAVING count(*) FILTER (WHERE feed = 'text') > 0 AND count(*) FILTER (WHERE feed = 'json') > 0"""
LOSSY_TRACK_VALUE_TYPES_SQL = f"""WITH {S.kv_records('track_lines', 't')},
typed AS (
  SELECT f.file, f.end_line_no, f.key, f.value, contains(f.value, '.') AS dot,
    CASE WHEN regexp_full_match(f.value, {S.DOTTED_PATTERN}) THEN TRY_CAST(f.value AS DOUBLE) END AS d,
    CASE WHEN regexp_full_match(f.value, '[0-9]+') THEN TRY_CAST(f.value AS BIGINT) END AS i
  FROM t_fields f JOIN t_ends e USING (file, end_line_no)
)
SELECT file, end_line_no, key,
  CASE WHEN dot AND d IS NOT NULL THEN 'double' WHEN dot THEN 'string' WHEN i IS NOT NULL THEN 'long'
       ELSE 'boolean' END AS kind,
  CASE WHEN NOT dot THEN i END AS long_value,
  CASE WHEN dot THEN d END AS double_value,
  CASE WHEN NOT dot AND i IS NULL THEN lower(value) = 'true' END AS bool_value,
  value AS text_value
FROM typed"""
