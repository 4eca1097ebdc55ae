"""Analyses of the merged tracks: one row per song, genres by year, and who features whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordmill.functions.text import strip
from recordmill.plans import sql_blocks as S
from recordmill.schemas import TRACK_COLUMNS

#: A bracket that names guests, up to the next bracket, which must close.
GUESTS = r"(?i)[(\[](?:feat\. |with )([^()\[\]]*)[)\]]"


def consolidate_tracks(tracks: DataFrame) -> DataFrame:
    """One row per artist and song, each value from the first of its tracks that has one."""
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)
    values = [c for c in TRACK_COLUMNS if c not in ("id", "artist", "song")]
    merged = tracks.groupBy("artist", "song").agg(F.min("id").alias("id"), *map(first, values), F.count("*").alias("track_count"))
    return merged.select(*TRACK_COLUMNS, "track_count")


def genre_trends_by_year(tracks: DataFrame) -> DataFrame:
    """How many of a year's tracks have each genre, with genre lists taken apart, and their share."""
    parts = F.transform(F.split(F.coalesce("genre", F.lit("")), ","), lambda x: F.lower(strip(x)))
    genres = F.array_distinct(F.filter(parts, lambda x: ~x.isin("", "set()")))
    # A null beside the genres counts every track once, so one pass gives the totals too.
    counted = tracks.select("year", F.explode(F.array_append(genres, F.lit(None).cast("string"))).alias("genre"))
    counted = counted.groupBy("year", "genre").agg(F.count("*").alias("track_count"))
    of_year = F.max(F.when(F.col("genre").isNull(), F.col("track_count"))).over(Window.partitionBy("year"))
    return counted.withColumn("share", F.col("track_count") / of_year).where("genre IS NOT NULL")


def artist_collaborations(tracks: DataFrame) -> DataFrame:
    """Artists and the guests that their song titles name, with the number of songs and their years."""
    named = F.flatten(F.transform(F.regexp_extract_all("song", F.lit(GUESTS), 1), lambda x: F.split(x, "[,&]")))
    guests = tracks.select("artist", "song", "year", F.explode(F.transform(named, strip)).alias("guest")).where("guest <> ''")
    songs = guests.groupBy("artist", "guest", "song").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    return songs.groupBy("artist", "guest").agg(
        F.count("*").alias("song_count"), F.min("first").alias("first_year"), F.max("last").alias("last_year")
    )


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_T = S.tracks()
_FIRST = ", ".join(f"arg_min({c}, id) FILTER ({c} IS NOT NULL) AS {c}" for c in TRACK_COLUMNS[3:])
CONSOLIDATED_TRACKS_SQL = f"""WITH {_T}
SELECT min(id) AS id, artist, song, {_FIRST}, count(*) AS track_count FROM tracks GROUP BY artist, song"""
GENRE_TRENDS_BY_YEAR_SQL = f"""WITH {_T},
parts AS (SELECT id, year, unnest(string_split(genre, ',')) AS part FROM tracks),
genres AS (SELECT DISTINCT id, year, lower({S.strip('part')}) AS genre FROM parts),
totals AS (SELECT year, count(*) AS n FROM tracks GROUP BY year)
SELECT g.year, g.genre, count(*) AS track_count, count(*) / any_value(t.n) AS share
FROM genres g JOIN totals t ON t.year IS NOT DISTINCT FROM g.year
WHERE g.genre NOT IN ('', 'set()') GROUP BY g.year, g.genre"""
ARTIST_COLLABORATIONS_SQL = rf"""WITH {_T},
places AS (
  SELECT artist, song, year, unnest(regexp_extract_all(song, '(?i)[(\[](?:feat\. |with )([^()\[\]]*)[)\]]', 1)) AS place FROM tracks
),
guests AS (SELECT artist, song, year, unnest(regexp_split_to_array(place, '[,&]')) AS part FROM places),
named AS (SELECT artist, song, year, {S.strip('part')} AS guest FROM guests)
SELECT artist, guest, count(DISTINCT song) AS song_count, min(year) AS first_year, max(year) AS last_year
FROM named WHERE guest <> '' GROUP BY artist, guest"""
