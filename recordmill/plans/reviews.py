"""Reviews: pickled review records loaded with ids in load order, joined to the
buildings by name, and the three review statements plus per-city figures.

A review pairs with every building of exactly the same name. City figures are
computed from reviews pre-aggregated per name (counts and sums), joined to one row
per building, then summed per city: the result equals aggregating the review and
building pairs, without materialising the pairs or sending a popular name's reviews
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.operators.numbering import dense_number
from recordmill.operators.summary import top_k
from recordmill.plans import sql_blocks as S
from recordmill.schemas import REVIEW_COLUMNS
from recordmill.sinks.export import report_rows
from recordmill.sinks.store import TableSetStore, publish

SCORES = ["convenience", "functionality", "rating", "security"]


def load_reviews_with_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reviews, quarantine): rows with a name load, numbered 1, 2, 3, ... by seq;
    rows with a null name go to the quarantine."""
    good = rows.filter(F.col("name").isNotNull())
    numbered = dense_number(good, ["seq"], name="id", start=1)
    reviews = numbered.select(*REVIEW_COLUMNS)
    quarantine = rows.filter(F.col("name").isNull()).select("seq", "file", "pos", F.lit("null_name").alias("reason"))
    return reviews, quarantine


def load_reviews(rows: DataFrame) -> DataFrame:
    return load_reviews_with_quarantine(rows)[0]


def review_orphans(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    names = buildings.select("name").distinct()
    return reviews.join(names, "name", "left_anti").select("id", "name")


def _per_name(reviews: DataFrame) -> DataFrame:
    """One row per review name: review count, and sum and count of each score."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in SCORES:
        aggs += [F.sum(s).alias(f"sum_{s}"), F.count(s).alias(f"cnt_{s}")]
    return reviews.groupBy("name").agg(*aggs)


def _city_pairs(per_name: DataFrame, buildings: DataFrame) -> DataFrame:
    """Name aggregates repeated for every building of that name, with its city."""
    return per_name.join(buildings.select("name", "city"), "name", "inner")


def _mean(s: str):
    return (F.sum(f"sum_{s}") / F.sum(f"cnt_{s}")).cast("double")


def review_scores_by_city(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    pairs = _city_pairs(_per_name(reviews), buildings)
    return pairs.groupBy("city").agg(
        F.sum("n").cast("bigint").alias("review_count"),
        *[_mean(s).alias(f"avg_{s}") for s in SCORES],
    )


def avg_convenience_all_cities(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    pairs = _city_pairs(_per_name(reviews), buildings)
    return pairs.groupBy("city").agg(
        _mean("convenience").alias("avg_convenience"), F.sum("n").cast("bigint").alias("review_count")
    )


def avg_convenience_by_city(reviews: DataFrame, buildings: DataFrame, k: int = 10) -> DataFrame:
    """Mean convenience of the first ``k`` cities in code-point order."""
    per_city = avg_convenience_all_cities(reviews, buildings).select("city", "avg_convenience")
    return top_k(per_city, [F.col("city").asc()], k)


def high_security_counts_all_cities(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    per_name = reviews.filter(F.col("security") > 4).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return (
        _city_pairs(per_name, buildings)
        .groupBy("city")
        .agg(F.sum("n").cast("bigint").alias("count_high_security"))
    )


def high_security_reviews_by_city(reviews: DataFrame, buildings: DataFrame, k: int = 10) -> DataFrame:
    return top_k(high_security_counts_all_cities(reviews, buildings), [F.col("city").asc()], k)


def _high_rated_order() -> list:
    return [F.col("_review_id").asc(), F.col("_building_id").asc()]


def high_rated_pairs(reviews: DataFrame, buildings: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` (review, building) pairs rated above 3, by review id then
    building id, with the ids kept for ordering."""
    r = reviews.filter(F.col("rating") > 3).select(F.col("id").alias("_review_id"), "name", "rating")
    b = buildings.select(F.col("id").alias("_building_id"), "name", "street", "city")
    # Each review with a building gives at least one pair, so the first k of them are enough.
    first = top_k(r.join(b.select("name"), "name", "left_semi"), [F.col("_review_id").asc()], k)
    return top_k(b.join(F.broadcast(first), "name", "inner").select("name", "_review_id", "rating", "_building_id", "street", "city"), _high_rated_order(), k)


def high_rated_reviews_with_address(reviews: DataFrame, buildings: DataFrame, k: int = 10) -> DataFrame:
    return high_rated_pairs(reviews, buildings, k).select("name", "rating", "street", "city")


def reviews_per_building_name(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every distinct building name with its review count and mean rating."""
    per_name = reviews.groupBy("name").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )
    names = buildings.select("name").distinct()
    return names.join(per_name, "name", "left").select(
        "name", F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"), "avg_rating"
    )


def review_scores_by_building(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Review count and mean scores for every loaded building (by id), through the
    exact building name; buildings without reviews have count 0 and null means.

    Shows which buildings drive a city's figures. Reviews are reduced to one row per
    name before the join, so a popular name costs one row per building.
    """
    per_name = _per_name(reviews)
    joined = buildings.select("id", "name", "city").join(per_name, "name", "left")
    return joined.select(
        F.col("id").alias("building_id"),
        "name",
        "city",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("review_count"),
        *[(F.col(f"sum_{s}") / F.col(f"cnt_{s}")).cast("double").alias(f"avg_{s}") for s in SCORES],
    )


def reviews_report_job(spark: SparkSession, rows: DataFrame, buildings: DataFrame, out_dir: str) -> DataFrame:
    """Load reviews beside the stored buildings, write the table, quarantine and
    orphan audit, and return the three statements as labelled report rows."""
    reviews, quarantine = load_reviews_with_quarantine(rows)
    reviews = publish(spark, reviews, f"{out_dir}/reviews")
    publish(spark, quarantine, f"{out_dir}/review_quarantine")
    publish(spark, review_orphans(reviews, buildings), f"{out_dir}/audit/review_orphans")
    city = [F.col("city").asc()]
    report = (
        report_rows(1, high_rated_pairs(reviews, buildings), _high_rated_order(), columns=["name", "rating", "street", "city"])
        .unionByName(report_rows(2, avg_convenience_by_city(reviews, buildings), city))
        .unionByName(report_rows(3, high_security_reviews_by_city(reviews, buildings), city))
    )
    return publish(spark, report, f"{out_dir}/report")


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_RB = f"{S.buildings()},{S.reviews()}"
_PAIRS = "loaded_reviews r JOIN buildings b ON b.name = r.name"
LOADED_REVIEWS_SQL = f"WITH {S.reviews()} SELECT * FROM loaded_reviews"
REVIEW_ORPHANS_SQL = f"""WITH {_RB}
SELECT id, name FROM loaded_reviews r WHERE NOT EXISTS (SELECT 1 FROM buildings b WHERE b.name = r.name)"""
HIGH_RATED_REVIEWS_SQL = f"""WITH {_RB}
SELECT r.name, r.rating, b.street, b.city FROM {_PAIRS} WHERE r.rating > 3 ORDER BY r.id, b.id LIMIT 10"""
AVG_CONVENIENCE_FIRST_CITIES_SQL = f"""WITH {_RB}
SELECT b.city, avg(r.convenience) AS avg_convenience FROM {_PAIRS} GROUP BY b.city ORDER BY b.city LIMIT 10"""
HIGH_SECURITY_FIRST_CITIES_SQL = f"""WITH {_RB}
SELECT b.city, count(*) AS count_high_security FROM {_PAIRS} WHERE r.security > 4
GROUP BY b.city ORDER BY b.city LIMIT 10"""
AVG_CONVENIENCE_ALL_CITIES_SQL = f"""WITH {_RB}
SELECT b.city, avg(r.convenience) AS avg_convenience, count(*) AS review_count FROM {_PAIRS} GROUP BY b.city"""
HIGH_SECURITY_ALL_CITIES_SQL = f"""WITH {_RB}
SELECT b.city, count(*) AS count_high_security FROM {_PAIRS} WHERE r.security > 4 GROUP BY b.city"""
REVIEWS_PER_BUILDING_NAME_SQL = f"""WITH {_RB}
SELECT n.name, count(r.id) AS review_count, avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT name FROM buildings) n LEFT JOIN loaded_reviews r ON r.name = n.name GROUP BY n.name"""
REVIEW_SCORES_BY_CITY_SQL = f"""WITH {_RB}
SELECT b.city, count(*) AS review_count, avg(r.convenience) AS avg_convenience,
  avg(r.functionality) AS avg_functionality, avg(r.rating) AS avg_rating, avg(r.security) AS avg_security
FROM {_PAIRS} GROUP BY b.city"""


def append_review_files(spark: SparkSession, root: str, batch_rows: DataFrame) -> DataFrame:
    """Append one batch of review files to the table stored under ``root``.

    Files already recorded as loaded are skipped. Rows with a name get ids after the
    largest stored id, in seq order; null-name rows go to ``review_quarantine``. One
    commit file publishes both tables' new rows with every loaded file and the largest
    id, so a batch retried after a stop loads nothing twice into either table.
    """
    store = TableSetStore(spark, root)
    meta = store.meta() or {"files": [], "max_id": 0}
    loaded = set(meta["files"])
    files = [r[0] for r in batch_rows.select("file").distinct().collect()]
    todo = sorted(f for f in files if f not in loaded)
    if not todo:
        return store.read_parts("reviews")
    fresh = batch_rows.filter(F.col("file").isin(todo))
    good = fresh.filter(F.col("name").isNotNull())
    numbered = dense_number(good, ["seq"], name="_n", start=1)
    part = numbered.select((F.lit(meta["max_id"]) + F.col("_n")).alias("id"), *REVIEW_COLUMNS[1:])
    quarantine = fresh.filter(F.col("name").isNull()).select("seq", "file", "pos", F.lit("null_name").alias("reason"))
    added = good.count()
    progress = {"files": sorted(loaded | set(todo)), "max_id": meta["max_id"] + added}
    store.commit_tables({"reviews": part, "review_quarantine": quarantine}, progress)
    return store.read_parts("reviews")


REVIEW_SCORES_BY_BUILDING_SQL = f"""WITH {_RB}
SELECT b.id AS building_id, b.name, b.city, count(r.id) AS review_count, avg(r.convenience) AS avg_convenience,
  avg(r.functionality) AS avg_functionality, avg(r.rating) AS avg_rating, avg(r.security) AS avg_security
FROM buildings b LEFT JOIN loaded_reviews r ON r.name = b.name GROUP BY b.id, b.name, b.city"""
