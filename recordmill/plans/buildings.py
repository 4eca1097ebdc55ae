"""Buildings: key-value text records loaded into a typed table, then reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.infer import INFERRED_FIELDS, infer_value
from recordmill.functions.project import project_once
from recordmill.plans import sql_blocks as S
from recordmill.functions.text import parse_bool_text, parse_long
from recordmill.operators.dedup import first_per_key
from recordmill.operators.summary import summary, top_k
from recordmill.schemas import BUILDING_COLUMNS
from recordmill.sinks.export import export_json, report_rows
from recordmill.sinks.store import publish
from recordmill.sources.keyvalue import kv_records, lacks_keys

INTEGER_FIELDS = ["id", "zipcode", "floors", "year", "prob_price", "views"]
TEXT_FIELDS = ["name", "street", "city"]


def parse_building_records(lines: DataFrame) -> DataFrame:
    """One raw record per closed block: file, end_line_no, fields (text map)."""
    return kv_records(lines).select("file", "end_line_no", "fields")


def infer_building_values(lines: DataFrame) -> DataFrame:
    """Every field of every closed record, typed by the per-value inference rule."""
    recs = kv_records(lines)
    return recs.select("file", "end_line_no", F.explode("fields").alias("key", "value")).select(
        "file", "end_line_no", "key", infer_value(F.col("value")).alias("t")
    ).select("file", "end_line_no", "key", *[F.col("t")[f].alias(f) for f in INFERRED_FIELDS])


def _typed_buildings(records: DataFrame) -> DataFrame:
    """Records with typed columns and a rejection reason (null when loadable)."""
    f = F.col("fields")
    missing = lacks_keys(f, BUILDING_COLUMNS)
    typed = {k: parse_long(f[k]) for k in INTEGER_FIELDS}
    parking = parse_bool_text(f["parking"])
    bad = F.lit(False)
    for k in INTEGER_FIELDS:
        bad = bad | typed[k].isNull()
    bad = bad | parking.isNull()
    reason = F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_value"))
    cols = {
        "id": typed["id"],
        "name": f["name"],
        "street": f["street"],
        "city": f["city"],
        "zipcode": typed["zipcode"],
        "floors": typed["floors"],
        "year": typed["year"],
        "parking": parking,
        "prob_price": typed["prob_price"],
        "views": typed["views"],
    }
    return project_once(
        records, ["file", "end_line_no", "end_line_id"], [reason.alias("reason"), *[c.alias(k) for k, c in cols.items()]]
    )


def typed_buildings(lines: DataFrame) -> DataFrame:
    """Every closed record typed, with file, end_line_no, end_line_id and reason."""
    return _typed_buildings(kv_records(lines))


def load_buildings_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(buildings, quarantine). Among valid records sharing an id, the one with the
    smallest line id loads; the others are quarantined as duplicate_id."""
    return split_typed_buildings(typed_buildings(lines))


def split_typed_buildings(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(buildings, quarantine) from typed records (see :func:`typed_buildings`)."""
    valid = typed.filter(F.col("reason").isNull())
    winners = first_per_key(valid, "id", "end_line_id")
    duplicates = valid.join(winners.select("end_line_id"), "end_line_id", "left_anti").select(
        "file", "end_line_no", F.lit("duplicate_id").alias("reason")
    )
    quarantine = typed.filter(F.col("reason").isNotNull()).select("file", "end_line_no", "reason").unionByName(duplicates)
    return winners.select(*BUILDING_COLUMNS), quarantine


def load_buildings(lines: DataFrame) -> DataFrame:
    return load_buildings_with_quarantine(lines)[0]


def building_quarantine(lines: DataFrame) -> DataFrame:
    return load_buildings_with_quarantine(lines)[1]


def cheapest_buildings(buildings: DataFrame, k: int = 14) -> DataFrame:
    return top_k(buildings, [F.col("prob_price").asc_nulls_first(), F.col("id").asc()], k)


def least_viewed_buildings_after_1800(buildings: DataFrame, k: int = 14) -> DataFrame:
    return top_k(buildings.filter(F.col("year") > 1800), [F.col("views").asc_nulls_first(), F.col("id").asc()], k)


def building_price_stats(buildings: DataFrame) -> DataFrame:
    return summary(buildings, "prob_price", ["sum", "min", "max", "avg"])


def buildings_per_city(buildings: DataFrame) -> DataFrame:
    return buildings.groupBy("city").agg(F.count(F.lit(1)).alias("building_count"))


def building_price_stats_by_city(buildings: DataFrame) -> DataFrame:
    return buildings.groupBy("city").agg(
        F.count(F.lit(1)).alias("building_count"),
        F.sum("prob_price").alias("sum_prob_price"),
        F.min("prob_price").alias("min_prob_price"),
        F.max("prob_price").alias("max_prob_price"),
        F.avg("prob_price").alias("avg_prob_price"),
    )


def buildings_report_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the buildings, run the four statements, export steps 1 and 4 as JSON and
    return the labelled report rows. Outputs go under ``out_dir``; a rerun publishes
    the same contents again."""
    typed = publish(spark, typed_buildings(lines), f"{out_dir}/building_records")
    buildings, quarantine = split_typed_buildings(typed)
    buildings = publish(spark, buildings, f"{out_dir}/buildings")
    publish(spark, quarantine, f"{out_dir}/building_quarantine")
    step1 = cheapest_buildings(buildings)
    step4 = least_viewed_buildings_after_1800(buildings)
    export_json(step1, f"{out_dir}/exports/cheapest_buildings")
    export_json(step4, f"{out_dir}/exports/least_viewed_buildings_after_1800")
    def order_top(key: str) -> list:
        return [F.col(key).asc_nulls_first(), F.col("id").asc()]

    report = (
        report_rows(1, step1, order_top("prob_price"))
        .unionByName(report_rows(2, building_price_stats(buildings), [F.lit(1)]))
        .unionByName(report_rows(3, buildings_per_city(buildings), [F.col("city").asc_nulls_first()]))
        .unionByName(report_rows(4, step4, order_top("views")))
    )
    return publish(spark, report, f"{out_dir}/report")


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_B = S.buildings()
LOADED_BUILDINGS_SQL = f"WITH {_B} SELECT * FROM buildings"
BUILDING_QUARANTINE_SQL = f"""WITH {_B}
SELECT file, end_line_no, reason FROM b_typed WHERE reason IS NOT NULL
UNION ALL
SELECT file, end_line_no, 'duplicate_id' FROM b_ranked WHERE rn > 1"""
BUILDING_VALUE_TYPES_SQL = f"""WITH {S.kv_records('building_lines', 'b')},
typed AS (
  SELECT f.file, f.end_line_no, f.key, f.value,
    CASE WHEN contains(f.value, '.') AND regexp_full_match(f.value, {S.DOTTED_PATTERN})
         THEN TRY_CAST(f.value AS DOUBLE) END AS d,
    lower(f.value) IN ('true', 'false') AS b,
    {S.as_int('f.value')} AS i
  FROM b_fields f JOIN b_ends e USING (file, end_line_no)
)
SELECT file, end_line_no, key,
  CASE WHEN d IS NOT NULL THEN 'double' WHEN b THEN 'boolean' WHEN i IS NOT NULL THEN 'long' ELSE 'string' END AS kind,
  CASE WHEN d IS NULL AND NOT b THEN i END AS long_value,
  d AS double_value,
  CASE WHEN d IS NULL AND b THEN lower(value) = 'true' END AS bool_value,
  value AS text_value
FROM typed"""
CHEAPEST_BUILDINGS_SQL = f"WITH {_B} SELECT * FROM buildings ORDER BY prob_price NULLS FIRST, id LIMIT 14"
BUILDING_PRICE_STATS_SQL = f"""WITH {_B}
SELECT sum(prob_price)::BIGINT AS sum_prob_price, min(prob_price) AS min_prob_price,
  max(prob_price) AS max_prob_price, avg(prob_price) AS avg_prob_price FROM buildings"""
BUILDINGS_PER_CITY_SQL = f"WITH {_B} SELECT city, count(*) AS building_count FROM buildings GROUP BY city"
LEAST_VIEWED_AFTER_1800_SQL = f"""WITH {_B}
SELECT * FROM buildings WHERE year > 1800 ORDER BY views NULLS FIRST, id LIMIT 14"""
BUILDING_PRICE_STATS_BY_CITY_SQL = f"""WITH {_B}
SELECT city, count(*) AS building_count, sum(prob_price)::BIGINT AS sum_prob_price,
  min(prob_price) AS min_prob_price, max(prob_price) AS max_prob_price, avg(prob_price) AS avg_prob_price
FROM buildings GROUP BY city"""
