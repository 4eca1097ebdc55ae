"""Products: the catalogue loaded with defaults and first-name-wins deduplication,
the guarded change-log replay, its audits and the four product analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.project import project_once
from recordmill.operators.numbering import dense_number, suffix_min
from recordmill.operators.replay import APPLIED, REMOVED, SKIPPED, replay, replay_events
from recordmill.operators.summary import top_k
from recordmill.plans import sql_blocks as S
from recordmill.schemas import PRODUCT_COLUMNS
from recordmill.sinks.export import report_rows
from recordmill.sinks.store import publish
from recordmill.sources import jsondocs as J
from recordmill.sources.changelog import parse_change_log, split_change_lines

# Defaults for keys absent from a catalogue record (an explicit JSON null stays null).
PRODUCT_DEFAULTS = {
    "name": None,
    "price": 0.0,
    "quantity": 0,
    "category": "Unknown",
    "fromCity": "Unknown",
    "isAvailable": True,
    "views": 0,
}
_TYPES = {
    "name": "string",
    "price": "double",
    "quantity": "bigint",
    "category": "string",
    "fromCity": "string",
    "isAvailable": "boolean",
    "views": "bigint",
}


def _field(key: str) -> tuple[Column, Column]:
    """(value, well_typed) of one catalogue field, with its default when absent."""
    kind, found = _TYPES[key], J.Member(key)
    ok = {"string": found.is_string, "double": found.is_number, "bigint": found.is_integer, "boolean": found.is_boolean}[kind]
    default = F.lit(PRODUCT_DEFAULTS[key]).cast(kind)
    value = F.when(~found.present, default).when(~found.is_null, found.cast(kind))
    return value, ~found.present | found.is_null | ok


def catalogue_records(docs: DataFrame) -> DataFrame:
    """Every catalogue doc typed: seq, file, pos, the seven fields and ``reason``
    (null for a well-formed doc, else ``not_object`` or ``bad_value``)."""
    cols = []
    good = F.lit(True)
    for key in _TYPES:
        value, ok = _field(key)
        cols.append(value.alias(key))
        good = good & ok
    reason = F.when(~F.col("is_object"), F.lit("not_object")).when(~good, F.lit("bad_value"))
    place = ["seq", "file", "pos"]
    members = J.read_members(docs, place, list(_TYPES))
    judged = project_once(members, members.columns, [reason.alias("reason")])
    return project_once(judged, [*place, "reason"], cols).select(*place, *_TYPES, "reason")


def _split_by_name(records: DataFrame) -> DataFrame:
    """Well-formed records with ``kept_seq``: the smallest seq holding the same
    non-null name (null for null names, which are all kept)."""
    good = records.filter(F.col("reason").isNull())
    # Partial aggregation reduces a name repeated throughout the catalogue on the mappers.
    firsts = good.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("seq").alias("kept_seq"))
    return good.join(firsts, "name", "left")


def load_products_with_audits(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products, quarantine, name_conflicts).

    ``products`` keeps, per non-null name, the doc with the smallest seq, plus every
    null-name doc; ids number them 1, 2, 3, ... in seq order; update_count is 0.
    """
    return split_catalogue(catalogue_records(docs))


def split_catalogue(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products, quarantine, name_conflicts) from :func:`catalogue_records` rows."""
    marked = _split_by_name(records)
    kept = marked.filter(F.col("kept_seq").isNull() | (F.col("seq") == F.col("kept_seq")))
    numbered = dense_number(kept, ["seq"], name="id", start=1)
    products = numbered.select(
        "id", *[c for c in PRODUCT_COLUMNS if c not in ("id", "update_count")], F.lit(0).cast("bigint").alias("update_count")
    )
    quarantine = records.filter(F.col("reason").isNotNull()).select("seq", "file", "pos", "reason")
    conflicts = marked.filter(F.col("seq") > F.col("kept_seq")).select("seq", "name", "kept_seq")
    return products, quarantine, conflicts


def load_products(docs: DataFrame) -> DataFrame:
    return load_products_with_audits(docs)[0]


def product_name_conflicts(docs: DataFrame) -> DataFrame:
    return load_products_with_audits(docs)[2]


def replay_product_changes(products: DataFrame, log: DataFrame) -> DataFrame:
    """Products after applying the parsed change log in seq order."""
    return replay(products, parse_change_log(log))


def change_outcomes(products: DataFrame, log: DataFrame) -> DataFrame:
    """One row per log line: seq and outcome (applied, rejected, removed, skipped)."""
    lines = split_change_lines(log)
    malformed = lines.filter(F.col("field_count") != 3).select("seq", F.lit(SKIPPED).alias("outcome"))
    events = replay_events(products, parse_change_log(log)).filter(F.col("kind") == "change")
    return events.select("seq", "outcome").unionByName(malformed)


def product_state_history(products: DataFrame, log: DataFrame) -> DataFrame:
    """Each applied or removing change with the product's values right after it."""
    events = replay_events(products, parse_change_log(log))
    return events.filter(F.col("outcome").isin(APPLIED, REMOVED)).select(
        "seq", "id", "price", "quantity", "isAvailable", "update_count", "alive"
    )


def product_state_at_seq(products: DataFrame, log: DataFrame, as_of_seq: int) -> DataFrame:
    """Products after the changes with seq at most ``as_of_seq``; the filter on
    ``seq`` reaches the log's file scan."""
    return replay_product_changes(products, log.filter(F.col("seq") <= F.lit(as_of_seq)))


def unknown_change_targets(products: DataFrame, log: DataFrame) -> DataFrame:
    """Change names that equal no loaded product name, with their change counts."""
    per_name = parse_change_log(log).groupBy("name").agg(F.count(F.lit(1)).alias("change_count"))
    names = products.filter(F.col("name").isNotNull()).select("name")
    return per_name.join(names, "name", "left_anti")


def busiest_change_targets(log: DataFrame, k: int = 20) -> DataFrame:
    per_name = parse_change_log(log).groupBy("name").agg(F.count(F.lit(1)).alias("change_count"))
    return top_k(per_name, [F.col("change_count").desc(), F.col("name").asc()], k)


def approx_heavy_change_targets(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Names receiving at least ``share`` of all changes, with their counts.

    Counting is exact and distributed: each mapper pre-aggregates its names, so the
    shuffle moves one row per name per partition; the global total is one number.
    The threshold is applied with a join to the one-row total, never on the driver.
    """
    changes = parse_change_log(log)
    per_name = changes.groupBy("name").agg(F.count(F.lit(1)).alias("est_count"))
    total = changes.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.join(F.broadcast(total), F.col("est_count") >= F.col("_n") * F.lit(share))
        .select("name", "est_count")
    )


def late_change_lines(log: DataFrame) -> DataFrame:
    """Lines with a strictly earlier ``arrived`` somewhere later in the log."""
    with_min = suffix_min(log.select("seq", "arrived"), "seq", "arrived", "_later_min")
    return with_min.filter(F.col("_later_min") < F.col("arrived")).select(
        "seq", "arrived", (F.unix_micros("arrived") - F.unix_micros("_later_min")).alias("lag_us")
    )


def change_outcome_summary(products: DataFrame, log: DataFrame) -> DataFrame:
    """Line counts per (method, outcome); method is null for malformed lines."""
    changes = parse_change_log(log).withColumn("rest", F.col("method"))
    events = replay_events(products, changes).filter(F.col("kind") == "change").select(F.col("rest").alias("method"), "outcome")
    malformed = split_change_lines(log).filter(F.col("field_count") != 3)
    lines = events.unionByName(malformed.select(F.lit(None).cast("string").alias("method"), F.lit(SKIPPED).alias("outcome")))
    return lines.groupBy("method", "outcome").agg(F.count(F.lit(1)).alias("line_count"))


def most_updated_products(products: DataFrame, k: int = 10) -> DataFrame:
    return top_k(products, _most_updated_order(), k).select("name", "update_count")


def _most_updated_order() -> list:
    return [F.col("update_count").desc(), F.col("id").asc()]


def price_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.sum("price").alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("product_count"),
    )


def stock_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.sum("quantity").alias("total_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.avg("quantity").alias("avg_quantity"),
        F.count(F.lit(1)).alias("product_count"),
    )


def _cheap_cosmetics_order() -> list:
    return [F.col("price").desc(), F.col("id").asc()]


def top_cheap_cosmetics(products: DataFrame, k: int = 5) -> DataFrame:
    cosmetics = products.filter((F.col("category") == "cosmetics") & (F.col("price") < 50))
    return top_k(cosmetics, _cheap_cosmetics_order(), k).select("name", "price")


def products_report_job(spark: SparkSession, docs: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    """Load the catalogue, replay the log once and run the four analyses.

    The loaded and the replayed tables are separate snapshots, so the loaded table
    is never changed, and a rerun over the same output folder replays the whole log
    from it again. An empty catalogue produces no report rows.
    """
    if docs.isEmpty():
        return spark.createDataFrame([], "step bigint, row_no bigint, row string")
    records = publish(spark, catalogue_records(docs), f"{out_dir}/catalogue_records")
    products, quarantine, conflicts = split_catalogue(records)
    loaded = publish(spark, products, f"{out_dir}/products")
    publish(spark, quarantine, f"{out_dir}/product_quarantine")
    publish(spark, conflicts, f"{out_dir}/product_name_conflicts")
    replayed = publish(spark, replay_product_changes(loaded, log), f"{out_dir}/products_replayed")
    desc_cat = [F.col("category").asc_nulls_first()]
    one = top_k(replayed, _most_updated_order(), 10)
    four = top_k(
        replayed.filter((F.col("category") == "cosmetics") & (F.col("price") < 50)), _cheap_cosmetics_order(), 5
    )
    report = (
        report_rows(1, one, _most_updated_order(), columns=["name", "update_count"])
        .unionByName(report_rows(2, price_by_category(replayed), desc_cat))
        .unionByName(report_rows(3, stock_by_category(replayed), desc_cat))
        .unionByName(report_rows(4, four, _cheap_cosmetics_order(), columns=["name", "price"]))
    )
    return publish(spark, report, f"{out_dir}/report")


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_P = S.products()
_PR = f"{_P},{S.changes()},{S.replay()}"
LOADED_PRODUCTS_SQL = f"WITH {_P} SELECT * FROM products"
PRODUCT_NAME_CONFLICTS_SQL = f"WITH {_P} SELECT seq, name, kept_seq FROM p_marked WHERE seq > kept_seq"
CHANGE_LOG_SQL = f"WITH {S.changes()} SELECT * FROM changes"
REPLAYED_PRODUCTS_SQL = f"WITH RECURSIVE {_PR} SELECT * FROM replayed"
CHANGE_OUTCOMES_SQL = f"""WITH RECURSIVE {_PR}
SELECT c.seq, coalesce(s.outcome, 'skipped') AS outcome
FROM c_split c LEFT JOIN steps s ON s.seq = c.seq"""
PRODUCT_STATE_HISTORY_SQL = f"""WITH RECURSIVE {_PR}
SELECT seq, id, price, quantity, "isAvailable", update_count, alive FROM steps
WHERE outcome IN ('applied', 'removed')"""
UNKNOWN_CHANGE_TARGETS_SQL = f"""WITH {_P},{S.changes()}
SELECT name, count(*) AS change_count FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.name = c.name) GROUP BY name"""
BUSIEST_CHANGE_TARGETS_SQL = f"""WITH {S.changes()}
SELECT name, count(*) AS change_count FROM changes GROUP BY name ORDER BY change_count DESC, name LIMIT 20"""
MOST_UPDATED_PRODUCTS_SQL = f"""WITH RECURSIVE {_PR}
SELECT name, update_count FROM replayed ORDER BY update_count DESC, id LIMIT 10"""
PRICE_BY_CATEGORY_SQL = f"""WITH RECURSIVE {_PR}
SELECT category, sum(price) AS total, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
  count(*) AS product_count FROM replayed GROUP BY category"""
STOCK_BY_CATEGORY_SQL = f"""WITH RECURSIVE {_PR}
SELECT category, sum(quantity)::BIGINT AS total_quantity, min(quantity) AS min_quantity,
  max(quantity) AS max_quantity, avg(quantity) AS avg_quantity, count(*) AS product_count
FROM replayed GROUP BY category"""
TOP_CHEAP_COSMETICS_SQL = f"""WITH RECURSIVE {_PR}
SELECT name, price FROM replayed WHERE category = 'cosmetics' AND price < 50 ORDER BY price DESC, id LIMIT 5"""
LATE_CHANGE_LINES_SQL = """WITH later AS (
  SELECT seq, arrived, min(arrived) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS m
  FROM product_changes
)
SELECT seq, arrived, (epoch_us(arrived) - epoch_us(m))::BIGINT AS lag_us FROM later WHERE m < arrived"""
CHANGE_OUTCOME_SUMMARY_SQL = f"""WITH RECURSIVE {_PR}
SELECT CASE WHEN len(c.parts) = 3 THEN c.parts[2] END AS method, coalesce(s.outcome, 'skipped') AS outcome,
  count(*) AS line_count
FROM c_split c LEFT JOIN steps s ON s.seq = c.seq GROUP BY ALL"""
