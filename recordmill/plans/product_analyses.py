"""What the change log did to the catalogue: before and after, stock ledgers, price history
and the health of the busiest product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordmill.functions.text import parse_long, strip
from recordmill.operators.replay import APPLIED, REJECTED, replay_events
from recordmill.operators.summary import top_k
from recordmill.plans import sql_blocks as S
from recordmill.plans.products import product_state_history
from recordmill.sources.changelog import parse_change_log


def catalogue_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Price, stock and availability of every updated or removed product, before and after the replay."""
    later = after.select(
        "id",
        F.col("price").alias("price_after"),
        F.col("quantity").alias("quantity_after"),
        F.col("isAvailable").alias("available_after"),
        "update_count",
        F.lit(True).alias("_kept"),
    )
    both = before.drop("update_count").join(later, "id", "left")
    return both.where("_kept IS NULL OR update_count >= 1").select(
        "id",
        "name",
        F.when(F.col("_kept").isNull(), "removed").otherwise("updated").alias("status"),
        F.col("price").alias("price_before"),
        "price_after",
        F.col("quantity").alias("quantity_before"),
        "quantity_after",
        F.col("isAvailable").alias("available_before"),
        "available_after",
        "update_count",
    )


def product_stock_ledger(products: DataFrame, log: DataFrame) -> DataFrame:
    """Opening and closing stock per product, with the units that came, went and were refused between them.

    Removed products close with the stock they had when they were removed.
    """
    units = parse_long(strip("param"))
    stock = F.col("method").isin("quantity_add", "quantity_sub")
    # Units travel through the replay with a sign in front that tells the method.
    changes = parse_change_log(log).withColumn("rest", F.when(stock, F.concat(F.when(F.col("method") == "quantity_add", "+").otherwise("-"), units.cast("string"))))
    events = replay_events(products.select("id", "name", "price", "quantity", "isAvailable", "update_count"), changes)
    moved = F.substring("rest", 2, 20).try_cast("bigint")
    adds = F.startswith(F.col("rest"), F.lit("+"))
    is_change = F.col("kind") == "change"
    total = lambda which, name: F.coalesce(F.sum(F.when(is_change & which, moved)), F.lit(0)).alias(name)
    refused = ~adds & (F.col("outcome") == REJECTED)
    moves = events.where("id IS NOT NULL").groupBy("id").agg(
        total(adds & (F.col("outcome") == APPLIED), "added_units"),
        total(~adds & (F.col("outcome") == APPLIED), "withdrawn_units"),
        total(refused, "refused_units"),
        F.count_if(is_change & refused).alias("refused_count"),
        F.max(F.when(~is_change, F.col("quantity"))).alias("closing_quantity"),
        F.coalesce(F.bool_or(~is_change & ~F.col("alive")), F.lit(False)).alias("removed"),
    )
    return products.select("id", "name", F.col("quantity").alias("opening_quantity")).join(moves, "id")


def change_outcomes_hot_product(products: DataFrame, log: DataFrame) -> DataFrame:
    """Outcome counts of the loaded product that most changes name; only its own changes are replayed."""
    changes = parse_change_log(log)
    counts = changes.groupBy("name").agg(F.count("*").alias("n")).join(products.select("name"), "name", "left_semi")
    hot = F.broadcast(top_k(counts, [F.col("n").desc(), F.col("name").asc()], 1).select("name"))  # a single row
    events = replay_events(products.join(hot, "name", "left_semi"), changes.join(hot, "name", "left_semi"))
    return events.where("kind = 'change'").groupBy("name", "outcome").agg(F.count("*").alias("line_count"))


def product_price_history_by_day(products: DataFrame, log: DataFrame) -> DataFrame:
    """The last price per product and UTC day of arrival, in log order.

    A day's price is that after the change with the largest seq of all that have arrived by
    then, so late lines never bring back an older price. Days that end with the product
    removed have no row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived") / 86_400_000_000).cast("int"))
    arrivals = log.select("seq", day.alias("day"))
    changed = product_state_history(products, log).select("id", "seq", "price", "alive").join(arrivals, "seq")
    newest = changed.groupBy("id", "day").agg(F.max(F.struct("seq", "price", "alive")).alias("x"))
    so_far = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last = newest.select("id", "day", F.max("x").over(so_far).alias("x")).where("x.alive")
    return last.join(products.select("id", "name"), "id").select("id", "name", "day", F.col("x.price").alias("last_price"))


# DuckDB SQL over the raw tables that states what these jobs return; the tests compare them.
_PR = f"{S.products()},{S.changes()},{S.replay()}"
CATALOGUE_BEFORE_AFTER_SQL = f"""WITH RECURSIVE {_PR}
SELECT p.id, p.name, CASE WHEN r.id IS NULL THEN 'removed' ELSE 'updated' END AS status,
  p.price AS price_before, r.price AS price_after, p.quantity AS quantity_before, r.quantity AS quantity_after,
  p."isAvailable" AS available_before, r."isAvailable" AS available_after, r.update_count
FROM products p LEFT JOIN replayed r ON r.id = p.id WHERE r.id IS NULL OR r.update_count >= 1"""
PRODUCT_STOCK_LEDGER_SQL = f"""WITH RECURSIVE {_PR},
moves AS (
  SELECT s.id, s.outcome, c.method, c.i FROM steps s JOIN c_eval c ON c.seq = s.seq
  WHERE c.method IN ('quantity_add', 'quantity_sub') AND s.outcome IN ('applied', 'rejected')
),
sums AS (
  SELECT id, sum(i) FILTER (method = 'quantity_add') AS added,
    sum(i) FILTER (method = 'quantity_sub' AND outcome = 'applied') AS withdrawn,
    sum(i) FILTER (outcome = 'rejected') AS refused, count(*) FILTER (outcome = 'rejected') AS refused_count
  FROM moves GROUP BY id
)
SELECT p.id, p.name, p.quantity AS opening_quantity, coalesce(m.added, 0)::BIGINT AS added_units,
  coalesce(m.withdrawn, 0)::BIGINT AS withdrawn_units, coalesce(m.refused, 0)::BIGINT AS refused_units,
  coalesce(m.refused_count, 0) AS refused_count, coalesce(l.quantity, CASE WHEN l.id IS NULL THEN p.quantity END) AS closing_quantity,
  coalesce(NOT l.alive, FALSE) AS removed
FROM products p LEFT JOIN sums m ON m.id = p.id LEFT JOIN last_state l ON l.id = p.id"""
CHANGE_OUTCOMES_HOT_PRODUCT_SQL = f"""WITH RECURSIVE {_PR},
hot AS (
  SELECT name FROM changes WHERE name IN (SELECT name FROM products WHERE name IS NOT NULL)
  GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
)
SELECT name, outcome, count(*) AS line_count FROM steps WHERE name IN (SELECT name FROM hot) GROUP BY name, outcome"""
PRODUCT_PRICE_HISTORY_BY_DAY_SQL = f"""WITH RECURSIVE {_PR},
changed AS (
  SELECT s.id, s.name, s.seq, s.price, s.alive, DATE '1970-01-01' + (epoch_us(c.arrived) // 86400000000)::INTEGER AS day
  FROM steps s JOIN product_changes c ON c.seq = s.seq WHERE s.outcome IN ('applied', 'removed')
),
days AS (SELECT id, name, day, max(seq) AS seq FROM changed GROUP BY id, name, day),
newest AS (SELECT id, name, day, max(seq) OVER (PARTITION BY id ORDER BY day) AS seq FROM days)
SELECT n.id, n.name, n.day, c.price AS last_price FROM newest n JOIN changed c ON c.seq = n.seq WHERE c.alive"""
