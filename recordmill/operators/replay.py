"""Guarded replay of an ordered change log onto keyed product rows.

Each change ``(seq, name, method, param)`` targets the live product with that name and
may depend on every earlier change of that product (a stock decrease is refused if
it would go below zero, so later results depend on which earlier changes were
accepted). Products are independent of each other, so the log is shuffled by name
and every partition is sorted by ``(name, seq)``; a scan over the sorted partition
then carries one product's state from change to change.

The scan streams: it holds one product's state, never a product's whole history, so
a product that receives a large share of the log costs time in its task but no
memory. It emits one event per change (its outcome and the state right after it)
and one final row per product.

Stock, price and availability never look at each other; only a removal ends all three.
Where only the final rows count, each of them is therefore replayed by itself, so the
changes of one product spread over several tasks.

Rules, with ``i`` the parameter as an integer (optional sign and ASCII digits) and
``d`` as a decimal number or nan, both ignoring surrounding spaces:

* ``quantity_add``: quantity + i, no guard.
* ``quantity_sub``: quantity - i, rejected if below 0.
* ``price_percent``: price * (1 + d), rejected if below 0 or NaN.
* ``price_abs``: price + d, rejected if below 0 or NaN.
* ``available``: isAvailable becomes ``param == "True"`` exactly.
* ``remove``: the product is deleted; later changes miss it.

Unknown targets and methods, unparsable parameters, null operands and integer
overflow skip a change. Every applied change except ``remove`` adds 1 to
``update_count``.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordmill.session import ship_package

APPLIED = "applied"
REJECTED = "rejected"
REMOVED = "removed"
SKIPPED = "skipped"

STATE_COLUMNS = ["id", "price", "quantity", "isAvailable", "update_count"]

EVENT_SCHEMA = (
    "kind string, seq bigint, name string, id bigint, price double, quantity bigint, "
    "isAvailable boolean, update_count bigint, alive boolean, outcome string, rest string"
)

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_NAN = re.compile(r"[+-]?nan", re.IGNORECASE)
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


@functools.lru_cache(maxsize=4096)
def _as_int(param: str | None) -> int | None:
    if param is None:
        return None
    p = param.strip()
    if not _INT.fullmatch(p):
        return None
    if len(p.lstrip("+-0")) > 19:  # beyond 64 bits, and int() refuses very long texts
        return None
    v = int(p)
    return v if _LONG_MIN <= v <= _LONG_MAX else None


@functools.lru_cache(maxsize=4096)
def _as_float(param: str | None) -> float | None:
    if param is None:
        return None
    p = param.strip()
    if _NAN.fullmatch(p):
        return float("nan")
    if not _DEC.fullmatch(p):
        return None
    return float(p)


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA


def apply_change(state: dict, method: str, param: str | None) -> str:
    """Apply one change to a live product's ``state`` in place; return the outcome."""
    if method == "quantity_add" or method == "quantity_sub":
        i = _as_int(param)
        q = state["quantity"]
        if i is None or q is None:
            return SKIPPED
        new = q + i if method == "quantity_add" else q - i
        if not (_LONG_MIN <= new <= _LONG_MAX):
            return SKIPPED
        if method == "quantity_sub" and new < 0:
            return REJECTED
        state["quantity"] = new
    elif method == "price_percent" or method == "price_abs":
        d = _as_float(param)
        p = state["price"]
        if d is None or p is None:
            return SKIPPED
        new = p * (1.0 + d) if method == "price_percent" else p + d
        if math.isnan(new) or new < 0:
            return REJECTED
        state["price"] = new
    elif method == "available":
        state["isAvailable"] = param == "True"
    elif method == "remove":
        state["alive"] = False
        return REMOVED
    else:
        return SKIPPED
    state["update_count"] += 1
    return APPLIED


def _clean(v):
    return None if _is_null(v) else v


def _scan(batches: Iterator[pd.DataFrame], with_changes: bool = True) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by (name, kind, seq): a product row (kind 0) opens a name,
    its changes (kind 1) follow. Emits final product states, and change events if
    wanted; a product without a name cannot be targeted and is emitted as it is."""
    current = None
    state = None
    out_cols = ["kind", "seq", "name", "id", "price", "quantity", "isAvailable", "update_count", "alive",
                "outcome", "rest"]

    def final_row(st):
        return ("final", None, st["name"], st["id"], st["price"], st["quantity"], st["isAvailable"],
                st["update_count"], st["alive"], None, st["rest"])

    def frame(rows):
        columns = list(zip(*rows))
        out = pd.DataFrame({
            "kind": pd.Series(columns[0], dtype="object"),
            "seq": pd.array(columns[1], dtype="Int64"),
            "name": pd.Series(columns[2], dtype="object"),
            "id": pd.array(columns[3], dtype="Int64"),
            # Arrow writes NaN in a float column as null, which is what a null price is.
            "price": pd.array([float("nan") if v is None else v for v in columns[4]], dtype="float64"),
            "quantity": pd.array(columns[5], dtype="Int64"),
            "isAvailable": pd.array(columns[6], dtype="boolean"),
            "update_count": pd.array(columns[7], dtype="Int64"),
            "alive": pd.array(columns[8], dtype="boolean"),
            "outcome": pd.Series(columns[9], dtype="object"),
            "rest": pd.Series(columns[10], dtype="object"),
        })
        return out[out_cols]

    for batch in batches:
        rows = []
        cols = [batch[c].tolist() for c in ("name", "kind", "seq", "id", "price", "quantity", "quantity_null",
                                             "isAvailable", "update_count", "method", "param", "rest")]
        for name, kind, seq, pid, price, qty, qty_null, avail, count, method, param, rest in zip(*cols):
            if kind == 0:
                product = {
                    "name": name,
                    "id": int(pid),
                    "price": _clean(price),
                    "quantity": None if qty_null else int(qty),
                    "isAvailable": None if _is_null(avail) else bool(avail),
                    "update_count": int(count),
                    "alive": True,
                    "rest": rest,
                }
                if name is None:
                    rows.append(final_row(product))
                    continue
            if name != current or kind == 0:
                if state is not None:
                    rows.append(final_row(state))
                current = name
                state = None
            if kind == 0:
                state = product
                continue
            if not with_changes:
                if state is not None and state["alive"]:
                    apply_change(state, method, _clean(param))
                continue
            if state is None or not state["alive"]:
                rows.append(("change", int(seq), name, None, None, None, None, None, None, SKIPPED, rest))
                continue
            outcome = apply_change(state, method, _clean(param))
            rows.append(("change", int(seq), name, state["id"], state["price"], state["quantity"],
                         state["isAvailable"], state["update_count"], state["alive"], outcome, rest))
        if rows:
            yield frame(rows)
    if state is not None:
        yield frame([final_row(state)])


def _scan_rows(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products and changes in one layout, as the scan reads them."""
    ship_package(products.sparkSession)
    others = [c for c in products.columns if c not in STATE_COLUMNS and c != "name"]
    rest = F.to_json(F.struct(*[F.col(c) for c in others]), {"ignoreNullFields": "false"}) if others else F.lit("{}")
    prod = products.select(
        "name",
        F.lit(0).alias("kind"),
        F.lit(-1).cast("bigint").alias("seq"),
        F.col("id").cast("bigint").alias("id"),
        F.col("price").cast("double").alias("price"),
        # Integers travel without nulls so that they are not widened to floats.
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("quantity"),
        F.col("quantity").isNull().alias("quantity_null"),
        F.col("isAvailable").cast("boolean").alias("isAvailable"),
        F.coalesce(F.col("update_count").cast("bigint"), F.lit(0)).alias("update_count"),
        F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("string").alias("param"),
        rest.alias("rest"),
    )
    chg = changes.select(
        "name",
        F.lit(1).alias("kind"),
        F.col("seq").cast("bigint"),
        F.lit(0).cast("bigint").alias("id"),
        F.lit(None).cast("double").alias("price"),
        F.lit(0).cast("bigint").alias("quantity"),
        F.lit(True).alias("quantity_null"),
        F.lit(None).cast("boolean").alias("isAvailable"),
        F.lit(0).cast("bigint").alias("update_count"),
        "method",
        "param",
        (F.col("rest") if "rest" in changes.columns else F.lit(None)).cast("string").alias("rest"),
    )
    return prod.unionByName(chg)


def replay_events(products: DataFrame, changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Change events and final states of replaying ``changes`` onto ``products``.

    ``products`` has ``id, name, price, quantity, isAvailable, update_count`` and
    any other columns, which travel through the scan unchanged as JSON text in
    ``rest``. Products with a null name cannot be targeted and are returned as
    they are. ``changes`` has ``seq, name, method, param`` and may have a text ``rest``,
    which comes back with each change. Returns rows of
    :data:`EVENT_SCHEMA`: ``kind = 'change'`` per change (its outcome and the
    product's state right after it) and ``kind = 'final'`` per product.
    """
    both = _scan_rows(products, changes)
    # Hash repartitioning keeps every name in one partition (adaptive execution may
    # merge small partitions but never splits one, unlike a rebalance), which the
    # sequential rules require.
    shuffled = both.repartition(partitions, "name") if partitions else both.repartition("name")
    return shuffled.sortWithinPartitions("name", "kind", "seq").mapInPandas(_scan, EVENT_SCHEMA)


def _finals_by_part(products: DataFrame, changes: DataFrame, partitions: int | None) -> DataFrame:
    """Final rows of named products, whose stock, price and availability are replayed apart."""
    stock, price, available = range(3)
    part = (
        F.when((F.col("kind") == 0) | (F.col("method") == "remove"), F.array(*map(F.lit, (stock, price, available))))
        .when(F.col("method").isin("quantity_add", "quantity_sub"), F.array(F.lit(stock)))
        .when(F.col("method").isin("price_percent", "price_abs"), F.array(F.lit(price)))
        .when(F.col("method") == "available", F.array(F.lit(available)))
    )
    own = lambda which, c: F.when(F.col("part") == which, F.col(c)).alias(c)
    rows = _scan_rows(products, changes).select("*", F.explode(part).alias("part")).select(
        "name", "kind", "seq", "id", own(price, "price"), "quantity",
        (F.col("quantity_null") | (F.col("part") != stock)).alias("quantity_null"),
        own(available, "isAvailable"),
        F.coalesce(own(stock, "update_count"), F.lit(0)).cast("bigint").alias("update_count"),
        "method", "param", own(stock, "rest"), "part",
    )
    shuffled = rows.repartition(partitions, "name", "part") if partitions else rows.repartition("name", "part")
    finals = shuffled.sortWithinPartitions("name", "part", "kind", "seq").mapInPandas(functools.partial(_scan, with_changes=False), EVENT_SCHEMA)
    # Each value is null but in its own part's row.
    return finals.groupBy("name", "id").agg(
        *[F.max(c).alias(c) for c in ("price", "quantity", "isAvailable", "rest")],
        F.sum("update_count").alias("update_count"), F.bool_and("alive").alias("alive"),
    )


def replay(products: DataFrame, changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Products after the replay: removed products are gone, null-name products pass
    through, other columns are unchanged."""
    others = [f for f in products.schema.fields if f.name not in STATE_COLUMNS and f.name != "name"]
    finals = _finals_by_part(products.filter(F.col("name").isNotNull()), changes, partitions).filter("alive")
    if others:
        schema = StructType(others)
        finals = finals.withColumn("_rest", F.from_json("rest", schema))
    cols = []
    for f in products.schema.fields:
        if f.name in STATE_COLUMNS or f.name == "name":
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col("_rest")[f.name].alias(f.name))
    return finals.select(*cols).unionByName(products.filter(F.col("name").isNull()))
