"""The change replay against a small sequential model, on generated logs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordmill.operators.replay import replay, replay_events

METHODS = ["quantity_add", "quantity_sub", "price_percent", "price_abs", "available", "remove", "restock"]
PARAMS = ["5", "-3", " 7 ", "1.5", "oops", "nan", "-0.5", "-2", "0.05", "True", "true", "1", "", "+4", "1e2"]


def model(products, changes):
    """Sequential model: apply each change in seq order to a dict of states."""
    import re

    state = {p["name"]: dict(p, alive=True) for p in products if p["name"] is not None}
    outcomes = {}
    for seq, name, method, param in sorted(changes):
        s = state.get(name)
        if s is None or not s["alive"]:
            outcomes[seq] = "skipped"
            continue
        p = param.strip()
        i = int(p) if re.fullmatch(r"[+-]?[0-9]+", p) else None
        if re.fullmatch(r"[+-]?nan", p, re.I):
            d = float("nan")
        elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", p):
            d = float(p)
        else:
            d = None
        out = "skipped"
        if method in ("quantity_add", "quantity_sub") and i is not None and s["quantity"] is not None:
            new = s["quantity"] + i if method == "quantity_add" else s["quantity"] - i
            if method == "quantity_sub" and new < 0:
                out = "rejected"
            else:
                s["quantity"], out = new, "applied"
        elif method in ("price_percent", "price_abs") and d is not None and s["price"] is not None:
            new = s["price"] * (1 + d) if method == "price_percent" else s["price"] + d
            if math.isnan(new) or new < 0:
                out = "rejected"
            else:
                s["price"], out = new, "applied"
        elif method == "available":
            s["isAvailable"], out = param == "True", "applied"
        elif method == "remove":
            s["alive"], out = False, "removed"
        if out == "applied":
            s["update_count"] += 1
        outcomes[seq] = out
    finals = {(s["id"], s["price"], s["quantity"], s["isAvailable"], s["update_count"]) for s in state.values() if s["alive"]}
    finals |= {(p["id"], p["price"], p["quantity"], p["isAvailable"], p["update_count"]) for p in products if p["name"] is None}
    return finals, outcomes


PRODUCT_SCHEMA = "id bigint, name string, price double, quantity bigint, isAvailable boolean, update_count bigint"
CHANGE_SCHEMA = "seq bigint, name string, method string, param string"

products_st = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "lamp", "lamp ", None]),
        st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2))),
        st.one_of(st.none(), st.integers(0, 20)),
        st.one_of(st.none(), st.booleans()),
    ),
    max_size=6,
)
changes_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "lamp", "lamp ", "zz"]), st.sampled_from(METHODS), st.sampled_from(PARAMS)),
    max_size=40,
)


def _products(rows):
    seen, out = set(), []
    for n, (name, price, qty, avail) in enumerate(rows, start=1):
        if name is not None and name in seen:
            continue
        seen.add(name)
        out.append({"id": n, "name": name, "price": price, "quantity": qty, "isAvailable": avail, "update_count": 0})
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(products_st, changes_st, st.integers(1, 5))
def test_replay_matches_sequential_model(spark, prows, crows, partitions):
    products = _products(prows)
    changes = [(seq * 10, *c) for seq, c in enumerate(crows)]
    pdf = spark.createDataFrame([tuple(p[k] for k in ("id", "name", "price", "quantity", "isAvailable", "update_count")) for p in products], PRODUCT_SCHEMA)
    cdf = spark.createDataFrame(changes, CHANGE_SCHEMA)
    finals, outcomes = model(products, changes)
    got = {tuple(r) for r in replay(pdf, cdf, partitions).select("id", "price", "quantity", "isAvailable", "update_count").collect()}
    assert got == finals
    events = replay_events(pdf, cdf, partitions).filter("kind = 'change'").select("seq", "outcome").collect()
    assert {r.seq: r.outcome for r in events} == outcomes


def test_hot_product_replays_in_order(spark):
    # One product receives every change; the guards depend on the order.
    pdf = spark.createDataFrame([(1, "hot", 10.0, 5, True, 0)], PRODUCT_SCHEMA)
    changes = [(s, "hot", "quantity_sub" if s % 3 else "quantity_add", "4") for s in range(3000)]
    cdf = spark.createDataFrame(changes, CHANGE_SCHEMA).repartition(7)
    finals, _ = model([{"id": 1, "name": "hot", "price": 10.0, "quantity": 5, "isAvailable": True, "update_count": 0}], changes)
    got = {tuple(r) for r in replay(pdf, cdf, 3).select("id", "price", "quantity", "isAvailable", "update_count").collect()}
    assert got == finals
