"""The change log read as a stream: any order of arrival gives what one replay gives."""

from __future__ import annotations

import datetime
import random

import pytest

from recordmill.operators.replay import replay
from recordmill.schemas import PRODUCTS, PRODUCT_COLUMNS
from recordmill.sources.changelog import parse_change_log
from recordmill.sinks.store import TableSetStore
from recordmill.streaming import changes
from recordmill.streaming.changes import CHANGE_LINE_SCHEMA, release_held_changes, start_change_stream
from helpers import assert_same_rows

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2024, 3, 1)


def made_up(spark, draw):
    """Made-up products and change lines, most guards within reach."""
    products = [(i, f"p{i}" if i else None, 10.0, 5, "tools", "Town", True, 1, 0) for i in range(6)]
    methods = ["quantity_add", "quantity_sub", "quantity_sub", "price_abs", "price_percent", "available", "remove"]
    params = {"quantity_add": "3", "quantity_sub": "4", "price_abs": "-4", "price_percent": "0.5", "available": "False", "remove": ""}
    lines = []
    for seq in range(0, 400, 5):
        method = draw.choices(methods, [6, 6, 6, 6, 6, 3, 0.3])[0]
        lines.append((seq, "log", seq, f"p{draw.randint(1, 7)}::{method}::{params[method]}", START + seq * DAY / 10))
    return spark.createDataFrame(products, PRODUCTS), lines


@pytest.mark.parametrize("days", [0, 7, 1000])
def test_late_lines_take_their_place(spark, out_dir, days):
    draw = random.Random(days)
    products, lines = made_up(spark, draw)
    late = draw.sample(range(len(lines)), 12)
    order = [x for i, x in enumerate(lines) if i not in late]
    for i in late:
        order.insert(draw.randint(min(i, len(order)), len(order)), (*lines[i][:4], START + 60 * DAY))
    for wave in range(2):
        # A second start goes on where the first one stopped.
        for part in range(3 * wave, 3 * wave + 3):
            size = len(order) // 6 + 1
            rows = spark.createDataFrame(order[part * size : (part + 1) * size], CHANGE_LINE_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
            start_change_stream(spark, f"{out_dir}/landing", f"{out_dir}/products", products, days * DAY).awaitTermination()
            store = TableSetStore(spark, f"{out_dir}/products/state")
            read, mark = order[: (part + 1) * size], store.meta()["mark"]
            known = [x for x in read if mark is not None and x[0] <= mark]
            expected = replay(products, parse_change_log(spark.createDataFrame(known, CHANGE_LINE_SCHEMA)))
            assert_same_rows(store.read_table("products").collect(), expected.select(*PRODUCT_COLUMNS).collect())
            newest = max(x[4] for x in read)
            assert all(x[0] <= mark for x in read if x[4] <= newest - days * DAY)
    expected = replay(products, parse_change_log(spark.createDataFrame(lines, CHANGE_LINE_SCHEMA))).select(*PRODUCT_COLUMNS).collect()
    assert_same_rows(release_held_changes(spark, f"{out_dir}/products").collect(), expected)
    # The log counts as complete now, and still a line may come.
    more = (1, "log", 1, "p1::quantity_sub::5", START + 90 * DAY)
    spark.createDataFrame([more], CHANGE_LINE_SCHEMA).write.mode("append").parquet(f"{out_dir}/landing")
    start_change_stream(spark, f"{out_dir}/landing", f"{out_dir}/products", products, days * DAY).awaitTermination()
    expected = replay(products, parse_change_log(spark.createDataFrame([*lines, more], CHANGE_LINE_SCHEMA))).select(*PRODUCT_COLUMNS)
    assert_same_rows(TableSetStore(spark, f"{out_dir}/products/state").read_table("products").collect(), expected.collect())


def test_only_products_with_changes_are_replayed(spark, out_dir, monkeypatch):
    replayed = []
    monkeypatch.setattr(changes, "replay", lambda products, log: replayed.append(products.count()) or replay(products, log))
    products, _ = made_up(spark, random.Random(0))
    line = (0, "log", 0, "p1::quantity_add::3", START)
    spark.createDataFrame([line], CHANGE_LINE_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/landing")
    start_change_stream(spark, f"{out_dir}/landing", out_dir, products, 0 * DAY).awaitTermination()
    assert replayed[-1] == 1
    assert TableSetStore(spark, f"{out_dir}/state").read_table("products").count() == 6
