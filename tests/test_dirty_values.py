"""Values that once loaded wrongly or stopped a job; all rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordmill.functions.text import parse_decimal, parse_long
from recordmill.operators.replay import apply_change
from recordmill.plans.products import products_report_job
from recordmill.sources.jsondocs import as_string, parse_doc


def test_numbers_do_not_end_in_a_newline(spark):
    row = spark.createDataFrame([("100\n", "100")], "a string, b string")
    assert row.select(parse_long(F.col("a")), parse_decimal(F.col("a")), parse_long(F.col("b"))).first()[:] == (None, None, 100)


def test_a_repeated_key_keeps_its_last_value(spark):
    row = spark.createDataFrame([('{"name": "a", "name": "b"}',)], "doc string")
    assert row.select(as_string(parse_doc(F.col("doc")), "name")).first()[0] == "b"


def test_very_long_numbers_are_skipped():
    state = {"quantity": 5, "price": 1.0, "isAvailable": True, "update_count": 0, "alive": True}
    assert apply_change(state, "quantity_add", "9" * 5000) == "skipped"
    assert state["quantity"] == 5


def test_a_product_report_rerun_reads_the_longer_log(spark, out_dir):
    docs = spark.createDataFrame([(0, "f", 0, '{"name": "lamp", "price": 5, "quantity": 1, "category": "home"}')], "seq long, file string, pos long, doc string")
    lines = [(i, "f", i + 1, "lamp::quantity_add::10") for i in range(3)]
    log = lambda n: spark.createDataFrame(lines[:n], "seq long, file string, line_no long, line string")
    first = [r["row"] for r in products_report_job(spark, docs, log(1), out_dir).collect()]
    second = [r["row"] for r in products_report_job(spark, docs, log(3), out_dir).collect()]
    assert any("11" in r for r in first) and any("31" in r for r in second)
