"""Appending review files: a stop at any write leaves both tables ready for a retry."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from recordmill.plans.reviews import append_review_files
from recordmill.sinks.store import TableSetStore

SCHEMA = (
    "seq long, file string, pos long, name string, rating double, convenience long, "
    "security long, functionality long, comment string"
)


def _rows(spark, file, first):
    # Made-up reviews for the test; the second has no name.
    values = [(first, file, 0, "Hall", 4.0, 3, 5, 2, "fine"), (first + 1, file, 1, None, 1.0, 1, 1, 1, "none")]
    return spark.createDataFrame(values, SCHEMA)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_retry_after_a_stop_repeats_no_row(spark, out_dir, monkeypatch, stop_at):
    append_review_files(spark, out_dir, _rows(spark, "a", 1))
    write, calls = DataFrameWriter.parquet, []

    def stopping(self, *args, **kwargs):
        write(self, *args, **kwargs)
        calls.append(1)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            append_review_files(spark, out_dir, _rows(spark, "b", 3))
    for _ in range(2):
        reviews = append_review_files(spark, out_dir, _rows(spark, "b", 3))
    assert sorted(r.id for r in reviews.collect()) == [1, 2]
    held = TableSetStore(spark, out_dir).read_parts("review_quarantine")
    assert sorted((r.file, r.seq) for r in held.collect()) == [("a", 2), ("b", 4)]
