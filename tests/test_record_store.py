"""The record store: its tables against the jobs that load them, and what a refresh reports."""

from __future__ import annotations

from recordmill import jobs
from recordmill.plans.record_store import DECLARATIONS, publish_record_store, refresh_record_store
from recordmill.sinks.declared import RecordStore
from helpers import assert_same_rows


def test_published_tables_are_those_of_the_load_jobs(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    described = jobs.publish_record_store(spark, source, out_dir).collect()
    store = RecordStore(spark, out_dir)
    loaders = {"items": jobs.load_buildings, "subitems": jobs.load_reviews, "tracks": jobs.load_tracks,
               "products": jobs.replay_product_changes, "films": jobs.rerate_film_one}
    for name, load in loaders.items():
        assert_same_rows(store.read(name).collect(), load(spark, source).collect())
    for name, declared in DECLARATIONS.items():
        rows = store.read(name).collect()
        for i, field in enumerate(declared.schema):
            values = [r[i] for r in rows]
            own = next(r for r in described if (r.table_name, r.column_name) == (name, field.name))
            kind = field.dataType.simpleString().upper()
            distinct = None if kind == "DOUBLE" else len({v for v in values if v is not None})
            assert tuple(own)[2:] == (i + 1, kind, len(rows), values.count(None), distinct)


def test_a_refresh_equals_a_new_load(spark, data_root, out_dir):
    raw = {name: jobs.read_table(spark, f"{data_root}/odd", name) for name in jobs.RAW_TABLES}
    earlier = {name: rows.where(f"{rows.columns[0]} <= {rows.selectExpr(f'percentile_approx({rows.columns[0]}, 0.5)').first()[0]}") for name, rows in raw.items()}
    store = publish_record_store(spark, earlier, out_dir)
    before = {name: store.read(name).count() for name in DECLARATIONS}
    changes = {r.table_name: r for r in refresh_record_store(spark, raw, out_dir).collect()}
    whole = publish_record_store(spark, raw, f"{out_dir}/whole")
    for name in DECLARATIONS:
        assert_same_rows(store.read(name).collect(), whole.read(name).collect())
        own = changes[name]
        assert own.rows_before == before[name] and own.rows_after == whole.read(name).count()
        assert own.rows_before + own.added_rows - own.removed_rows == own.rows_after
        assert own.added_rows > 0
    assert all(r.added_rows == r.removed_rows == 0 for r in refresh_record_store(spark, raw, out_dir).collect())
