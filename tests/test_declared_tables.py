"""Declared tables: what a write must keep, and what stays when it does not."""

from __future__ import annotations

import pytest

from recordmill.schemas import FILMS
from recordmill.sinks.declared import BrokenDeclaration, Declaration, RecordStore

FILM = Declaration(FILMS, ("title",), (("film_id",), ("title", "genre")))
COLUMNS = "film_id long, title string, genre string, duration long, rating double"
GOOD = [(1, "Up", "Drama", 90, 7.5), (2, "Up", "Action", None, None), (None, "Up", None, None, None), (None, "Up", None, None, None)]


@pytest.fixture()
def store(spark, out_dir):
    found = RecordStore(spark, out_dir)
    found.declare("films", FILM)
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_declared_table_is_empty_and_typed(spark, store):
    assert store.read("films").schema == FILMS and store.read("films").count() == 0
    store.declare("films", FILM)
    with pytest.raises(ValueError):
        store.declare("films", FILM, if_not_exists=False)
    with pytest.raises(KeyError):
        store.read("other")


def test_later_jobs_find_the_table_and_its_declaration(spark, store, out_dir):
    store.write("films", spark.createDataFrame([(*r, "more") for r in GOOD], COLUMNS + ", extra string"))
    later = RecordStore(spark, out_dir)
    assert rows(later.read("films")) == sorted(GOOD, key=repr)
    assert later.declaration("films") == FILM


@pytest.mark.parametrize(
    "bad, columns",
    [
        ([(3, None, "Drama", 1, 1.0)], COLUMNS),
        ([(3, "A", "x", 1, 1.0), (3, "B", "x", 1, 1.0)], COLUMNS),
        ([(3, "A", "x", 1, 1.0), (4, "A", "x", 1, 1.0)], COLUMNS),
        ([("3", "A", "x", 1, 1.0)], COLUMNS.replace("film_id long", "film_id string")),
        ([(3, "A", "x", 1)], COLUMNS.replace(", rating double", "")),
    ],
)
def test_rows_that_break_the_declaration_are_not_published(spark, store, bad, columns):
    store.write("films", spark.createDataFrame(GOOD, COLUMNS))
    with pytest.raises(BrokenDeclaration):
        store.write("films", spark.createDataFrame(bad, columns))
    assert rows(store.read("films")) == sorted(GOOD, key=repr)
    store.write("films", spark.createDataFrame(GOOD[:1], COLUMNS))
    assert rows(store.read("films")) == GOOD[:1]

