"""File readers on small files the tests write: key-value text, JSON arrays, CSV
and change-log lines, each read back and compared with what was written."""

from __future__ import annotations

import json
import os
import pickle
import tempfile
import tracemalloc

import pandas as pd
import pytest

from recordmill.plans import buildings as B
from recordmill.schemas import FILMS
from recordmill.sources import binary_records
from recordmill.sources.byte_ranges import records
from recordmill.sources.changelog import parse_change_log, read_change_lines
from recordmill.sources.csv import _first_lines, read_csv
from recordmill.sources.files import read_whole_files
from recordmill.sources.json_arrays import read_json_arrays
from recordmill.sources.keyvalue import kv_records, read_kv_lines


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_key_value_files_keep_line_order_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="kv-", dir="/tmp")
    a = _write(folder, "b-first.text", "id::1\r\nname::Дом «Сосны»\r\n=====\r\nid::2\r\n".encode())
    b = _write(folder, "a-second.text", b"id::3\n=====\n")
    lines = read_kv_lines(spark, [a, b])
    rows = sorted((r.line_id, os.path.basename(r.file), r.line_no, r.line) for r in lines.collect())
    assert rows == [
        (0, "b-first.text", 1, "id::1\r"),
        (1, "b-first.text", 2, "name::Дом «Сосны»\r"),
        (2, "b-first.text", 3, "=====\r"),
        (3, "b-first.text", 4, "id::2\r"),
        (4, "a-second.text", 1, "id::3"),
        (5, "a-second.text", 2, "====="),
    ]
    recs = sorted((os.path.basename(r.file), r.end_line_no, dict(r.fields)) for r in kv_records(lines).collect())
    assert recs == [("a-second.text", 2, {"id": "3"}), ("b-first.text", 3, {"id": "1", "name": "Дом «Сосны»"})]
    assert B.typed_buildings(lines).filter("reason = 'missing_field'").count() == 2


def test_files_with_hidden_names_load_alone_and_by_pattern(spark):
    folder = tempfile.mkdtemp(prefix="kv-", dir="/tmp")
    hidden = _write(folder, "_part_1.text", "id::1\r\nname::Дом\n=====\n".encode())
    _write(folder, "part_2.text", b"id::2\n=====\n")
    _write(folder, "_SUCCESS", b"")
    _write(folder, ".part_2.text.crc", b"id::no data\n")
    first, second = ["id::1\r", "name::Дом", "====="], ["id::2", "====="]
    for paths, lines in (
        ([hidden], first), ([folder], first + second), ([folder + "/*.text"], first + second),
        ([folder + "/_p*"], first), ([folder + "/part_2.text", hidden], second + first),
    ):
        rows = read_kv_lines(spark, paths).orderBy("line_id").collect()
        assert [(r.line_id, r.line) for r in rows] == list(enumerate(lines))
    content = {os.path.basename(r.path): bytes(r.content) for r in read_whole_files(spark, [folder]).collect()}
    assert content == {"_part_1.text": "id::1\r\nname::Дом\n=====\n".encode(), "part_2.text": b"id::2\n=====\n"}


def test_byte_ranges_hold_each_record_once():
    folder = tempfile.mkdtemp(prefix="ranges-", dir="/tmp")
    for separator in (b"\n", b"ab"):
        parts = [b"x" * n for n in (0, 3, 1, 40, 0, 2)]
        for data in (separator.join(parts), separator.join(parts) + separator):
            path = _write(folder, "data", data)
            for size in (1, 2, 7, 100):
                found = [r for at in range(0, len(data), size) for r in records(path, at, min(at + size, len(data)), separator)]
                assert found == parts


def test_json_array_files_keep_absent_and_null_keys(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    first = _write(folder, "a.json", json.dumps([{"name": "lamp", "price": 5}, {"name": None}]).encode())
    empty = _write(folder, "b.json", b"[]")
    docs = read_json_arrays(spark, [first, empty])
    rows = [(r.seq, os.path.basename(r.file), r.pos, json.loads(r.doc)) for r in docs.orderBy("seq").collect()]
    assert rows == [(0, "a.json", 0, {"name": "lamp", "price": 5}), (1, "a.json", 1, {"name": None})]


@pytest.mark.parametrize("text", ["", "{not json", '{"a": 1}', '[{"a": 1}', '[{"a": "]}', '[{"a": 1}]]', "5"])
def test_files_that_are_no_json_array_are_named(spark, text):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    _write(folder, "good.json", b'[{"a": 1}]')
    _write(folder, "broken.json", text.encode())
    with pytest.raises(ValueError, match="broken.json"):
        read_json_arrays(spark, [folder])


def test_json_arrays_are_cut_alike_in_parts_of_any_size(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    odd = ['}', '{"x": [1, "}"]}', '"', "\\", "\\\"}", "[", "é}{", "\n}", ""]
    arrays = [
        [{"name": a, "more": {"list": [b, {"deep": {}}]}} for a in odd for b in odd],
        [1, "}", [{"a": 1}, {"b": "]"}], {"c": 2}, None, {}, [], "x", 5],
        [], ["only", "texts"], [{}], [{"a": "}" * 300}] * 3,
    ]
    for i, array in enumerate(arrays):
        _write(folder, f"{'_' * (i % 2)}{i}.json", ("\ufeff" * (i == 0) + json.dumps(array, ensure_ascii=i % 2 == 0, indent=i % 3 or None)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = sorted((f"{'_' * (i % 2)}{i}.json", pos, x) for i, array in enumerate(arrays) for pos, x in enumerate(map(repr, array)))
    try:
        for size in ("60", "1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_json_arrays(spark, [folder]).orderBy("seq").collect()
            assert [r.seq for r in rows] == list(range(len(expected)))
            assert sorted((os.path.basename(r.file), r.pos, repr(json.loads(r.doc))) for r in rows) == expected
            assert [(r.file, r.pos) for r in rows] == sorted((r.file, r.pos) for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_with_quoted_commas_reads_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    text = (
        "film_id,title,genre,duration,rating\n"
        '1,"Up, Down and ""Around""",Action,95,8.7\n'
        "2,Plain,Drama ,100,\n"
    )
    path = _write(folder, "films.csv", text.encode())
    rows = [tuple(r) for r in read_csv(spark, path, FILMS).orderBy("film_id").collect()]
    assert rows == [(1, 'Up, Down and "Around"', "Action", 95, 8.7), (2, "Plain", "Drama ", 100, None)]


def test_change_log_files_number_lines_across_files(spark):
    folder = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    a = _write(folder, "log-1.text", b"  lamp::quantity_add::5 \r\nlamp::remove\n")
    b = _write(folder, "log-2.text", b"lamp ::price_abs::-1.5\n")
    changes = parse_change_log(read_change_lines(spark, [a, b]))
    assert [tuple(r) for r in changes.orderBy("seq").collect()] == [
        (0, "lamp", "quantity_add", "5"),
        (2, "lamp ", "price_abs", "-1.5"),
    ]


def test_folders_and_globs_give_every_file(spark):
    folder = tempfile.mkdtemp(prefix="many-", dir="/tmp")
    for name in ("b.text", "a.text", "c d%.text"):
        _write(folder, name, f"id::{name}\n=====\n".encode())
    for paths in ([folder], [folder + "/*.text"]):
        rows = [(r.line_no, r.line) for r in read_kv_lines(spark, paths).orderBy("line_id").collect()]
        assert rows == [(i, x) for n in ("a.text", "b.text", "c d%.text") for i, x in ((1, f"id::{n}"), (2, "====="))]
    with pytest.raises(FileNotFoundError):
        read_kv_lines(spark, [folder + "/*.csv"])


def test_lines_of_a_split_file_keep_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    path = _write(folder, "long.text", "".join(f"line {i}\n" for i in range(20_000)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_kv_lines(spark, [path]).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_id, r.line_no, r.line) for r in rows] == [(i, i + 1, f"line {i}") for i in range(20_000)]


def test_large_json_arrays_give_every_element(spark):
    """Larger than one VARIANT value may be."""
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    element = json.dumps({"name": "x" * 1_000_000})
    _write(folder, "big.json", ("[" + ",\n".join([element] * 140) + "]").encode())
    docs = read_json_arrays(spark, [folder])
    assert docs.selectExpr("count(*)", "min(length(doc))", "max(pos)").first()[:] == (140, len(element), 139)


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = _write(folder, "films.csv", b"film_id,genre,extra,title,rating,duration\n1,Drama,x,Plain,7.5,100\n")
    assert tuple(read_csv(spark, path, FILMS).first()) == (1, "Plain", "Drama", 100, 7.5)
    with pytest.raises(ValueError):
        read_csv(spark, _write(folder, "short.csv", b"film_id,title\n1,x\n"), FILMS)


def test_csv_files_with_different_column_orders_load_together(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    _write(folder, "a.csv", b"film_id,title,genre,duration,rating\n1,A,x,10,1.5\n")
    _write(folder, "b.csv", b"rating,duration,genre,title,film_id,more\r\n2.5,20,y,B,2,z\r\n")
    _write(folder, "c.csv", b"film_id,title,genre,duration,rating\n3,C,x,,\n")
    rows = [tuple(r) for r in read_csv(spark, folder, FILMS).orderBy("film_id").collect()]
    assert rows == [(1, "A", "x", 10, 1.5), (2, "B", "y", 20, 2.5), (3, "C", "x", None, None)]


def test_csv_headers_are_found_without_sorting_the_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for name, header in (("a", b"x,y"), ("b", b"y,x"), ("c", b"x,y")):
        _write(folder, f"{name}.csv", header + b"\n" + b"1,2\n" * 1000)
    found = _first_lines(spark, [folder])
    a, b, c = (r.header for r in found.orderBy("file").collect())
    assert a == c != b
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_decoders_take_one_file_at_a_time():
    # Made up for the test: two files of pickled reviews, handed to a task together.
    content = [pickle.dumps([{"name": f"{file}-{i}"} for i in range(size)]) for file, size in (("a", 25_000), ("b", 3))]
    batch = pd.DataFrame({"path": ["a", "b"], "file_index": [0, 1], "content": content})
    pieces = list(binary_records._decode_reviews(iter([batch])))
    assert [len(piece) for piece in pieces] == [10_000, 10_000, 5_000, 3]
    assert [f"{file}-{i}" for file, size in (("a", 25_000), ("b", 3)) for i in range(size)] == [name for piece in pieces for name in piece["name"]]


def test_catalogue_rows_are_handed_on_in_pieces():
    # Made up for the test: a MessagePack array of 12,000 empty maps.
    batch = pd.DataFrame({"path": ["a"], "file_index": [0], "content": [b"\xdc" + (12_000).to_bytes(2, "big") + b"\x80" * 12_000]})
    assert [len(piece) for piece in binary_records._decode_docs(iter([batch]))] == [10_000, 2_000]


def test_a_catalogue_file_is_read_as_its_rows_are_taken(monkeypatch):
    # Made up for the test: a MessagePack array of 200,000 maps with one text each.
    folder = tempfile.mkdtemp(prefix="msgpack-", dir="/tmp")
    path = _write(folder, "_part.msgpack", b"\xdd" + (200_000).to_bytes(4, "big") + (b"\x81\xa1k\xb4" + b"x" * 20) * 200_000)
    monkeypatch.setattr(binary_records, "BLOCK", 2**16)
    batch = pd.DataFrame({"path": [path], "file_index": [0], "content": [None]})
    tracemalloc.start()
    try:
        assert sum(map(len, binary_records._decode_docs(iter([batch])))) == 200_000
        assert tracemalloc.get_traced_memory()[1] < 10 * 2**20
    finally:
        tracemalloc.stop()


def test_a_damaged_catalogue_file_gives_no_rows(spark):
    # Made up for the test: one whole array of maps, one cut short, one followed by more, and a lone number.
    folder = tempfile.mkdtemp(prefix="msgpack-", dir="/tmp")
    for name, data in (("a", b"\x92\x80\x80"), ("b", b"\x93\x80\x80"), ("c", b"\x91\x80\x80"), ("d", b"\x07"), ("e", b"\x91\x80")):
        _write(folder, f"{name}.msgpack", data)
    docs, refused = binary_records.decode_product_msgpack(spark, [folder])
    assert [(r.seq, r.file[-9], r.pos, r.doc) for r in docs.orderBy("seq").collect()] == [(0, "a", 0, "{}"), (1, "a", 1, "{}"), (2, "e", 0, "{}")]
    assert [(r.file[-9], r.pos, r.error) for r in refused.orderBy("file").collect()] == [
        ("b", None, "ValueError: truncated MessagePack data"),
        ("c", None, "ValueError: trailing bytes after the top-level array"),
        ("d", None, "top level is not an array"),
    ]
