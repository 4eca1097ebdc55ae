"""The report jobs give the same rows from source files as from the same records in tables."""

import json
import pickle

import pytest

from recordmill.plans.reports import run_all_reports, run_reports_from_files

BUILDING = "id::{0}\nname::House {0}\nstreet::Main\ncity::Lund\nzipcode::1\nfloors::2\nyear::1900\nparking::True\nprob_price::{1}\nviews::3\n=====\n"
TRACK = "artist::A\nsong::S{0}\nduration_ms::{0}\nyear::2018\ntempo::9.5\ngenre::pop\nexplicit::False\nloudness::-3.5\n=====\n"
DOC = {"artist": "B", "song": 'Quoted "x", é', "duration_ms": "70", "year": "2019", "tempo": "8.5", "genre": "rock",
       "explicit": "False", "popularity": "5", "danceability": "0.5"}
REVIEW = {"name": "House 1", "comment": None, "convenience": 4, "functionality": 3, "rating": 4.5, "security": 5}
FILMS = [(1, 'The "End", again', "Action", 90, 8.7), (2, "Other", None, 80, 9.0)]
SESSIONS = [(5, 1, "2024-03-08", "18:00", 2)]
TICKETS = [(7, 5, "A1", 12.5), (8, 5, "A2", 9.0)]


def small_map(record: dict) -> bytes:
    """MessagePack of a map with short texts and small integers, up to 15 keys."""
    value = lambda x: bytes([x]) if isinstance(x, int) else bytes([0xA0 | len(x.encode())]) + x.encode()
    return bytes([0x80 | len(record)]) + b"".join(value(k) + value(v) for k, v in record.items())


@pytest.fixture()
def files(tmp_path):
    """One folder for each input; files whose order matters have names that begin with an underscore."""
    products = [{"name": "soap", "quantity": 5, "category": "cosmetics"}, {"name": "brush", "price": 7}]
    contents = {
        "building_lines/_part_1.text": BUILDING.format(1, 500).encode(),
        "building_lines/_part_2.text": BUILDING.format(2, 400).encode(),
        "track_lines/a.text": (TRACK.format(60) + TRACK.format(50)).encode(),
        "track_docs/a.json": json.dumps([DOC]).encode(),
        "product_docs/_a.msgpack": bytes([0x92]) + b"".join(map(small_map, products)),
        "reviews/_a.pkl": pickle.dumps([REVIEW, {**REVIEW, "rating": 2.0}]),
        "product_changes/log.text": b"soap::quantity_sub::2\nbrush::remove::\nnothing\n",
        "films/a.csv": b'title,film_id,genre,duration,rating\n"The ""End"", again",1,Action,90,8.7\n',
        "films/b.csv": b"film_id,title,genre,duration,rating\n2,Other,,80,9.0\n",
        "screenings/a.csv": b"hall,time,date,film_id,session_id\n2,18:00,2024-03-08,1,5\n",
        "tickets/a.csv": b"ticket_id,session_id,seat,price\n7,5,A1,12.5\n8,5,A2,9.0\n",
    }
    for name, data in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    return {name.split("/")[0]: [str(tmp_path / name.split("/")[0])] for name in contents}, products


def as_tables(spark, products):
    def lines(*texts):
        found = [(f"f{i}", n, x) for i, text in enumerate(texts) for n, x in enumerate(text.splitlines(), 1)]
        return spark.createDataFrame([(i, *x) for i, x in enumerate(found)], "line_id long, file string, line_no long, line string")

    docs = lambda records: spark.createDataFrame([(i, "f", i, json.dumps(x)) for i, x in enumerate(records)], "seq long, file string, pos long, doc string")
    log = lines("soap::quantity_sub::2\nbrush::remove::\nnothing").withColumnRenamed("line_id", "seq")
    reviews = [(i, "f", i, *{**REVIEW, "rating": r}.values()) for i, r in enumerate((4.5, 2.0))]
    review_schema = "seq long, file string, pos long, name string, comment string, convenience long, functionality long, rating double, security long"
    return {
        "building_lines": lines(BUILDING.format(1, 500), BUILDING.format(2, 400)),
        "track_lines": lines(TRACK.format(60) + TRACK.format(50)),
        "track_docs": docs([DOC]),
        "product_docs": docs(products),
        "product_changes": log,
        "reviews": spark.createDataFrame(reviews, review_schema),
        "films": spark.createDataFrame(FILMS, "film_id long, title string, genre string, duration long, rating double"),
        "screenings": spark.createDataFrame(SESSIONS, "session_id long, film_id long, date string, time string, hall long"),
        "tickets": spark.createDataFrame(TICKETS, "ticket_id long, session_id long, seat string, price double"),
    }


def rows(report):
    return sorted((r.job, r.step, r.row_no, r.row) for r in report.collect())


def test_files_and_tables_give_the_same_reports(spark, files, out_dir):
    paths, products = files
    with open(paths["reviews"][0] + "/_b.pkl", "wb") as broken:
        broken.write(b"no pickle")
    got = rows(run_reports_from_files(spark, paths, f"{out_dir}/files"))
    assert got == rows(run_all_reports(spark, as_tables(spark, products), f"{out_dir}/tables"))
    assert {r[0] for r in got} == {"buildings", "reviews", "tracks", "products", "cinema"}
    one_by_one = {**paths, "building_lines": [f"{paths['building_lines'][0]}/_part_{i}.text" for i in (1, 2)], "films": [paths["films"][0] + "/*.csv"]}
    assert got == rows(run_reports_from_files(spark, one_by_one, f"{out_dir}/again"))


def test_a_path_without_files_stops_the_run(spark, files, out_dir):
    paths, _ = files
    with pytest.raises(FileNotFoundError, match="no file matches .*missing"):
        run_reports_from_files(spark, {**paths, "tickets": ["/missing/*.csv"]}, out_dir)
