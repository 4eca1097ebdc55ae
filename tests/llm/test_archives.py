import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from recordmill.llm.archives import capture_histories, merge_runs, read_archives, write_archives


def made_up_pages(spark):
    long = "<p>" + "é日 \r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9
    bodies = [long, long + "\r\n\r\n", long, "short", "short", None, "", "\r\n\r\n" * 40, "\n" * 120, long, "a" * 100, "a" * 100]
    rows = [(i, f"http://www.b{i % 3}.example.org/p?q={i % 2}\r\nx", t, 0) for i, t in enumerate(bodies)]
    rows += [(None, None, long, 1), (None, "", "no id " * 30, 1), (10, "http://again", "a" * 100, 1)]
    rows = [(*r[:3], datetime.fromtimestamp(1000 - (r[0] or 0), timezone.utc), r[3]) for r in rows]
    return spark.createDataFrame(rows, "page_id long, url string, html string, captured timestamp, digest int")


def test_archives_return_what_was_written(spark, out_dir):
    pages = made_up_pages(spark)
    run = write_archives(pages, f"{out_dir}/warc")
    found = read_archives(spark, f"{out_dir}/warc", run).collect()
    written = pages.collect()
    first = {}
    for p in sorted((p for p in written if p["page_id"] is not None), key=lambda p: p["page_id"]):
        first.setdefault(p["html"] or "", p["page_id"])
    expected = []
    for p in written:
        body = (p["html"] or "").encode()
        leader = first.get(p["html"] or "")
        again = len(body) >= 100 and leader is not None and leader != p["page_id"]
        expected.append((p["page_id"], len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", leader if again else None))
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(repr(tuple(r[n] for n in names)) for r in found) == sorted(map(repr, expected))
    assert {r["captured"] for r in found} == {p["captured"] for p in written}


def test_files_hold_records_of_the_stated_length(spark, out_dir):
    write_archives(made_up_pages(spark), f"{out_dir}/warc")
    records = 0
    for path in Path(f"{out_dir}/warc").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert rest[length : length + 4] == b"\r\n\r\n"
            data = rest[length + 4 :]
            records += 1
    assert records == 15


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 5)), max_size=8), max_size=9))
def test_runs_merge_in_order_and_ties_by_run(runs):
    runs = [sorted(r) for r in runs]
    assert merge_runs(runs) == [x[1:] for x in sorted((v, r, i) for r, run in enumerate(runs) for i, v in enumerate(run))]


def test_histories_are_in_global_order(spark, monkeypatch):
    monkeypatch.setattr("recordmill.llm.archives.CAPTURES_PER_STRETCH", 50)
    rows = [(f"http://h{i * 7 % 5}.org/{i % 3}", datetime.fromtimestamp(i * 31 % 97, timezone.utc), i) for i in range(400)]
    captures = spark.createDataFrame(rows, "url string, captured timestamp, history long").repartition(6)
    found = capture_histories(captures.withColumnRenamed("history", "id")).orderBy("history").collect()
    assert sorted(r["id"] for r in found) == list(range(400))
    assert len({r["history"] for r in found}) == 400
    keys = [(r["url_key"], r["captured"]) for r in found]
    assert keys == sorted(keys)
    assert capture_histories(captures.drop("history").limit(0)).collect() == []
