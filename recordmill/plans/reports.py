"""The five report jobs run together from their raw inputs."""

from __future__ import annotations

import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.plans import buildings as B
from recordmill.plans import cinema as C
from recordmill.plans import products as P
from recordmill.plans import reviews as R
from recordmill.plans import tracks as T
from recordmill.schemas import FILMS, SESSIONS, TICKETS
from recordmill.sinks.store import SnapshotStore, publish
from recordmill.sources.binary_records import decode_product_msgpack, decode_review_pickles
from recordmill.sources.changelog import read_change_lines
from recordmill.sources.csv import read_csv
from recordmill.sources.json_arrays import read_json_arrays
from recordmill.sources.keyvalue import read_kv_lines

REPORT_SCHEMA = "job string, step bigint, row_no bigint, row string"


def run_all_reports(spark: SparkSession, inputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run the buildings, reviews, tracks, products and cinema jobs under ``out_dir``.

    ``inputs`` holds the raw DataFrames: building_lines, reviews, track_lines,
    track_docs, product_docs, product_changes, films, screenings and tickets. A
    failing job does not stop the others (reviews need the buildings table). Each
    job's status is published to ``out_dir/status``; the combined report rows, with
    a ``job`` column, to ``out_dir/report``.
    """
    results: dict[str, DataFrame] = {}
    status = []

    def run(job: str, fn):
        try:
            results[job] = fn().select(F.lit(job).alias("job"), "step", "row_no", "row")
            status.append((job, "succeeded", None))
        except Exception as exc:
            status.append((job, "failed", f"{type(exc).__name__}: {exc}\n{traceback.format_exc(limit=3)}"))

    run("buildings", lambda: B.buildings_report_job(spark, inputs["building_lines"], f"{out_dir}/buildings"))
    if "buildings" in results:
        stored = SnapshotStore(spark, f"{out_dir}/buildings/buildings").read()
        run("reviews", lambda: R.reviews_report_job(spark, inputs["reviews"], stored, f"{out_dir}/reviews"))
    else:
        status.append(("reviews", "skipped", "the buildings job failed"))
    run("tracks", lambda: T.tracks_report_job(spark, inputs["track_lines"], inputs["track_docs"], f"{out_dir}/tracks"))
    run(
        "products",
        lambda: P.products_report_job(spark, inputs["product_docs"], inputs["product_changes"], f"{out_dir}/products"),
    )
    run(
        "cinema",
        lambda: C.cinema_report_job(
            spark,
            inputs["films"].select(*C.FILM_COLUMNS),
            inputs["screenings"].select(*C.SESSION_COLUMNS),
            inputs["tickets"].select(*C.TICKET_COLUMNS),
            f"{out_dir}/cinema",
        ),
    )
    publish(spark, spark.createDataFrame(status, "job string, status string, detail string"), f"{out_dir}/status")
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for job in ("buildings", "reviews", "tracks", "products", "cinema"):
        if job in results:
            report = report.unionByName(results[job])
    return publish(spark, report, f"{out_dir}/report")


def run_reports_from_files(spark: SparkSession, files: dict[str, list[str]], out_dir: str) -> DataFrame:
    """Run all five jobs on source files, as :func:`run_all_reports` does on tables.

    ``files`` names the files, folders or patterns of each input: building_lines and
    track_lines are key-value text, track_docs JSON arrays, product_docs MessagePack arrays,
    reviews pickled lists, product_changes text lines, and films, screenings and tickets CSV
    with a header. Records load in the order of the files. A path that names no file raises
    FileNotFoundError before any job starts. Files and records that cannot be decoded are
    listed in ``out_dir/refused``.
    """
    inputs = {
        "building_lines": read_kv_lines(spark, files["building_lines"]),
        "track_lines": read_kv_lines(spark, files["track_lines"]),
        "track_docs": read_json_arrays(spark, files["track_docs"]),
        "product_changes": read_change_lines(spark, files["product_changes"]),
        "films": read_csv(spark, files["films"], FILMS),
        "screenings": read_csv(spark, files["screenings"], SESSIONS),
        "tickets": read_csv(spark, files["tickets"], TICKETS),
    }
    refused = []
    for name, decode in (("reviews", decode_review_pickles), ("product_docs", decode_product_msgpack)):
        rows, failed = decode(spark, files[name])
        # Decoded once: their jobs read the rows more than once.
        inputs[name] = publish(spark, rows, f"{out_dir}/inputs/{name}")
        refused.append(failed.select(F.lit(name).alias("input"), "file", "pos", "error"))
    publish(spark, refused[0].unionByName(refused[1]), f"{out_dir}/refused")
    return run_all_reports(spark, inputs, out_dir)
