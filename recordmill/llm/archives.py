"""WARC archives of web pages, and a capture index merged from sorted runs.

Pages are written as WARC records through Spark's text writer; a page whose payload another
page already has becomes a revisit of it. Reading an archive back gives one capture for each
record. Every archive's captures form a run sorted by URL key and time. Runs are cut at common
boundaries, and a loser tree merges the parts of each stretch, which gives the capture
history of all URLs in one global order.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import stored, table
from recordmill.session import job_dir, ship_package

CRLF = "\r\n"
#: Payloads of fewer bytes are always stored in full.
SMALLEST_REVISIT = 100
CAPTURES_PER_STRETCH = 50_000


def url_key(url: Column) -> Column:
    """A key that sorts a site's pages together: the host's parts reversed, then path and query."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, path: str) -> str:
    """Write ``pages`` (page_id, url, html, captured) as WARC files below ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a
    response; the others become revisits that refer to it. Rows that repeat that id, and rows
    without an id whose payload no other has, are responses. Returns the id that all records
    of this run share, which ``read_archives`` takes.
    """
    run = f"<urn:uuid:{uuid.uuid4()}>"
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", "captured", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes")
    )
    shared = (
        pages.where(F.col("bytes") >= SMALLEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 AND first IS NOT NULL")
        .drop("n")
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(CRLF * 2),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Date": F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("reply").cast("string"),
    }
    head = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields.items()]
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Warcinfo-ID: {run}{CRLF}"), F.concat_ws("", *head), F.lit(CRLF), F.col("reply")
    )
    records = pages.join(shared, "digest", "left").withColumn("reply", reply).select(record.alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
    return run


def read_archives(spark: SparkSession, path: str, run: str) -> DataFrame:
    """One capture for each record: its header fields, with the digest and size of the payload found.

    Records are told apart by their run's id, which no payload can hold, as it was drawn when
    they were written. A revisit's size and digest are those that its headers state.
    """
    separator = f"{CRLF * 2}WARC/1.1{CRLF}WARC-Warcinfo-ID: {run}{CRLF}"
    text = spark.read.option("lineSep", separator).text(path).select("value", F.input_file_name().alias("archive"))
    end = F.instr("value", CRLF * 2)
    field = lambda name, form="(.*)": F.regexp_extract("head", rf"(?m)^{name}: {form}\r?$", 1)
    number = lambda value: F.when(value != "", value).cast("long")
    parts = text.where(F.length("value") > 0).select(
        "archive", F.substring("value", F.lit(1), end).alias("head"), F.expr("substring(value, instr(value, '\r\n\r\n') + 4)").alias("reply")
    )
    reply_head = F.concat(F.substring_index("reply", CRLF * 2, 1), F.lit(CRLF * 2))
    parts = parts.select(
        "archive",
        field("WARC-Type").alias("record_type"),
        number(field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>")).alias("page_id"),
        number(field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>")).alias("refers_to"),
        F.to_timestamp(F.when(field("WARC-Date") != "", field("WARC-Date"))).alias("captured"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Digest", "sha256:(.*)").alias("stated_digest"),
        field("Content-Length").cast("long").alias("length"),
        reply_head.alias("reply_head"),
        F.col("reply").cast("binary").alias("reply"),
    )
    start = F.octet_length("reply_head")
    payload = F.substring(F.col("reply"), start + 1, (F.col("length") - start).cast("int"))
    full = F.col("record_type") == "response"
    stated = F.regexp_extract("reply_head", r"Content-Length: ([0-9]+)", 1).cast("long")
    return parts.select(
        "archive",
        "record_type",
        "page_id",
        "refers_to",
        "captured",
        "url",
        F.when(full, F.sha2(payload, 256)).otherwise(F.col("stated_digest")).alias("payload_digest"),
        F.when(full, F.octet_length(payload).cast("long")).otherwise(stated).alias("payload_bytes"),
    )


def merge_runs(runs: list[list[tuple]]) -> list[tuple[int, int]]:
    """The merged order of sorted runs as (run, place), by a loser tree.

    Each inner node keeps the loser of its match, so the next smallest item costs one
    comparison for each level. Equal items come in the order of their runs.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * len(runs)

    def head(r: int) -> tuple:
        return (0, runs[r][at[r]], r) if r < len(runs) and at[r] < len(runs[r]) else (1, (), r)

    losers: list[tuple] = [()] * size
    winners = [head(r) for r in range(size)]
    level = size
    while level > 1:
        level //= 2
        pairs = [sorted(winners[2 * i : 2 * i + 2]) for i in range(level)]
        losers[level : 2 * level] = [loser for _, loser in pairs]
        winners = [winner for winner, _ in pairs]
    best, order = winners[0], []
    while not best[0]:
        r = best[2]
        order.append((r, at[r]))
        at[r] += 1
        best = head(r)
        node = (size + r) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2
    return order


def capture_histories(captures: DataFrame) -> DataFrame:
    """``captures`` with ``url_key`` and ``history``, a number that rises with URL key and time.

    A run is what one task sorts. Boundaries between stretches of about 50,000 captures
    include time and a number of the capture's own, so one URL's captures may span several.
    Captures of one URL and time keep the order of their archives. Already sorted parts are
    only checked before they are merged.
    """
    spark = captures.sparkSession
    ship_package(spark)
    names = captures.columns
    keyed = captures.select(
        F.struct("*").alias("row"),
        url_key(F.col("url")).alias("url_key"),
        F.coalesce(F.unix_seconds("captured"), F.lit(0)).alias("time"),
        F.monotonically_increasing_id().alias("number"),
        F.spark_partition_id().alias("run"),
    )
    order = ["url_key", "time", "number"]
    runs = stored(keyed.sortWithinPartitions(*order), "runs")
    stretches = max(1, -(-runs.count() // CAPTURES_PER_STRETCH))
    schema = runs.select("row", "url_key").schema.add("history", "long")

    def merge(batches):
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        places, keys = [], []
        for _, part in rows.groupby("run", sort=True):
            own = sorted(zip(part["url_key"], part["time"], part["number"], part.index, strict=True))
            keys.append([k[:3] for k in own])
            places.append([k[3] for k in own])
        merged = rows.iloc[[places[r][i] for r, i in merge_runs(keys)]][["row", "url_key"]]
        first = TaskContext.get().partitionId() << 32
        yield merged.assign(history=range(first, first + len(merged)))

    merged = runs.repartitionByRange(stretches, *order).mapInPandas(merge, schema)
    return merged.select(*[F.col("row")[n].alias(n) for n in names], "url_key", "history")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and put the captures into one global history.

    The table has no capture times; each page's id in seconds stands for its time.
    """
    pages = table(spark, tables_dir, "pages").select(
        "page_id", "url", "html", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))).alias("captured")
    )
    path = job_dir(spark, "archives")
    run = write_archives(pages, path)
    merged = capture_histories(read_archives(spark, path, run))
    return merged.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key", "history"
    )
