"""Reading files by path, folder or pattern: as records of text, or whole for formats that do not split."""

from __future__ import annotations

import functools
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.session import ship_package


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _is_data(name: str) -> bool:
    """Whether a file found in a folder or by a pattern holds data: ``_part_1.text`` does, ``_SUCCESS`` does not."""
    return not name.startswith(".") and (not name.startswith("_") or "." in name)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, file_index, length, hidden`` of every file that the files, folders and globs in ``paths`` name.

    Files follow the order of ``paths``, and inside a folder or glob the order of their
    names. ``hidden`` files have names that Spark's own readers skip. Markers without an
    extension, such as ``_SUCCESS``, and folders with such names count only if they are
    named themselves. A path that names no file raises an error.
    """
    return spark.createDataFrame(
        [(i, path, length, _is_hidden(os.path.basename(path))) for i, (path, length) in enumerate(_found(spark, paths).items())],
        "file_index long, path string, length long, hidden boolean",
    )


def _found(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Paths and lengths of the files that ``paths`` name, in order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found: dict[str, int] = {}
    for p in paths:
        pattern = jvm.org.apache.hadoop.fs.Path(p)
        fs = pattern.getFileSystem(conf)
        own = {}
        for match in fs.globStatus(pattern) or []:
            top = match.getPath().toString()
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                file = files.next()
                path = file.getPath().toString()
                folders = path[len(top) :].split("/")[:-1]
                named = path == top and match.getPath().getName() == pattern.getName()
                if named or _is_data(os.path.basename(path)) and not any(map(_is_hidden, folders)):
                    own[path] = file.getLen()
        if not own:
            raise FileNotFoundError(f"no file matches {p}")
        found |= {path: own[path] for path in sorted(own) if path not in found}
    return found


def load_files(spark: SparkSession, kind: str, paths: list[str], **options: str) -> DataFrame:
    return spark.read.format(kind).options(recursiveFileLookup="true", **options).load(paths)


def _load_hidden(spark: SparkSession, files: DataFrame, separator: str) -> DataFrame:
    """The records of files that Spark's own readers skip: ``path, split, place, value``."""
    from recordmill.sources.byte_ranges import ByteRanges

    ship_package(spark)
    spark.dataSource.register(ByteRanges)
    named = json.dumps([[r.path, r.length] for r in files.select("path", "length").collect()])
    return spark.read.format("byte_ranges").options(files=named, separator=json.dumps(separator)).load()


def read_records(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    """The files' texts, cut at every ``separator``: ``file, file_index, split, place, value``.

    Large files are read by many tasks. ``split`` is where a task's part of a file begins,
    and ``place`` rises inside it. The rows of a split stay together and in order.
    """
    order = list_files(spark, paths)
    hidden = order.where("hidden")
    # Both forms of a path, with and without escapes, must name the same file.
    plain = lambda c: F.regexp_replace(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    key = order.select("file_index", F.col("path").alias("file"), plain(F.regexp_replace("path", "%", "%25")).alias("_file"))
    columns = ["file", "file_index", "split", "place", "value"]
    parts = []
    if not order.where("NOT hidden").isEmpty():
        lines = load_files(spark, "text", paths, lineSep=separator).select(
            plain(F.col("_metadata.file_path")).alias("_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
        parts.append(lines.join(F.broadcast(key), "_file").select(*columns))
    if not hidden.isEmpty():
        own = hidden.select("file_index", F.col("path").alias("file"))
        found = _load_hidden(spark, hidden, separator).withColumnRenamed("path", "file")
        parts.append(found.join(F.broadcast(own), "file").withColumn("value", F.decode("value", "UTF-8")).select(*columns))
    return functools.reduce(DataFrame.unionByName, parts)


def read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file: path, file_index (its place in the order of ``paths``), content bytes.

    Each file is read by one task; many files spread over the cluster.
    """
    order = list_files(spark, paths)
    raw = load_files(spark, "binaryFile", paths).select("path", "content")
    hidden = order.where("hidden")
    if not hidden.isEmpty():
        raw = raw.unionByName(_load_hidden(spark, hidden, "").select("path", F.col("value").alias("content")))
    # The list of files goes to the contents, which are never shuffled or packed together.
    return raw.join(F.broadcast(order), "path", "inner").select("path", "file_index", "content")


def list_streams(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file for steps that read it from its beginning: path, file_index, content.

    ``content`` is null where the step's task opens the file itself, which keeps large files
    out of rows. Files in stores that only Spark may be able to open come with their content.
    """
    order = list_files(spark, paths)
    opens = F.col("hidden") | F.col("path").startswith("file:")
    found = order.where(opens).select("path", "file_index", F.lit(None).cast("binary").alias("content"))
    rest = order.where(~opens).select("path", "file_index")
    if not rest.isEmpty():
        raw = load_files(spark, "binaryFile", paths).select("path", "content")
        found = found.unionByName(raw.join(F.broadcast(rest), "path"))
    return found


def read_whole_texts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """As :func:`read_whole_files`, with content decoded as UTF-8 text."""
    return read_whole_files(spark, paths).withColumn("content", F.decode("content", "UTF-8"))


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files: ``line_id, file, line_no, line``.

    A large file is read by many tasks; a line's place follows from its split and its
    order there. ``line_no`` counts from 1; a final newline does not start another line; a
    carriage return before the newline stays in the line. ``line_id`` numbers all lines in
    the order of the files and then of the lines, without gaps.
    """
    from recordmill.operators.numbering import number_rows

    lines = read_records(spark, paths, "\n").withColumnRenamed("value", "line")
    numbered = number_rows(lines, ["file_index", "split", "place"], "line_id", 0)
    first = numbered.groupBy("file").agg(F.min("line_id").alias("_first"))
    # One row per file; shuffled by file instead, all lines of a large one would meet in one task.
    return numbered.join(F.broadcast(first), "file").select(
        "line_id", "file", (F.col("line_id") - F.col("_first") + 1).alias("line_no"), "line"
    )
