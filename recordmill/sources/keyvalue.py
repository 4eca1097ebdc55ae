"""Key-value text: ``key::value`` lines, with a line ``=====`` closing each record.

Input is a DataFrame of lines ``(line_id, file, line_no, line)``: ``line_no`` counts
from 1 within ``file`` and ``line_id`` gives the global input order. Records never
cross files. A file's last block without a closing ``=====`` is not a record.

Lines are cut into chunks of consecutive line numbers per file, and a record belongs to the
chunk in which it closes. Where a chunk ends inside a record, its last lines move on to that
chunk, so each record is put together in one task. So a single enormous file is processed
by many tasks, and results do not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.functions.text import strip

SEPARATOR = "====="
DEFAULT_CHUNK_LINES = 1 << 16

RECORD_COLUMNS = ["file", "end_line_no", "end_line_id", "fields"]


def _fields_map(entries):
    """Map from the collected (line_no, key, value) entries, a later key winning."""
    latest = F.filter(
        entries,
        lambda x: ~F.exists(entries, lambda y: (y["key"] == x["key"]) & (y["line_no"] > x["line_no"])),
    )
    # Comparing all pairs of entries is only needed where a key repeats.
    repeats = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    return F.map_from_arrays(*[F.when(repeats, latest[c]).otherwise(entries[c]) for c in ("key", "value")])


def lacks_keys(fields, keys: list[str]):
    """Whether the map ``fields`` lacks any of ``keys``."""
    return F.size(F.array_except(F.array(*map(F.lit, keys)), F.map_keys(fields))) > 0


def kv_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per closed record: file, end_line_no, end_line_id and fields.

    Lines are stripped of surrounding white space. ``fields`` maps each key (text
    before the first ``::``, stripped) to its value (text after it, stripped); a
    repeated key keeps its last value; other lines are ignored. Records with no
    fields are kept.
    """
    text = F.col("_s")
    lines = lines.select("line_id", "file", "line_no", "line", F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"))
    moves = F.col("closes_in").isNotNull() & (F.col("last_sep").isNull() | (F.col("line_no") > F.col("last_sep")))
    placed = lines.join(F.broadcast(_open_chunks(lines)), ["file", "chunk"], "left").select(
        "line_id", "file", "line_no", F.when(moves, F.col("closes_in")).otherwise(F.col("chunk")).alias("chunk"), strip("line").alias("_s")
    )
    # The separators before a line number the records of a chunk.
    before = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = placed.withColumn("record", F.count(F.when(text == SEPARATOR, 1)).over(before))
    entry = F.struct(
        "line_no",
        strip(F.substring_index(text, "::", 1)).alias("key"),
        strip(F.expr("substr(_s, instr(_s, '::') + 2)")).alias("value"),
    )
    closing = text == SEPARATOR
    return (
        numbered.groupBy("file", "chunk", "record")
        .agg(
            F.max(F.when(closing, F.col("line_no"))).alias("end_line_no"),
            F.max(F.when(closing, F.col("line_id"))).alias("end_line_id"),
            F.collect_list(F.when(~closing & text.contains("::"), entry)).alias("_entries"),
        )
        .filter(F.col("end_line_no").isNotNull())
        .select("file", "end_line_no", "end_line_id", _fields_map(F.col("_entries")).alias("fields"))
    )


def _open_chunks(lines: DataFrame) -> DataFrame:
    """The chunks with a separator in a later chunk of their file: ``last_sep``, the line
    number of their own last one (or null), and ``closes_in``, the chunk with the next.

    There is at most one row for every chunk, and none for files of one chunk.
    """
    sep_no = F.when(F.col("line").contains(SEPARATOR) & (strip("line") == SEPARATOR), F.col("line_no"))
    chunks = lines.groupBy("file", "chunk").agg(F.max(sep_no).alias("last_sep"))
    later = Window.partitionBy("file").orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_closing = F.min(F.when(F.col("last_sep").isNotNull(), F.col("chunk"))).over(later)
    return chunks.withColumn("closes_in", next_closing).filter(F.col("closes_in").isNotNull())


def read_kv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read key-value text files into the line layout ``(line_id, file, line_no, line)``.

    See :func:`recordmill.sources.files.read_text_lines`: line ids follow the order
    of ``paths`` and then the line order, which is the order records load in.
    """
    from recordmill.sources.files import read_text_lines

    return read_text_lines(spark, paths).select(F.col("line_id"), "file", "line_no", "line")
