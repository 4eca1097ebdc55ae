"""Files that each hold one JSON array, read in parts however large they are.

An array's text is cut at every closing brace, which Spark does in parallel. Whether a
brace ends an element depends on all text before it: on open quotes and brackets. So each
part of a file first reports what it does to these, whichever way it begins. Put together in
order, the reports tell how each part really begins. The elements inside a part are then cut
out where they lie, and only those that reach over a part's edge are joined from their pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.session import ensure_checkpoint_dir, ship_package
from recordmill.sources.files import list_files, read_records

_STRING = re.compile(r'"(?:[^"\\]++|\\.)*+"', re.DOTALL)
_STRING_END = re.compile(r'(?:[^"\\]++|\\.)*+"', re.DOTALL)
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[]{}["]', re.DOTALL)
_SPACE = re.compile(r"[ \t\r\n]*")
_DECODE = json.JSONDecoder().raw_decode


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], str, int]]:
    """(file, split), joined text and last row of each run of records that belong together."""
    files, splits, values = (batch.column(i).to_pylist() for i in range(3))
    first = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or (files[i], splits[i]) != (files[first], splits[first]):
            yield (files[first], splits[first]), "}".join(values[first:i]) + "}", i - 1
            first = i


def _effect(text: str, inside: bool) -> tuple[bool, int]:
    """Whether ``text`` ends inside a string, and how many brackets it opens, from one way to begin."""
    if inside:
        end = _STRING_END.match(text)
        if not end:
            return True, 0
        text = text[end.end() :]
    text, quote, _ = _STRING.sub("", text).partition('"')
    return bool(quote), text.count("{") + text.count("[") - text.count("}") - text.count("]")


def _reports(batches):
    """One row for each split: its effect on quotes and brackets from both ways to begin."""
    now, state = None, None
    names = ["file_index", "split", "is_array", "inside_0", "depth_0", "inside_1", "depth_1"]
    row = lambda: pa.RecordBatch.from_pylist([dict(zip(names, (*now, *state), strict=True))])
    for batch in batches:
        for key, text, _ in _texts(batch):
            if key != now:
                if now:
                    yield row()
                now, state = key, [text.lstrip("﻿ \t\r\n").startswith("["), False, 0, True, 0]
            effects = _effect(text, False), _effect(text, True)
            for at in (1, 3):
                inside, depth = effects[state[at]]
                state[at : at + 2] = inside, state[at + 1] + depth
    if now:
        yield row()


def _beginnings(reports: pd.DataFrame) -> pd.DataFrame:
    """How each split of one file really begins, and whether the file is one array."""
    reports = reports.sort_values("split")
    inside, depth, found = False, 0, []
    for r in reports.itertuples():
        found.append((r.file_index, r.split, inside, depth))
        inside, depth = (r.inside_1, depth + r.depth_1) if inside else (r.inside_0, depth + r.depth_0)
    # The last text ends without the brace that was added to it.
    good = bool(reports["is_array"].iloc[0]) and not inside and depth == -1
    return pd.DataFrame(found, columns=["file_index", "split", "inside", "depth"]).assign(good=good)


def _elements(text: str) -> Iterator[str]:
    """The elements in the text between two ends of objects at the top, or before the array's end."""
    at = _SPACE.match(text, text.startswith("﻿")).end()
    while text[at] != "]":
        if text[at] not in "[,":
            raise ValueError(f"not a JSON array: {text[at : at + 40]!r}")
        at = _SPACE.match(text, at + 1).end()
        if text[at] == "{":
            yield text[at:]
            return
        if text[at] == "]":
            return
        end = _DECODE(text, at)[1]
        yield text[at:end]
        at = _SPACE.match(text, end).end()


def _cut(batches):
    """Elements that lie inside a split (part 1), and its pieces of others: before its first end
    of an element (part 0) and after its last one (part 2)."""
    names = ["file_index", "split", "part", "place", "doc"]
    now, inside, depth, rest, ended, place = None, False, 0, [], False, 0

    def out(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        rows = []
        for key, text, last in _texts(batch):
            if key != now:
                if now and rest:
                    rows.append((*now, 2, 0, "".join(rest)))
                now, rest, ended, place = key, [], False, 0
                inside, depth = batch.column(3)[last].as_py(), batch.column(4)[last].as_py()
            first = at = 0
            if inside:
                end = _STRING_END.match(text)
                at, inside = (end.end(), False) if end else (len(text), True)
            for token in _TOKEN.finditer(text, at):
                sign = token[0]
                if sign == '"':
                    inside = True
                    break
                if sign in "{[":
                    depth += 1
                elif sign in "}]":
                    depth -= 1
                    if depth == 1 and sign == "}":
                        rest.append(text[first : token.end()])
                        first, whole, rest = token.end(), "".join(rest), []
                        if ended:
                            for doc in _elements(whole):
                                rows.append((*now, 1, place, doc))
                                place += 1
                        else:
                            rows.append((*now, 0, 0, whole))
                            ended = True
            if first < len(text):
                rest.append(text[first:])
        if rows:
            yield out(rows)
    if now and rest:
        yield out([(*now, 2, 0, "".join(rest))])


def _joined(batches):
    """The elements in the joined pieces, numbered from 0 for each join."""
    for batch in batches:
        rows = [(f, s, 0, i, doc) for f, s, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for i, doc in enumerate(_elements(text))]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(["file_index", "split", "part", "place", "doc"], r, strict=True)) for r in rows])


def read_json_arrays(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row for each element of the files' top-level arrays: ``seq, file, pos, doc``.

    ``seq`` numbers all elements in the order of the files, and ``pos`` those of one file, both
    from 0. ``doc`` is the element as it stands in the file, so absent keys and the types of
    values survive. A file that is not a JSON array raises an error.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    files = list_files(spark, paths).select("file_index", F.col("path").alias("file"))
    records = read_records(spark, paths, "}").select("file_index", "split", "value")
    reports = records.mapInArrow(
        _reports, "file_index long, split long, is_array boolean, inside_0 boolean, depth_0 long, inside_1 boolean, depth_1 long"
    )
    begins = reports.groupBy("file_index").applyInPandas(_beginnings, "file_index long, split long, inside boolean, depth long, good boolean")
    begins = begins.checkpoint()
    bad = files.join(begins.where("good"), "file_index", "left_anti").limit(5).collect()
    if bad:
        raise ValueError(f"not a JSON array: {', '.join(r.file for r in bad)}")

    cells = "file_index long, split long, part long, place long, doc string"
    # One row for each split, sent along so that the records stay in order.
    cut = records.join(F.broadcast(begins.drop("good")), ["file_index", "split"]).select("file_index", "split", "value", "inside", "depth")
    cut = cut.mapInArrow(_cut, cells).checkpoint()
    later = Window.partitionBy("file_index").orderBy(F.desc("split"), F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)
    pieces = cut.where("part != 1").withColumn("end", F.min(F.when(F.col("part") == 0, F.col("split"))).over(later))
    pieces = pieces.groupBy("file_index", "end").agg(F.array_sort(F.collect_list(F.struct("split", "part", "doc"))).alias("all"))
    # What follows the last end of an element stands behind all splits.
    pieces = pieces.select("file_index", F.coalesce("end", F.lit(2**62)).alias("split"), F.concat_ws("", "all.doc").alias("text"))
    elements = cut.where("part = 1").unionByName(pieces.mapInArrow(_joined, cells).checkpoint())

    # Two rows for each split at most.
    sizes = elements.groupBy("file_index", "split", "part").agg(F.count("*").alias("n"))
    before = lambda *by: F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy("file_index", "split", "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("file_index", "split", "part", before().alias("earlier"), before("file_index").alias("earlier_here"))
    found = elements.join(F.broadcast(sizes), ["file_index", "split", "part"]).join(F.broadcast(files), "file_index")
    return found.select((F.col("earlier") + F.col("place")).alias("seq"), "file", (F.col("earlier_here") + F.col("place")).alias("pos"), "doc")
