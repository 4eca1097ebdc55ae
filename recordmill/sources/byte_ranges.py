"""A data source that reads files by byte ranges, also those that Spark's own readers pass over.

Spark skips every file whose name starts with ``_`` or ``.``, even when it is named. This
source takes a list of files, cuts them into ranges and reads each range in its own task.
A range holds the records that begin in it, so a record is read once wherever it ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_BYTES = 128 * 2**20
#: Bytes read at once, and of records handed on together.
BLOCK = 4 * 2**20


def open_file(path: str):
    """The file at a URI such as ``file:/data/x`` or ``hdfs://host/x``, opened for random access."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest if colon else path).lstrip("/"))
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def records(path: str, start: int, end: int, separator: bytes) -> Iterator[bytes]:
    """The records that begin in ``[start, end)``; an empty separator makes the whole file one record."""
    with open_file(path) as file:
        if not separator:
            yield file.read()
            return
        # A record begins at 0 or right after a separator, which may end just before the range.
        at, rest, skipping = max(0, start - len(separator)), b"", start > 0
        file.seek(at)
        while at < end or skipping:
            # Reading ever more of a long record keeps the copying in proportion to its length.
            block = file.read(max(BLOCK, len(rest)))
            *whole, rest = (rest + block).split(separator)
            for record in whole:
                if not skipping:
                    if at >= end:
                        return
                    yield record
                at, skipping = at + len(record) + len(separator), False
            if not block:
                if rest and not skipping and at < end:
                    yield rest
                return


class _Range(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class _Reader(DataSourceReader):
    def __init__(self, files: list, separator: bytes, size: int):
        self.files, self.separator, self.size = files, separator, size

    def partitions(self) -> list[_Range]:
        step = lambda length: self.size if self.separator else max(length, 1)
        return [_Range(path, at, min(at + step(length), length)) for path, length in self.files for at in range(0, length, step(length))]

    def read(self, part: _Range) -> Iterator[pa.RecordBatch]:
        held, size, place = [], 0, 0

        def batch():
            n = len(held)
            columns = [pa.array([part.path] * n), pa.array([part.start] * n), pa.array(range(place - n, place)), pa.array(held, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["path", "split", "place", "value"])

        for record in records(part.path, part.start, part.end, self.separator):
            held.append(record)
            size, place = size + len(record), place + 1
            if size >= BLOCK or len(held) >= 10_000:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()


class ByteRanges(DataSource):
    """Format ``byte_ranges``, with options ``files`` (JSON pairs of path and length), ``separator`` and ``range_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "byte_ranges"

    def schema(self) -> str:
        return "path string, split bigint, place bigint, value binary"

    def reader(self, schema) -> _Reader:
        size = int(self.options.get("range_bytes", RANGE_BYTES))
        return _Reader(json.loads(self.options["files"]), json.loads(self.options["separator"]).encode(), size)
