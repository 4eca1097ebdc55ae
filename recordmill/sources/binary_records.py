"""Binary record files decoded on the executors: pickled review lists and
MessagePack catalogue arrays.

Neither format splits, so the work scales with the number of files: Spark lists the
files, and each is read and decoded by one task, which hands its rows on in pieces. Of a
MessagePack array, a task holds one record and one piece of rows at a time, however long
the file is. A pickled list is loaded whole. The driver never sees file contents.

Unpickling can run code named by the file. The decoder refuses every class or
function reference (``find_class`` always fails), so only plain containers,
strings and numbers load; a file that names anything else is reported, not run.
"""

from __future__ import annotations

import io
import itertools
import json
import pickle
import struct
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.session import ensure_checkpoint_dir, ship_package
from recordmill.sources.byte_ranges import BLOCK, open_file
from recordmill.sources.files import list_streams

#: Decoded rows that a task hands on at once.
PIECE_ROWS = 10_000

REVIEW_FIELDS = ["name", "comment", "convenience", "functionality", "rating", "security"]
REVIEW_ROW_SCHEMA = (
    "file string, file_index bigint, pos bigint, name string, comment string, convenience bigint, "
    "functionality bigint, rating double, security bigint, error string"
)
DOC_ROW_SCHEMA = "file string, file_index bigint, pos bigint, doc string, error string"


class _PlainUnpickler(pickle.Unpickler):
    """An unpickler that loads only built-in containers and scalars."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refused reference to {module}.{name}")


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _float_or_none(v):
    if isinstance(v, bool):
        return None
    return float(v) if isinstance(v, (int, float)) else None


def _str_or_none(v):
    return v if isinstance(v, str) else None


def _review_rows(path: str, index: int, file: io.BufferedIOBase, size: int) -> Iterator[tuple]:
    try:
        records = _PlainUnpickler(file).load()
    except Exception as exc:
        yield (path, index, None, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")
        return
    if not isinstance(records, (list, tuple)):
        yield (path, index, None, None, None, None, None, None, None, "not a sequence of records")
        return
    for pos, rec in enumerate(records):
        if not isinstance(rec, dict):
            yield (path, index, pos, None, None, None, None, None, None, "record is not a dict")
            continue
        yield (
            path, index, pos, _str_or_none(rec.get("name")), _str_or_none(rec.get("comment")),
            _int_or_none(rec.get("convenience")), _int_or_none(rec.get("functionality")),
            _float_or_none(rec.get("rating")), _int_or_none(rec.get("security")), None,
        )


def _opened(path: str, content: bytes | None) -> tuple[io.BufferedIOBase, int]:
    """A file to read from its beginning, and its size; without ``content`` it is opened by its path."""
    if content is not None:
        return io.BytesIO(content), len(content)
    file = open_file(path)
    return io.BufferedReader(file, BLOCK), file.size()


def _pieces(
    batches: Iterator[pd.DataFrame], decode: Callable[[str, int, io.BufferedIOBase, int], Iterator[tuple]], columns: list[str]
) -> Iterator[pd.DataFrame]:
    """The decoded rows of every file, at most ``PIECE_ROWS`` at a time."""
    for batch in batches:
        for path, index, content in zip(batch["path"], batch["file_index"], batch["content"]):
            file, size = _opened(path, content)
            with file:
                for rows in itertools.batched(decode(path, int(index), file, size), PIECE_ROWS):
                    yield pd.DataFrame(rows, columns=columns)


def _decode_reviews(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for out in _pieces(batches, _review_rows, ["file", "file_index", "pos", *REVIEW_FIELDS, "error"]):
        for c in ("pos", "convenience", "functionality", "security", "file_index"):
            out[c] = out[c].astype("Int64")
        out["rating"] = out["rating"].astype("float64")
        yield out


def decode_review_pickles(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(reviews, refused). ``reviews`` has seq (file order in ``paths``, then position),
    file, pos and the review fields; ``refused`` has one row per file that failed."""
    ship_package(spark)
    decoded = list_streams(spark, paths).mapInPandas(_decode_reviews, REVIEW_ROW_SCHEMA)
    return _with_seq(decoded.filter(F.col("error").isNull())).drop("error"), decoded.filter(
        F.col("error").isNotNull()
    ).select("file", "pos", "error")


def _with_seq(df: DataFrame) -> DataFrame:
    from recordmill.operators.numbering import dense_number

    ordered = df.withColumn("_order", F.col("file_index") * F.lit(1 << 40) + F.col("pos"))
    return dense_number(ordered, ["_order"], name="seq", start=0).drop("_order", "file_index")


class _MsgpackReader:
    """Reads the MessagePack types a catalogue uses, from a file of ``size`` bytes: nil,
    booleans, integers, floats, strings, binary, arrays and maps."""

    def __init__(self, file: io.BufferedIOBase, size: int):
        self.file, self.size = file, size
        self.i = 0

    def _take(self, n: int) -> bytes:
        if self.i + n > self.size:
            raise ValueError("truncated MessagePack data")
        self.i += n
        return self.file.read(n)

    def _unpack(self, fmt: str):
        return struct.unpack(fmt, self._take(struct.calcsize(fmt)))[0]

    def elements(self) -> Iterator | None:
        """The elements of the array that the file holds, read one by one; None if it holds another value."""
        b = self._take(1)[0]
        sizes = {0xDC: ">H", 0xDD: ">I"}
        if b in sizes:
            n = self._unpack(sizes[b])
        elif 0x90 <= b <= 0x9F:
            n = b & 0x0F
        else:
            self._value(b)
            return None
        return (self.value() for _ in range(n))

    def value(self):
        return self._value(self._take(1)[0])

    def _value(self, b: int):
        if b <= 0x7F:
            return b
        if b >= 0xE0:
            return b - 0x100
        if 0x80 <= b <= 0x8F:
            return self._map(b & 0x0F)
        if 0x90 <= b <= 0x9F:
            return [self.value() for _ in range(b & 0x0F)]
        if 0xA0 <= b <= 0xBF:
            return self._take(b & 0x1F).decode("utf-8")
        simple = {0xC0: None, 0xC2: False, 0xC3: True}
        if b in simple:
            return simple[b]
        sized = {
            0xC4: (">B", "bin"), 0xC5: (">H", "bin"), 0xC6: (">I", "bin"),
            0xD9: (">B", "str"), 0xDA: (">H", "str"), 0xDB: (">I", "str"),
            0xDC: (">H", "array"), 0xDD: (">I", "array"), 0xDE: (">H", "map"), 0xDF: (">I", "map"),
        }
        if b in sized:
            fmt, kind = sized[b]
            n = self._unpack(fmt)
            if kind == "bin":
                return self._take(n)
            if kind == "str":
                return self._take(n).decode("utf-8")
            if kind == "array":
                return [self.value() for _ in range(n)]
            return self._map(n)
        numbers = {
            0xCA: ">f", 0xCB: ">d", 0xCC: ">B", 0xCD: ">H", 0xCE: ">I", 0xCF: ">Q",
            0xD0: ">b", 0xD1: ">h", 0xD2: ">i", 0xD3: ">q",
        }
        if b in numbers:
            return self._unpack(numbers[b])
        raise ValueError(f"unsupported MessagePack type byte 0x{b:02x}")

    def _map(self, n: int) -> dict:
        out = {}
        for _ in range(n):
            k = self.value()
            out[k] = self.value()
        return out


def _doc_rows(path: str, index: int, file: io.BufferedIOBase, size: int) -> Iterator[tuple]:
    """A row for each record. If the file turns out to be damaged, the last row says so and has no ``pos``."""
    reader = _MsgpackReader(file, size)
    try:
        records = reader.elements() if size else ()
        for pos, rec in enumerate(records or ()):
            try:
                doc, error = json.dumps(rec, ensure_ascii=False), None
            except (TypeError, ValueError) as exc:
                doc, error = None, f"{type(exc).__name__}: {exc}"
            yield (path, index, pos, doc, error)
        if reader.i != size:
            raise ValueError("trailing bytes after the top-level array")
    except Exception as exc:
        yield (path, index, None, None, f"{type(exc).__name__}: {exc}")
        return
    if records is None:
        yield (path, index, None, None, "top level is not an array")


def _decode_docs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for out in _pieces(batches, _doc_rows, ["file", "file_index", "pos", "doc", "error"]):
        out["pos"] = out["pos"].astype("Int64")
        out["file_index"] = out["file_index"].astype("Int64")
        yield out


def decode_product_msgpack(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(docs, refused). ``docs`` has seq, file, pos and doc, each record as a JSON
    object text in which an absent key stays absent and a nil value is ``null``;
    ``refused`` lists undecodable files or records. An empty file holds no records."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Each file is decoded once; whether it is damaged is known only at its end.
    decoded = list_streams(spark, paths).mapInPandas(_decode_docs, DOC_ROW_SCHEMA).checkpoint()
    damaged = decoded.where("pos IS NULL")
    whole = decoded.join(F.broadcast(damaged.select("file_index")), "file_index", "left_anti")
    docs = _with_seq(whole.where("error IS NULL")).select("seq", "file", "pos", "doc")
    refused = whole.where("error IS NOT NULL").select("file", "pos", "error")
    return docs, refused.unionByName(damaged.select("file", "pos", "error"))
