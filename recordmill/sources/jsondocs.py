"""JSON documents, one object per row, read through Spark's VARIANT type.

VARIANT keeps what the records need: whether a key is present at all (an absent key
is SQL NULL, a JSON null is a variant null) and the JSON type of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.text import DECIMAL_RE, INT_RE


def parse_doc(doc: Column) -> Column:
    """The document as VARIANT; null when it is not valid JSON.

    Of a repeated key the last value counts, which is a setting of the session.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(doc)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT: SQL NULL if absent, variant null if JSON null."""
    return F.variant_get(v, f"$['{key}']", "variant")


def as_string(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$['{key}']", "string")


def read_members(docs: DataFrame, keep: list[str], keys: list[str]) -> DataFrame:
    """``keep``, ``is_object``, and each key's value, JSON type and text, for :class:`Member`.

    Each step is a projection of its own. The rules below use these columns many times,
    while a document is searched once for each key.
    """
    # A valid document is an object if it opens with a brace.
    opens = F.ltrim(F.col("doc"), F.lit(" \t\r\n")).startswith("{")
    parsed = docs.select(*keep, parse_doc(F.col("doc")).alias("_v"), opens.alias("_opens"))
    values = parsed.select(
        *keep, (F.col("_v").isNotNull() & F.col("_opens")).alias("is_object"), *[member(F.col("_v"), k).alias(f"_value_{k}") for k in keys]
    )
    types = [F.schema_of_variant(f"_value_{k}").alias(f"_type_{k}") for k in keys]
    return values.select("*", *types, *[F.try_variant_get(f"_value_{k}", "$", "string").alias(f"_text_{k}") for k in keys])


class Member:
    """Typing rules for one key of the documents read by :func:`read_members`.

    JSON types are STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null) and so on.
    """

    def __init__(self, key: str):
        self.value, self.type, self.text = (F.col(f"_{part}_{key}") for part in ("value", "type", "text"))
        self.present = self.value.isNotNull()
        self.is_null = self._is("VOID")
        self.is_string = self._is("STRING")
        self.is_integer = self._is("BIGINT")
        self.is_boolean = self._is("BOOLEAN")
        self.is_number = F.coalesce(self.type.isin("BIGINT", "DOUBLE") | self.type.startswith("DECIMAL"), F.lit(False))

    def _is(self, json_type: str) -> Column:
        return F.coalesce(self.type == json_type, F.lit(False))

    def cast(self, kind: str) -> Column:
        """The value as ``kind``, null where it does not fit."""
        return self.text if kind == "string" else F.try_variant_get(self.value, "$", kind)

    def integer_field(self) -> Column:
        """A JSON integer, or a string of an optional sign and ASCII digits, as BIGINT."""
        return F.when(self.is_integer, self.cast("bigint")).when(self.is_string & self.text.rlike(INT_RE), self.text.try_cast("bigint"))

    def decimal_field(self) -> Column:
        """A JSON number, or a string holding a decimal number, as DOUBLE."""
        return F.when(self.is_number, self.cast("double")).when(self.is_string & self.text.rlike(DECIMAL_RE), self.text.try_cast("double"))


def object_keys(doc: Column) -> Column:
    """Distinct top-level keys of a JSON object document."""
    return F.array_distinct(F.json_object_keys(doc))
