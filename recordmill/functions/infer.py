"""Per-value type inference for raw record text.

Both rules give a struct ``kind, long_value, double_value, bool_value, text_value``,
where only the column of the chosen kind is set and ``text_value`` keeps the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordmill.functions.text import DOTTED_DECIMAL_RE, parse_bool_text, parse_long, parse_unsigned_long

INFERRED_FIELDS = ["kind", "long_value", "double_value", "bool_value", "text_value"]


def _typed(kind: Column, long_v: Column, double_v: Column, bool_v: Column, text: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        F.when(kind == "long", long_v).cast("bigint").alias("long_value"),
        F.when(kind == "double", double_v).cast("double").alias("double_value"),
        F.when(kind == "boolean", bool_v).cast("boolean").alias("bool_value"),
        text.alias("text_value"),
    )


def infer_value(text: Column) -> Column:
    """Decimal (with a dot), else true/false in any case, else 64-bit integer, else text."""
    double_v = F.when(text.contains(".") & text.rlike(DOTTED_DECIMAL_RE), text.try_cast("double"))
    bool_v = parse_bool_text(text)
    long_v = parse_long(text)
    kind = (
        F.when(double_v.isNotNull(), F.lit("double"))
        .when(bool_v.isNotNull(), F.lit("boolean"))
        .when(long_v.isNotNull(), F.lit("long"))
        .otherwise(F.lit("string"))
    )
    return _typed(kind, long_v, double_v, bool_v, text)


def infer_value_lossy(text: Column) -> Column:
    """The lossy opt-in rule: with a dot, decimal or text; all digits, integer;
    anything else a boolean that is true only for true in any case."""
    has_dot = text.contains(".")
    double_v = F.when(has_dot & text.rlike(DOTTED_DECIMAL_RE), text.try_cast("double"))
    long_v = parse_unsigned_long(text)
    bool_v = F.lower(text) == "true"
    kind = (
        F.when(has_dot & double_v.isNotNull(), F.lit("double"))
        .when(has_dot, F.lit("string"))
        .when(long_v.isNotNull(), F.lit("long"))
        .otherwise(F.lit("boolean"))
    )
    return _typed(kind, long_v, double_v, bool_v, text)
