"""Column expressions for cleaning and typing raw text values.

All helpers return JVM-side Column expressions, so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.strip() removes: every code point that is white
# space by Python's rule (ASCII white space, the information separators, NEL, no-break
# space and the Unicode space separators).
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Integer text: optional sign and ASCII digits.
INT_RE = r"^[+-]?[0-9]+\z"
# Unsigned integer text: ASCII digits only.
DIGITS_RE = r"^[0-9]+\z"
# Decimal number with exactly one dot and at least one digit, optional exponent.
DOTTED_DECIMAL_RE = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number spelling accepted for price changes.
NAN_RE = r"^[+-]?(?i:nan)\z"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space, including carriage returns and Unicode spaces.

    A character-set trim, not a regular expression, so it stays cheap on long lines.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def parse_long(c: Column) -> Column:
    """Integer text (optional sign, ASCII digits, within 64 bits) as BIGINT, else null."""
    return F.when(c.rlike(INT_RE), c.try_cast("bigint"))


def parse_unsigned_long(c: Column) -> Column:
    """ASCII digits within 64 bits as BIGINT, else null."""
    return F.when(c.rlike(DIGITS_RE), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """Decimal number text as DOUBLE, else null."""
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def parse_decimal_or_nan(c: Column) -> Column:
    """Decimal number or nan (any case) as DOUBLE, else null."""
    return F.when(c.rlike(NAN_RE), F.lit(float("nan"))).otherwise(parse_decimal(c))


def parse_bool_text(c: Column) -> Column:
    """true/false in any case as BOOLEAN, else null."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def is_exactly_true(c: Column) -> Column:
    """True only for the exact text True; null and anything else give false."""
    return F.coalesce(c == F.lit("True"), F.lit(False))
