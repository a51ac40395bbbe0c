"""Strict text-to-number parsing used when typing the raw feeds.

Raw feeds arrive as text. Each parser accepts exactly one spelling and turns
everything else into null instead of failing the job (ANSI casts would throw).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits (dispatch times and counts).
SIGNED_INTEGER = r"^-?[0-9]+\z"
# Decimal digits only (device timestamps).
DIGITS = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with white space around it, which a cast to double passes over.
PADDED_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
# A plain decimal, or a very large or small JSON number as Spark spells it when
# read as text: one digit before the point and a capital E. A JSON string such
# as "1e3" is neither.
JSON_NUMBER = r"^([+-]?[0-9]+(\.[0-9]+)?|-?[0-9]\.[0-9]+E-?[0-9]+)\z"


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def _guarded(text: Column, pattern: str, to: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(to))


def parse_signed_integer(c) -> Column:
    """Integer spelled as ``-?digits``; null otherwise (including overflow)."""
    return _guarded(_c(c), SIGNED_INTEGER, "bigint")


def parse_digits(c) -> Column:
    """Integer spelled with decimal digits only; null otherwise."""
    return _guarded(_c(c), DIGITS, "bigint")


def parse_decimal(c, trim: bool = True) -> Column:
    """Plain decimal number, with surrounding white space unless ``trim`` is off."""
    return _guarded(_c(c), PADDED_DECIMAL if trim else PLAIN_DECIMAL, "double")


def parse_json_number(c) -> Column:
    """A JSON member read as text: numbers and plain decimal strings give a double."""
    return _guarded(_c(c), JSON_NUMBER, "double")
