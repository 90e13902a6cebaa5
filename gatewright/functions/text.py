"""String validation, normalization and parsing expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email format accepted by the users table. Unlike $, \z rejects a trailing newline.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def is_email(column: str) -> Column:
    """Check whether the entire string is an email address. Null input yields null."""
    return F.col(column).rlike(EMAIL_PATTERN)


def is_blank(column: str) -> Column:
    """Check whether the string is null or empty. Whitespace-only strings are not considered blank."""
    return F.coalesce(column, F.lit("")) == ""


def exceeds_max_length(column: str, max_length: int | Column) -> Column:
    """Check whether the string is longer than ``max_length``. Null input yields false.

    Trailing spaces are ignored because the excess is truncated on insert.
    """
    return F.coalesce(F.length(F.rtrim(column)) > max_length, F.lit(False))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def parse_leading_integer(column: str, default: int) -> Column:
    """Parse the leading integer of a query-string value, falling back to ``default`` if it is missing or zero.

    The result is a double, so that a number of any length can be range-checked without overflow.
    """
    number = F.regexp_extract(column, r"\A\s*([+-]?[0-9]+)", 1).try_cast("double")
    return F.when(number != 0, number).otherwise(default)
