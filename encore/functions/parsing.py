"""Parsing of landed CSV text into typed values.

Rules: values are trimmed; a small set of tokens means "missing"; numbers are
plain decimal numerals truncated toward zero; times are real calendar times
written ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value, compared case-insensitively after trimming.
MISSING_TOKENS = ["", "na", "n/a", "null", "nan"]

# A plain decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The two accepted time layouts.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Check names, in the order a line is checked.
CHECK_ORDER = ["missing_value", "bad_date", "bad_number", "not_positive"]


def trimmed(col: Column) -> Column:
    return F.trim(col)


def is_missing(col: Column) -> Column:
    """True for null or for a missing-value token."""
    return col.isNull() | F.lower(F.trim(col)).isin(MISSING_TOKENS)


def present(col: Column) -> Column:
    """The trimmed value, or null when it is missing."""
    return F.when(is_missing(col), F.lit(None).cast("string")).otherwise(F.trim(col))


def parse_integer(col: Column) -> Column:
    """A decimal numeral truncated toward zero as bigint; null when not a numeral."""
    text = present(col)
    numeric = F.when(text.rlike(DECIMAL_NUMERAL), text)
    # Only the digits before the point count; "-.5" has none and is 0.
    whole = F.regexp_replace(numeric, r"\..*$", "")
    return F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole).try_cast("bigint")


def parse_time(col: Column) -> Column:
    """A calendar-valid ``yyyy-MM-dd[ HH:mm:ss]`` as timestamp_ntz; null otherwise."""
    text = present(col)
    return F.when(text.rlike(DATE_TEXT), text).try_cast("timestamp_ntz")


def is_bad_number(col: Column) -> Column:
    """Present but not a usable integer numeral."""
    return ~is_missing(col) & parse_integer(col).isNull()


def is_bad_time(col: Column) -> Column:
    return ~is_missing(col) & parse_time(col).isNull()
