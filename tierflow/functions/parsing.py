"""Parse numbers and timestamps from strings. Malformed or overflowing values become null instead of raising.

The parsers validate the format first because Spark's casts are too permissive for point-of-sale data:
``12.5d`` casts to a double, and ``09:30:00`` casts to a timestamp on the date the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.text import to_string

_WHITESPACE = " \t\n\x0b\f\r"
_INTEGER = r"[+-]?\d++"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = _PLAIN_NUMBER + r"(?:[eE][+-]?\d++)?"
_DATE = r"\d{4}-\d\d?-\d\d?"
_DATETIME_MINUTES = _DATE + r"[ T]\d\d?:\d\d?"
_DATETIME_SECONDS = _DATETIME_MINUTES + r":\d\d?(?:\.\d++)?"
_UTC_OFFSET = r"(?: ?(?:Z|[+-]\d\d?(?::?\d\d)?))"
_STANDARD_TIMESTAMP = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def _cast_if_matches(column: Column | str, pattern: str, data_type: str) -> Column:
    text = to_string(column)
    return F.when(_matches_pattern(text, pattern), text.try_cast(data_type))


def to_id(name: str) -> Column:
    """Cast a business key to bigint."""
    return F.col(name).try_cast("bigint")


def to_int(column: Column | str) -> Column:
    """Parse an optionally signed integer. Values with a fractional part become null."""
    return _cast_if_matches(column, _INTEGER, "int")


def to_decimal(column: Column | str, precision: int, scale: int = 2) -> Column:
    """Parse a decimal in plain or scientific notation, rounding ties away from zero."""
    text = to_string(column)
    data_type = f"decimal({precision},{scale})"
    # Check the magnitude as a double first, because a decimal cast would expand a huge exponent digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    bounded = F.when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < 10.0**precision, text
    )
    return (
        F.when(_matches_pattern(text, _PLAIN_NUMBER), text)
        .when(_matches_pattern(text, _NUMBER), bounded)
        .try_cast(data_type)
    )


def to_double(column: Column | str) -> Column:
    """Parse a double. NaN and infinity are accepted here and left for range rules to reject."""
    return _cast_if_matches(column, rf"{_NUMBER}|(?i:nan|[+-]?inf(?:inity)?)", "double")


def to_instant(name: str) -> Column:
    """Parse a timestamp from a year-month-day date with an optional time and offset. The offset defaults to UTC.

    Timestamp columns pass through unchanged.
    """
    column = F.col(name)
    text = to_string(column)
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    normalised = (
        F.when(_matches_pattern(text, _DATETIME_SECONDS + _UTC_OFFSET), text)
        .when(_matches_pattern(text, _DATETIME_SECONDS), F.concat(trimmed, F.lit("Z")))
        .when(
            _matches_pattern(text, _DATETIME_MINUTES + _UTC_OFFSET),
            F.regexp_replace(text, _DATETIME_MINUTES, "$0:00"),
        )
        .when(
            _matches_pattern(text, _DATETIME_MINUTES), F.concat(trimmed, F.lit(":00Z"))
        )
        .when(_matches_pattern(text, _DATE), F.concat(trimmed, F.lit(" 00:00:00Z")))
    )
    # Fast path: the time zone lookup dominates parsing cost, so skip it for the standard format.
    since_epoch = text.try_cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (
        F.when(F.typeof(column) == "timestamp", column.try_cast("timestamp"))
        .when(
            text.rlike(_STANDARD_TIMESTAMP),
            F.timestamp_seconds(since_epoch.cast("bigint")),
        )
        .otherwise(normalised.try_cast("timestamp"))
    )
