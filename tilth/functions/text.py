"""Strict parsers for text from workbook cells and logger files.

Spark's casts are too permissive here: they accept ``1d`` as a number and ``2026`` as a date.
Each parser validates the format first and returns null for invalid input.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.times import combine_date_and_seconds
from tilth.functions.values import column, finite_or_null

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d{1,18} *+\z"
_DATE_PATTERN = rf"\A *+({_DAY_PATTERN})(?: |\z)"
_TIME_PATTERN = r"\A *+(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d *+\z"
_TIMESTAMP_PATTERN = rf"\A{_DAY_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Placeholder strings that users and tools write for missing values.
NULL_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "NULL",
        "null",
        "None",
        "<NA>",
    ),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)


def is_blank(text: str | Column) -> Column:
    """Check whether a cell is null, one of the ``NULL_MARKERS``, or an infinite number."""
    text = column(text)
    return (
        text.isNull()
        | text.isin(*NULL_MARKERS)
        | (is_number(text) & finite_or_null(text.try_cast("double")).isNull())
    )


def is_number(text: str | Column) -> Column:
    """Check whether the text is a decimal number, with an optional sign and exponent."""
    return column(text).rlike(_NUMBER_PATTERN)


def as_number(text: str | Column) -> Column:
    """Parse text as a double. Return null for ``NAN``, ``INF``, ``NA`` and decimal commas."""
    text = column(text)
    return F.when(is_number(text), finite_or_null(text.try_cast("double")))


def as_integer(text: str | Column) -> Column:
    """Parse text as an integer of at most 18 digits."""
    text = column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_date(text: str | Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing text after a space."""
    return F.regexp_extract(column(text), _DATE_PATTERN, 1).try_cast("date")


def as_clock_seconds(text: str | Column) -> Column:
    """Parse ``H:mm:ss`` or ``HH:mm:ss`` as seconds since midnight."""
    text = column(text)
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.trim(text).try_cast("interval hour to second").cast("int"),
    )


def as_date_time(text: str | Column) -> Column:
    """Parse a date and time, defaulting to midnight if the time is missing or invalid."""
    time_text = F.substr(F.ltrim(column(text)), F.lit(len("yyyy-MM-dd ")))
    return combine_date_and_seconds(
        as_date(text), F.zeroifnull(as_clock_seconds(time_text))
    )


def as_timestamp(text: str | Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    text = column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


PARSERS = {
    "integer": as_integer,
    "number": as_number,
    "date": as_date,
    "clock": as_clock_seconds,
    "datetime": as_date_time,
    "timestamp": as_timestamp,
    "text": column,
}


def parse_as(kind: str, text: str | Column) -> Column:
    """Parse text with the parser registered for ``kind`` in ``PARSERS``."""
    if kind not in PARSERS:
        raise ValueError(f"Unknown column kind {kind!r}; use one of {sorted(PARSERS)}")
    return PARSERS[kind](text)


def unquoted(field: Column) -> Column:
    """Strip one pair of enclosing double quotes from a field."""
    return F.when(
        field.like('"%"'), field.substr(F.lit(2), F.length(field) - 2)
    ).otherwise(field)


def normalize_name(text: str | Column) -> Column:
    """Normalise a name for comparison by trimming spaces and lowercasing ASCII letters."""
    return F.translate(
        F.trim(column(text)), string.ascii_uppercase, string.ascii_lowercase
    )
