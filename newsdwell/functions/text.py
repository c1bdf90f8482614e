"""Parsers for numbers, times and words in string columns. Malformed input yields null instead of an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName, as_column

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def non_blank(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", as_column(text))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    return _cast_if_matches(F.trim(text), _INTEGER, "long")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects ``NaN``, ``Infinity`` and ``12d``."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def parse_duration(text: ColumnOrName) -> Column:
    """Parse ``minutes:seconds`` or a plain number of seconds into a duration in seconds."""
    parts = F.split(text, ":")
    minutes, seconds = (parse_integer(F.get(parts, index)) for index in (0, 1))
    return F.when(as_column(text).contains(":"), 60.0 * minutes + seconds).otherwise(
        parse_decimal(text)
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` from the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _cast_if_matches(as_column(text), _DATE_AND_TIME, "timestamp_ntz")


def words(text: ColumnOrName) -> Column:
    """Tokenise the text into lower-cased sequences of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
