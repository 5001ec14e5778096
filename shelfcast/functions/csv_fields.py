"""Expressions for splitting CSV lines and casting their fields.

Spark's ``from_csv`` requires one schema for all lines and tolerates stray quotes. Each raw export
has its own header, and malformed lines must be distinguished from valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_BIGINT = r"\A-?[0-9]{1,18}\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into its unquoted fields; null if it has a stray or unclosed quote."""
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(~line.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD), transform(quoted_fields, _unquote)
    )


def missing_to_null(field: Column) -> Column:
    """Return the field, or null if it is one of ``MISSING_TOKENS``."""
    return when(~field.isin(*MISSING_TOKENS), field)


def is_number(field: Column) -> Column:
    """True for digits with an optional leading minus sign and an optional fractional part."""
    return field.rlike(_NUMBER)


def is_bigint(field: Column) -> Column:
    """True for an integer of at most 18 digits, which is guaranteed to fit in a bigint."""
    return field.rlike(_BIGINT)


def to_number(field: Column) -> Column:
    """Parse a numeric field as a double; null for anything else."""
    return when(is_number(field), field.try_cast("double"))


def to_day(field: Column) -> Column:
    """Parse ``YYYY-MM-DD``, with or without ``HH:MM:SS``, as a date; null for anything else."""
    return when(field.rlike(_DATE), substring(field, 1, 10).try_cast("date"))
