"""Calendar month helpers. A month is stored as the date of its first day."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, lit, lpad, make_date, sin, substring, trunc, when

MONTHS_PER_YEAR = 12
MONTH_LABEL_PATTERN = r"(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"


def shift_month(day: datetime.date, months: int) -> datetime.date:
    """Shift a Python date by ``months`` and return the first day of the resulting month."""
    year, month = divmod(
        day.year * MONTHS_PER_YEAR + day.month - 1 + months, MONTHS_PER_YEAR
    )
    return datetime.date(year, month + 1, 1)


def month_start(date_col: Column) -> Column:
    """Truncate a date, timestamp or ISO string to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return a sequential month index, so that differences count calendar months."""
    return F.year(day) * MONTHS_PER_YEAR + F.month(day) - 1


def month_diff(end: Column, start: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``."""
    return month_index(end) - month_index(start)


def month_label(day: Column) -> Column:
    """Format a date as ``YYYYMM``."""
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def is_month_label(text: Column) -> Column:
    """True for a valid ``YYYYMM``."""
    return text.rlike(rf"\A{MONTH_LABEL_PATTERN}\z")


def parse_month_label(label: Column) -> Column:
    """Parse ``YYYYMM`` as the first day of that month; null for an invalid label."""
    year = substring(label, 1, 4)
    month = substring(label, 5, 2)
    return when(
        is_month_label(label), make_date(year.cast("int"), month.cast("int"), lit(1))
    )


def cyclical_month_features(day: Column) -> dict[str, Column]:
    """Encode the month as sine and cosine features, so December is adjacent to January."""
    angle = 2 * math.pi * F.month(day) / MONTHS_PER_YEAR
    return {"month_sin": sin(angle), "month_cos": cos(angle)}
