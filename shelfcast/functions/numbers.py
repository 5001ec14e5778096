"""Rounding and null-aware arithmetic.

All rounding is half to even on doubles. Money is scaled to cents before rounding, matching NumPy.
Spark's ``round`` and ``bround`` use the decimal representation and can give different results.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when


def whole_units(value: Column) -> Column:
    """Round to a whole number."""
    return rint(value)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, so that sums are independent of row order."""
    return rint(amount * 100)


def two_places(value: Column) -> Column:
    """Round to two decimal places."""
    return to_cents(value) / 100


def sum_money(amount: Column) -> Column:
    """Aggregate: sum amounts after rounding each to the nearest cent."""
    return F.sum(to_cents(amount)) / 100


def not_negative(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip values to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def or_zero(value: Column) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def growth(current: Column, earlier: Column) -> Column:
    """Change as a fraction of ``earlier``; 0 if ``earlier`` is zero or either value is null."""
    return or_zero(try_divide(current - earlier, earlier))


def row_sum(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise; 0 if no columns are given."""
    return reduce(operator.add, terms, lit(0).cast("long"))


def row_mean(values: Iterable[Column]) -> Column:
    """Average columns row-wise, ignoring nulls; null if all values are null."""
    values = list(values)
    non_null_count = row_sum(value.isNotNull().cast("int") for value in values)
    return try_divide(row_sum(map(or_zero, values)), non_null_count)


def any_of(conditions: Iterable[Column]) -> Column:
    """True where at least one condition holds; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every condition holds; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))
