"""Column helpers and schema validation. None of these functions triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a table's schema does not meet an operator's requirements."""


def quote(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quote(name))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of ``types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return columns_of_type(df, StringType)


def other_columns(df: DataFrame, *names: str | None) -> list[str]:
    """Return the names of all columns except ``names``, in schema order."""
    return [name for name in df.columns if name not in names]


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> None:
    """Raise ``SchemaError`` unless ``df`` has all of ``names``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {missing}")


def require_schema(
    df: DataFrame, expected: StructType, table: str = "the table"
) -> None:
    """Raise ``SchemaError`` unless ``df`` has every expected column with its expected type."""
    require_columns(df, expected.names, table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"in {table}, " + "; ".join(mismatches))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``SchemaError`` if a column is missing."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Both mean missing, but Spark sums NaN and sorts it above any value."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns(
        {name: expr(f"nanvl({quote(name)}, null)") for name in float_cols}
    )
