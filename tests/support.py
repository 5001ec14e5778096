"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import csv
import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import create_small_dataframe


def month(offset: int, year: int = 2023) -> datetime.date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return datetime.date(year + offset // 12, offset % 12 + 1, 1)


def make_series(spark: SparkSession, **sales: Sequence[float | None]) -> DataFrame:
    """Build monthly sales series starting in January 2023, using each keyword as a product ID."""
    rows = [
        (product, month(offset), value)
        for product, values in sales.items()
        for offset, value in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "productid string, date date, sales_units double"
    )


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by ``order_by`` (by default, the column itself)."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def read_csv_rows(output_dir: Path) -> list[dict[str, str]]:
    """Read CSV part files in filename order using the standard library."""
    rows = []
    for path in sorted(output_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: Iterable) -> tuple:
        exact = [(v is None, v) for v, is_float in zip(row, float_mask) if not is_float]
        rounded = [
            (v is None, round(v or 0, 6))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
