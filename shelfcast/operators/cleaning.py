"""Schema-agnostic cleaning: normalize headers, deduplicate, handle nulls, then normalize text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from shelfcast.columns import (
    SchemaError,
    column,
    nan_to_null,
    numeric_columns,
    other_columns,
    text_columns,
)
from shelfcast.functions.numbers import row_sum, or_zero
from shelfcast.functions.text import clean_column_name, normalize
from shelfcast.operators.missing import GapStrategy, GapTreatment
from shelfcast.storage import materialize

DUPLICATE_COUNT = "_copies"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize column names, raising ``SchemaError`` if any end up empty or duplicated."""
    names = [clean_column_name(name) for name in df.columns]
    name_counts = Counter(names)
    invalid = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid:
        raise SchemaError(f"these headers give empty or colliding names: {invalid}")
    return df.toDF(*names)


def deduplicate_with_counts(df: DataFrame, position: str | None = None) -> DataFrame:
    """Deduplicate on all columns but ``position``, keeping its minimum and an occurrence count."""
    min_position = [F.min(position).alias(position)] if position else []
    grouped = nan_to_null(df).groupBy(*map(column, other_columns(df, position)))
    return grouped.agg(F.count("*").alias(DUPLICATE_COUNT), *min_position).select(
        *map(column, df.columns), DUPLICATE_COUNT
    )


def drop_duplicates(df: DataFrame, position: str | None = None) -> DataFrame:
    """Deduplicate on all columns but ``position``, keeping the first row. Nulls compare equal."""
    return deduplicate_with_counts(df, position).drop(DUPLICATE_COUNT)


def normalize_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim and lowercase ``columns`` (default: all string columns). Blank strings become null."""
    columns = text_columns(df) if columns is None else columns
    return df.withColumns({name: normalize(column(name)) for name in columns})


@dataclass(frozen=True)
class TableCleaner:
    """Cleans one table, given its deduplicated rows and the null handling fitted on them.

    Text is normalized last, so rows that differ only in case or surrounding whitespace are not
    deduplicated, and blank strings become null rather than the placeholder.
    """

    distinct_rows: DataFrame
    gaps: GapTreatment

    @classmethod
    def prepare(
        cls, df: DataFrame, strategy: GapStrategy, position: str | None = None
    ) -> TableCleaner:
        """Build a cleaner for ``df``. ``position`` names an ordering column that is not data.

        Deduplicated rows are materialized so the statistics, report and cleaned table share one
        shuffle. Nulls are counted in the same pass, to skip statistics for columns without any.
        """
        deduped = deduplicate_with_counts(normalize_headers(df), position)
        observation = Observation()
        null_counts = (
            count_if(column(name).isNull()).alias(name) for name in deduped.columns
        )
        rows = materialize(deduped.observe(observation, *null_counts))
        non_null_columns = [
            name for name, count in observation.get.items() if count == 0
        ]
        return cls(
            rows,
            strategy.fit(
                rows, other_columns(rows, position, DUPLICATE_COUNT), non_null_columns
            ),
        )

    def result(self) -> DataFrame:
        """Return the cleaned table."""
        return normalize_text(self.gaps.apply(self.distinct_rows.drop(DUPLICATE_COUNT)))

    def changes(self) -> DataFrame:
        """Return a single-row summary of how many rows and cells each step changed."""
        df = self.distinct_rows
        is_retained = self.gaps.keeps_row

        def count_cells(conditions: Sequence[Column]) -> Column:
            per_row = row_sum(
                when(condition, 1).otherwise(0) for condition in conditions
            )
            return or_zero(F.sum(when(is_retained, per_row)))

        def count_imputed(names: Sequence[str]) -> Column:
            imputed_columns = [
                name for name in names if self.gaps.fills.get(name) is not None
            ]
            return count_cells([column(name).isNull() for name in imputed_columns])

        texts = [self.gaps.filled(name) for name in text_columns(df)]
        rows_in = or_zero(F.sum(DUPLICATE_COUNT))
        return df.agg(
            rows_in.alias("rows_in"),
            (rows_in - F.count("*")).alias("duplicates_dropped"),
            count_if(~is_retained).alias("incomplete_dropped"),
            count_if(is_retained).alias("rows_out"),
            count_imputed(numeric_columns(df)).alias("numbers_filled"),
            count_imputed(other_columns(df, *numeric_columns(df))).alias(
                "texts_filled"
            ),
            count_cells([normalize(text) != text for text in texts]).alias(
                "texts_changed"
            ),
            count_cells(
                [text.isNotNull() & normalize(text).isNull() for text in texts]
            ).alias("texts_emptied"),
        )


def clean(
    df: DataFrame,
    numeric: str = "median",
    text: str = "placeholder",
    position: str | None = None,
) -> DataFrame:
    """Normalize headers, deduplicate rows, handle missing values and normalize text."""
    return TableCleaner.prepare(df, GapStrategy(numeric, text), position).result()
