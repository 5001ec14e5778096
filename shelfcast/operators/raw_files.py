"""Parse many raw CSV files at once, each using its own header.

The input has one row per line of text: ``line_id``, ``file_name`` and ``line_text``. Each header is
joined to its file's lines, so neither file count nor file size is limited by a single task.
Every parser returns all data lines, with the rejection reason of invalid lines in ``problem``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions import csv_fields
from shelfcast.functions.dates import is_month_label, parse_month_label
from shelfcast.functions.numbers import any_of
from shelfcast.functions.text import clean_name, is_blank, normalize
from shelfcast.operators.keyed import first_per_key, union_by_name
from shelfcast.operators.reshape import MEASURE_COLUMNS_BY_TYPE
from shelfcast.operators.skew import SkewedKeys, salted_join

LINE_COLUMNS = ("line_id", "file_name", "line_text")

# Rejection reason for every line in a file whose header cannot be parsed.
MALFORMED_HEADER = "malformed_header"


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS).filter(~is_blank(col("line_text")))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, with its ``raw_names`` and cleaned ``names``.

    Both are null if the header is malformed.
    """
    headers = first_per_key(_drop_blank_lines(lines), ["file_name"], "line_id")
    parsed = headers.withColumn("raw_names", csv_fields.split_fields(col("line_text")))
    return parsed.withColumn("names", transform("raw_names", clean_name))


def header_fields(lines: DataFrame) -> DataFrame:
    """Return every header field with its cleaned name and a ``status``: ok, empty or collision."""
    fields = file_headers(lines).select(
        "*", posexplode("names").alias("index", "clean_name")
    )
    name = col("clean_name")
    occurrences = size("names") - size(array_remove("names", name))
    return fields.select(
        "file_name",
        (col("index") + 1).alias("position"),
        get("raw_names", col("index")).alias("raw_name"),
        name,
        when(name == "", "empty")
        .when(occurrences > 1, "collision")
        .otherwise("ok")
        .alias("status"),
    )


def _join_headers(
    lines: DataFrame, headers: DataFrame, *header_cols: Column | str
) -> DataFrame:
    """Join ``header_cols`` to each line and split it into ``fields`` (null if it is malformed)."""
    header_metadata = headers.select(
        "file_name",
        when(col("names").isNotNull(), col("line_id")).alias("header_id"),
        array_size("names").alias("width"),
        *header_cols,
    )
    skewed_files = SkewedKeys.find(lines, ["file_name"])
    return (
        salted_join(
            _drop_blank_lines(lines),
            header_metadata,
            on=skewed_files,
            spread_by="line_id",
            how="inner",
        )
        .withColumn("fields", csv_fields.split_fields(col("line_text")))
        .withColumn("fields", when(size("fields") <= col("width"), col("fields")))
        .withColumn("is_data", ~col("line_id").eqNullSafe(col("header_id")))
    )


def _with_fields(
    lines: DataFrame, headers: DataFrame, names: Sequence[str], *header_cols: Column
) -> DataFrame:
    """Return data lines with a string column per name, null if the value or column is missing."""
    indexes = (_header_index(name).alias(name) for name in names)
    data_lines = _join_headers(lines, headers, *indexes, *header_cols).filter("is_data")
    return data_lines.withColumns({name: _field_at(col(name)) for name in names})


def _header_index(name: Column | str) -> Column:
    """Return the zero-based index of the first header field with this cleaned name, or -1."""
    return array_position("names", name).cast("int") - 1


def _field_at(index: Column) -> Column:
    return csv_fields.missing_to_null(get("fields", index))


def _when_malformed() -> Column:
    """Start the ``problem`` expression with the malformed header and malformed line checks."""
    no_header = col("header_id").isNull()
    no_fields = col("fields").isNull()
    return when(no_header, MALFORMED_HEADER).when(no_fields, "malformed")


def parse_records(
    lines: DataFrame,
    texts: Sequence[str],
    dates: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Parse the named columns from every data line.

    ``problem`` is the first failed check: malformed, bad_date or bad_number. Missing values and
    missing columns become null and do not invalidate the line.
    """
    parsers = dict.fromkeys(dates, csv_fields.to_day) | dict.fromkeys(
        numbers, csv_fields.to_number
    )

    def has_parse_error(names: Sequence[str]) -> Column:
        return any_of(
            col(name).isNotNull() & col(f"_{name}").isNull() for name in names
        )

    reject_reason = (
        _when_malformed()
        .when(has_parse_error(dates), "bad_date")
        .when(has_parse_error(numbers), "bad_number")
    )
    fields = _with_fields(lines, file_headers(lines), [*texts, *parsers])
    typed = fields.withColumns(
        {f"_{name}": parse(col(name)) for name, parse in parsers.items()}
    )
    parsed_cols = (col(f"_{name}").alias(name) for name in parsers)
    return typed.select(
        *LINE_COLUMNS, reject_reason.alias("problem"), *texts, *parsed_cols
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed records, without their raw text."""
    return parsed.filter(col("problem").isNull()).drop("problem", "line_text")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their line ID, file name, raw text and ``reason``."""
    return parsed.select(*LINE_COLUMNS, col("problem").alias("reason")).dropna(
        subset=["reason"]
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed data lines.

    A column is a bigint if every line has an integer, a double if all non-null values are numeric,
    and a string otherwise. In a file without data, every column is a string.
    """
    # Keep the header line but exclude it from the counts, so files without data still appear.
    is_valid_data = col("is_data") & col("fields").isNotNull()
    cells = (
        _join_headers(lines, file_headers(lines), "names")
        .select("*", posexplode("names").alias("index", "column_name"))
        .withColumn(
            "value",
            when(
                is_valid_data, csv_fields.missing_to_null(get("fields", col("index")))
            ),
        )
    )
    value = col("value")
    row_count = count_if(is_valid_data)
    inferred_type = (
        when((row_count == 0) | (count_if(~csv_fields.is_number(value)) > 0), "string")
        .when(count_if(csv_fields.is_bigint(value)) == row_count, "bigint")
        .otherwise("double")
    )
    return cells.groupBy(
        "file_name", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        row_count.alias("row_count"),
        count(value).alias("non_null"),
    )


def parse_sheets(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each line of the wide sheets in ``headers`` into product, type and ``cells``.

    A cell is the text under a valid month label. ``problem`` is the first failed check:
    malformed, missing_product or unknown_type.
    """
    months = transform(
        array_distinct(F.filter("names", is_month_label)),
        lambda label: struct(label.alias("label"), _header_index(label).alias("index")),
    )
    fields = _with_fields(lines, headers, ["productid", "type"], months.alias("months"))
    normalized = fields.withColumns(
        {name: normalize(col(name)) for name in ("productid", "type")}
    )
    reject_reason = (
        _when_malformed()
        .when(col("productid").isNull(), "missing_product")
        .when(
            col("type").isNull() | ~col("type").isin(*MEASURE_COLUMNS_BY_TYPE),
            "unknown_type",
        )
    )
    raw_values = transform("months.index", _field_at)
    cells = arrays_zip(col("months.label").alias("label"), raw_values.alias("text"))
    return normalized.select(
        *LINE_COLUMNS,
        reject_reason.alias("problem"),
        "productid",
        "type",
        cells.alias("cells"),
    )


def _explode_cells(sheets: DataFrame) -> DataFrame:
    cells = sheets.filter(col("problem").isNull()).select("*", inline("cells"))
    return cells.dropna(subset=["text"]).withColumn(
        "value", csv_fields.to_number(col("text"))
    )


def sheet_values(sheets: DataFrame) -> DataFrame:
    """Return one row per numeric cell in the valid lines of parsed sheets."""
    date = parse_month_label(col("label")).alias("date")
    values = _explode_cells(sheets).select(
        "productid", date, "type", "line_id", "value"
    )
    return values.dropna(subset=["value"])


def get_sheet_rejects(sheets: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the rejected lines, cells and month labels of parsed sheets."""

    def format_rejects(df: DataFrame, reason: str, detail: Column) -> DataFrame:
        return df.select(
            *LINE_COLUMNS, lit(reason).alias("reason"), detail.alias("detail")
        )

    label = col("label")
    invalid_cells = _explode_cells(sheets).filter(col("value").isNull())
    labels = headers.withColumn("label", explode("names"))
    invalid_labels = labels.filter(label.rlike(r"\A[0-9]+\z") & ~is_month_label(label))
    return union_by_name(
        [
            get_rejected_records(sheets),
            format_rejects(
                invalid_cells, "bad_number", concat_ws(": ", "label", "text")
            ),
            format_rejects(invalid_labels, "invalid_month", label),
        ]
    )
