"""Readers for external CSV files whose column types are unknown and whose row order matters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from shelfcast.columns import column, other_columns
from shelfcast.functions import csv_fields
from shelfcast.functions.text import clean_column_name
from shelfcast.sources.outputs import is_output
from shelfcast.storage import materialize

_DOUBLE_PATTERN = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"

_CORRUPT_RECORD_COLUMN = "_uneven_line"


def with_row_numbers(scan: DataFrame, position: str) -> DataFrame:
    """Prepend a 1-based row number column to a file scan, ordering files by name.

    Rows are numbered within each file split, then offset by the row counts of the preceding splits,
    so only one row per split is shuffled, sorted or broadcast. The scan is materialized first,
    because the generated IDs must not change between computing the offsets and applying them.
    """
    split_keys = ["_file", "_split_start"]
    rows = materialize(
        scan.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_split_start"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    split_stats = rows.groupBy(*split_keys).agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(*split_keys)) - col("last")
    return rows.join(
        broadcast(split_stats.select(*split_keys, offset.alias("_shift"))), split_keys
    ).select(
        (col("_serial") + col("_shift")).alias(position), *map(column, scan.columns)
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    position: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header as string columns, converting tokens such as ``NA`` to null.

    ``position`` names a row number column to prepend. Set ``multi_line`` if quoted fields contain
    line breaks; Spark then cannot split a file between tasks. Short rows are padded with nulls.
    Mismatched headers and rows with too many fields fail the job; use ``operators.raw_files``
    for such files.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    if is_output(spark, path):
        # Job outputs may contain line breaks, and their files are small enough to read unsplit.
        options |= {"multiLine": True, "lineSep": "\n"}
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, columnPruning=False
    )
    header_schema = reader.csv(str(path)).schema
    names = header_schema.fieldNames()
    scan = reader.csv(
        str(path),
        schema=header_schema.add(_CORRUPT_RECORD_COLUMN, "string"),
        mode="PERMISSIVE",
    )

    # Spark keeps the raw text of every record whose field count differs from the header's.
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    error_message = format_string(
        "the line of %s has too many fields: %s", column(names[0]), corrupt_record
    )
    is_short = array_size(csv_fields.split_fields(corrupt_record)) <= len(names)
    is_valid = when(corrupt_record.isNull(), True).when(is_short, True)
    validated_df = scan.where(is_valid.otherwise(raise_error(error_message)))
    text_df = validated_df.select(
        *(csv_fields.missing_to_null(column(name)).alias(name) for name in names)
    )
    return (
        with_row_numbers(text_df, position)
        if position and position not in names
        else text_df
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer bigint, double or string for each string column, in a single pass over all rows."""
    if not df.columns:
        return {}

    def infer_narrowest_type(field: Column) -> Column:
        return (
            when(count_if(~field.rlike(_DOUBLE_PATTERN)) > 0, "string")
            .when(count_if(csv_fields.is_bigint(field)) < count("*"), "double")
            .when(count("*") > 0, "bigint")
            .otherwise("string")
        )

    type_exprs = [infer_narrowest_type(column(name)).alias(name) for name in df.columns]
    return df.agg(*type_exprs).first().asDict()


def apply_types(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, inferring the types of undeclared columns.

    A value that cannot be cast to its declared type fails the job instead of becoming null.
    """
    undeclared_df = df.select(*map(column, other_columns(df, *declared_types)))
    types = {**infer_types(undeclared_df), **declared_types}

    def cast_column(name: str) -> Column:
        text = column(name).cast("string")
        if types[name] == "bigint":
            # Spreadsheets and pandas write 12 as 12.0 when a column has missing values.
            text = regexp_replace(text, r"\.0*\z", "")
        error_message = concat(lit(f"{name} is no {types[name]}: "), text)
        return when(
            text.isNotNull(),
            coalesce(text.try_cast(types[name]), raise_error(error_message)),
        )

    return df.select(*(cast_column(name).alias(name) for name in df.columns))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    position: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, inferring the types that ``types`` does not declare.

    ``types`` is keyed by cleaned column name. Dates are never inferred; declare them explicitly,
    as in ``types={"date": "date"}``.
    """
    text_df = read_csv_text(spark, path, position, multi_line)
    types_by_clean_name = {**(types or {}), position: "bigint"}
    declared_types = {
        name: types_by_clean_name.get(clean_column_name(name))
        for name in text_df.columns
    }
    return apply_types(
        text_df, {name: dtype for name, dtype in declared_types.items() if dtype}
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw files named ``<kind>_<anything>`` as a table with one row per line of text."""
    # Spark returns a URI-encoded file name. Escape "+" so that it is not decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = spark.read.text(str(folder), lineSep="\n").select(
        file_name.alias("file_name"),
        substring_index(file_name, "_", 1).alias("kind"),
        col("value").alias("line_text"),
    )
    return with_row_numbers(lines, "line_id")
