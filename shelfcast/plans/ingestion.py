"""Jobs that parse raw CSV exports with per-file headers into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.operators import raw_files
from shelfcast.operators.cleaning import (
    DUPLICATE_COUNT,
    deduplicate_with_counts,
    normalize_text,
)
from shelfcast.operators.keyed import first_per_key
from shelfcast.operators.missing import PLACEHOLDER, fill_with_group_medians
from shelfcast.operators.reshape import pivot_measures
from shelfcast.operators.skew import SkewedKeys
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import PARAMETER_NUMERIC_COLUMNS, PARAMETER_TEXT_COLUMNS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_export_lines, read_table
from shelfcast.storage import materialize

__all__ = [
    "normalize_headers",
    "infer_file_schemas",
    "scan_history_files",
    "clean_parameter_files",
    "load_sheet_files",
]


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw header field to its normalized name, and flag empty and colliding names."""
    return raw_files.header_fields(read_table(spark, data_dir, "export_lines"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types and count the non-null values per column."""
    return raw_files.infer_schemas(read_table(spark, data_dir, "export_lines"))


def scan_history_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the monthly history files against their schema and return each line's status.

    Writes valid rows to ``history``, and rejected lines with their raw text to ``quarantine``. A
    file with a malformed header yields no data lines and is quarantined in full.
    """
    output = OutputFolder.for_job(spark, "scan_history_files", output_dir)
    parsed = raw_files.parse_records(
        read_export_lines(spark, data_dir, "history"),
        texts=["productid"],
        dates=["date"],
        numbers=["sales_units", "inventory_level"],
    )
    with cached(parsed):
        valid, rejected = run_concurrently(
            spark,
            lambda: output.write_parquet(
                "history", raw_files.get_valid_records(parsed)
            ),
            lambda: output.write_parquet(
                "quarantine", raw_files.get_rejected_records(parsed)
            ),
        )
    rejected_data_lines = rejected.filter(col("reason") != raw_files.MALFORMED_HEADER)
    statuses = rejected_data_lines.select(
        "line_id", "file_name", col("reason").alias("status")
    )
    return statuses.unionByName(
        valid.withColumn("status", lit("ok")), allowMissingColumns=True
    )


def clean_parameter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows, impute missing values and normalize text within each raw parameter file.

    Missing numeric values are imputed with per-file medians. Writes ``clean``, ``quarantine`` and
    ``duplicates_dropped``.
    """
    output = OutputFolder.for_job(spark, "clean_parameter_files", output_dir)
    lines = read_export_lines(spark, data_dir, "parameters")
    parsed = raw_files.parse_records(
        lines, PARAMETER_TEXT_COLUMNS, numbers=PARAMETER_NUMERIC_COLUMNS
    )

    with cached(parsed), cached(
        deduplicate_with_counts(raw_files.get_valid_records(parsed), "line_id")
    ) as deduped:

        def clean_rows() -> DataFrame:
            skewed_keys = SkewedKeys.find(deduped, ["file_name"])
            imputed = fill_with_group_medians(
                deduped, skewed_keys, PARAMETER_NUMERIC_COLUMNS, "line_id"
            )
            filled = imputed.drop(DUPLICATE_COUNT).fillna(
                PLACEHOLDER, list(PARAMETER_TEXT_COLUMNS)
            )
            return normalize_text(filled, PARAMETER_TEXT_COLUMNS)

        duplicate_counts = deduped.groupBy("file_name").agg(
            F.sum(col(DUPLICATE_COUNT) - 1).alias("duplicates")
        )
        cleaned, _, _ = run_concurrently(
            spark,
            lambda: output.export_csv("clean", clean_rows()),
            lambda: output.write_parquet(
                "quarantine", raw_files.get_rejected_records(parsed)
            ),
            lambda: output.write_csv("duplicates_dropped", duplicate_counts),
        )
    return cleaned


def load_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new wide-format sheets into one product-by-month table.

    Values are deduplicated by product, month and measure, keeping the earliest line. The output
    folder contains those ``values``, the pivoted ``months`` table, the ``loaded_files`` and a
    ``quarantine`` partition per load. Each load upserts only the months it has values for, and the
    previous version stays readable during the write. Files are marked as loaded last and reloading
    is idempotent, so the job can be interrupted at any point and restarted.
    """
    output = OutputFolder.for_job(spark, "load_sheet_files", output_dir)
    values = StoredTable(output.subfolder("values"), ["productid", "date", "type"])
    months = StoredTable(output.subfolder("months"), ["productid", "date"])
    loaded_files = StoredTable(output.subfolder("loaded_files"), ["file_name"])

    lines = read_export_lines(spark, data_dir, "sheet")
    headers = raw_files.file_headers(lines)
    if loaded_files.exists():
        headers = materialize(
            headers.join(loaded_files.read(), "file_name", "left_anti")
        )
        if headers.isEmpty():
            return months.read()

    with cached(headers), cached(raw_files.parse_sheets(lines, headers)) as sheets:

        def upsert_values() -> None:
            candidates = raw_files.sheet_values(sheets)
            if values.exists():
                candidates = candidates.unionByName(
                    values.read(candidates.select(*months.keys))
                )
            upserted = values.upsert(first_per_key(candidates, values.keys, "line_id"))
            pivoted = pivot_measures(upserted, months.keys, "line_id")
            months.upsert(
                pivoted.select(*months.keys, "sales_units", "inventory_level")
            )

        quarantine_path = f"quarantine/load={loaded_files.next_version()}"
        run_concurrently(
            spark,
            upsert_values,
            lambda: output.write_parquet(
                quarantine_path, raw_files.get_sheet_rejects(sheets, headers)
            ),
        )
        loaded_files.upsert(headers.select("file_name"))
    return months.read()
