"""Output folder for a job's tables and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfcast import storage

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting, and stop Spark trimming whitespace or truncating timestamps to milliseconds.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Limit file size: fields may contain line breaks, so each CSV file is read by a single task.
_CSV_ROWS_PER_FILE = 2_000_000

_OUTPUT_METADATA_DIR = "_outputs"


def is_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a table written by an ``OutputFolder``."""
    folder, _, name = str(path).rstrip("/").rpartition("/")
    return storage.exists(
        spark, storage.join_path(folder or ".", _OUTPUT_METADATA_DIR, name)
    )


@dataclass(frozen=True)
class OutputFolder:
    """An output location with one subfolder per table. Writing a table again overwrites it.

    ``compression`` is the CSV codec, such as ``gzip``. Readers infer it from the file extension.
    """

    spark: SparkSession
    path: str
    compression: str = "none"

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        job: str,
        path: str | None = None,
        compression: str = "none",
    ) -> OutputFolder:
        """Return an output folder at ``path``, or at a new temporary path on shared storage."""
        return cls(
            spark,
            str(path) if path else storage.make_temp_path(spark, job),
            compression,
        )

    def path_of(self, name: str) -> str:
        """Return the path of the table or model ``name``."""
        return storage.join_path(self.path, name)

    def subfolder(self, name: str) -> OutputFolder:
        """Return a nested output folder for a group of tables."""
        return OutputFolder(self.spark, self.path_of(name), self.compression)

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return storage.is_committed(self.spark, self.path_of(name))

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        self._writer(name, df).partitionBy(*partition_by).parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def read_parquet(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(self.path_of(name))

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV files with headers, encoding nulls as empty fields and empty strings as ``""``."""
        writer = self._writer(name, df).options(
            **_CSV_WRITE_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
        writer.partitionBy(*partition_by).csv(
            self.path_of(name), compression=self.compression
        )

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by ``write_csv``. Values round-trip exactly."""
        # Spark reads "" as null unless nullValue is set to a string that no field contains.
        reader = self.spark.read.options(
            **_CSV_WRITE_OPTIONS, nullValue=uuid.uuid4().hex, columnPruning=True
        )
        return reader.csv(
            self.path_of(name), schema=schema, multiLine=True, mode="FAILFAST"
        )

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV and return a DataFrame that reads it back."""
        self.write_csv(name, df)
        return self.read_csv(name, df.schema)

    def write_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save a fitted model and return the reloaded copy."""
        self._claim(name)
        model.write().overwrite().save(self.path_of(name))
        return PipelineModel.load(self.path_of(name))

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        self._claim(name)
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")

    def _claim(self, name: str) -> None:
        """Register ``name`` as an output, refusing to overwrite an unregistered path."""
        path = self.path_of(name)
        marker_path = self.path_of(f"{_OUTPUT_METADATA_DIR}/{name}")
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not an earlier output, so it is not replaced"
                )
            storage.touch(self.spark, marker_path)
        logger.info("writing %s", path)
