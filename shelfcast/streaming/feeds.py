"""Helpers for reading source tables as file streams and running streaming queries on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast import storage
from shelfcast.columns import nan_to_null
from shelfcast.session import create_small_dataframe
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import get_declared_schema

# Maximum files per micro-batch. Each batch is checkpointed, so a job can resume mid-backlog.
FILES_PER_BATCH = 1_000

# Rows can arrive arbitrarily late, so state cannot be evicted. RocksDB keeps it on disk instead of
# on the heap, and changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<name>.parquet`` with its declared schema. New files may arrive between runs."""
    path = storage.join_path(data_dir, f"{name}.parquet")
    # By default, Spark ignores new files more than a week older than the latest one it has seen.
    reader = spark.readStream.schema(get_declared_schema(name)).option(
        "maxFileAge", "36500d"
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        # A file source requires a directory or a glob, so build a glob matching only this file.
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
        path = storage.join_path(escaped_dir, f"{{{name}}}.parquet")
    return nan_to_null(reader.parquet(path))


def drop_resends(feed: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column``, keeping the first row no matter how late duplicates arrive.

    Spark shuffles all rows with the same ID to one task without partial aggregation. Each Arrow
    batch is therefore deduplicated before the shuffle, so that a hot key cannot stall that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([id_column])


def _create_checkpointed_writer(
    stream: DataFrame, output: OutputFolder, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", output.path_of(f"_progress/{name}")
    )


def create_append_writer(
    stream: DataFrame, output: OutputFolder, name: str
) -> DataStreamWriter:
    """Create a writer that appends each row exactly once to the Parquet table ``name``."""
    writer = _create_checkpointed_writer(stream, output, name).format("parquet")
    return writer.option("path", output.path_of(name))


def create_foreach_batch_writer(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each batch's updated rows and batch ID.

    The last batch may be replayed after a restart, so ``process_batch`` must use the batch ID to
    make its writes idempotent.
    """
    return (
        _create_checkpointed_writer(stream, output, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, *writers: DataStreamWriter, tables: Sequence[StoredTable] = ()
) -> None:
    """Run the queries concurrently until they have processed all available files.

    No batch can be replayed after that, so the superseded versions of ``tables`` written during
    this run are deleted.
    """
    queries = []
    try:
        with _use_default_settings(spark, _STATE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for table in tables:
        table.expire()


def read_table_or_empty(table: StoredTable, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a sink table. The result is empty before the first batch."""
    empty_df = create_small_dataframe(table.folder.spark, [], schema)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df
