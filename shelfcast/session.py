"""Helpers for creating a Spark session and sharing it between the steps of a job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Target row count for tasks that sort or group all their rows in memory.
ROWS_PER_TASK_SETTING = "spark.shelfcast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs share many steps, and a single job generates more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def estimate_task_count(df: DataFrame) -> int | None:
    """Count ``df`` and return the number of tasks to use, or None if one task is enough.

    Spark sizes tasks by compressed shuffle bytes and caps their number at the session's shuffle
    partition count. Narrow rows need many times their compressed size in memory once they are
    hashed, or widened and sorted.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    required_tasks = math.ceil(df.count() / rows_per_task)
    return (
        max(required_tasks, get_shuffle_partitions(spark))
        if required_tasks > 1
        else None
    )


def in_tasks(df: DataFrame, num_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions, if set (see ``estimate_task_count``)."""
    return df.repartition(num_tasks, *keys) if num_tasks else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from lineage.

    The cache is populated eagerly so that concurrent actions do not each compute ``df``.
    """
    df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's short final stage with other work instead of idling the cluster.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, without running a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
