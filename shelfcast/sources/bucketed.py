"""Bucketed storage for time series, to avoid shuffles in downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast import storage
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec


def save_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    num_buckets: int,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Save ``df`` as a new catalog table bucketed by the series keys, and return that table.

    Metrics, features, forecasts and backtests then run on it without a shuffle, as do joins to a
    product table with the same bucket count. Bucketing pays off if the table is read at least twice.
    """
    if storage.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} exists already")
    # One partition per bucket gives one file per bucket.
    writer = df.repartition(num_buckets, *spec.keys).write.bucketBy(
        num_buckets, *spec.keys
    )
    writer.saveAsTable(table, format="parquet", path=str(path))
    return df.sparkSession.table(table)
