"""Product clustering by seasonal demand profile, independent of sales volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.numbers import row_sum
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, group_by_series

MONTH_COLUMNS = tuple(f"month_{month:02d}" for month in range(1, MONTHS_PER_YEAR + 1))
SEED = 7


def _l2_norm(cols: list[Column]) -> Column:
    return sqrt(row_sum(col * col for col in cols))


def demand_profiles(
    series_df: DataFrame, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Return each series' mean sales per calendar month, centred and scaled to unit L2 norm.

    Series with a missing calendar month or twelve identical means are dropped.
    """
    month_cols = [F.col(name) for name in MONTH_COLUMNS]
    means_df = group_by_series(series_df, spec).agg(
        *(
            avg(when(F.month(spec.date) == month, F.col(spec.target))).alias(name)
            for month, name in enumerate(MONTH_COLUMNS, start=1)
        )
    )
    return (
        means_df.dropna()
        .filter(greatest(*month_cols) > least(*month_cols))
        .withColumn("centre", row_sum(month_cols) / MONTHS_PER_YEAR)
        .withColumns({name: F.col(name) - F.col("centre") for name in MONTH_COLUMNS})
        .withColumn("length", _l2_norm(month_cols))
        .select(
            *spec.keys,
            *(try_divide(name, "length").alias(name) for name in MONTH_COLUMNS),
        )
    )


def with_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a zero-based k-means ``cluster``. Materialize the input first: it is read repeatedly."""
    profiles_df = profiles_df.dropna()
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    assembler = VectorAssembler(inputCols=list(MONTH_COLUMNS), outputCol="features")
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=50, tol=5e-3, seed=SEED
    )
    features_df = assembler.transform(profiles_df)
    return kmeans.fit(features_df).transform(features_df).drop("features")


def cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's product count and centroid."""
    mean_cols = (avg(name).alias(name) for name in MONTH_COLUMNS)
    return clustered_df.groupBy("cluster").agg(count("*").alias("products"), *mean_cols)


def with_distances(clustered_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its cluster centroid."""
    # One row per cluster, so the broadcast does not grow with the data.
    centroids_df = broadcast(
        means_df.select("cluster", struct(*MONTH_COLUMNS).alias("centre"))
    )
    distance = _l2_norm([F.col(name) - F.col("centre")[name] for name in MONTH_COLUMNS])
    return clustered_df.join(centroids_df, "cluster").select(
        *clustered_df.columns, distance.alias("distance")
    )
