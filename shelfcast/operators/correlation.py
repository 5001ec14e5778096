"""Pearson correlations for all column pairs, using pairwise-complete observations.

Forty columns produce 780 pairs, too many aggregates for Spark to compile. Instead, each task
computes the moments of all pairs in NumPy, and Spark merges one row per pair and task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from shelfcast.columns import column
from shelfcast.functions.numbers import clip, finite, or_zero
from shelfcast.session import create_small_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Moments(NamedTuple):
    """Moments per column pair (a, b). ``product_*`` sum products of deviations from the means."""

    rows: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    product_aa: np.ndarray
    product_bb: np.ndarray
    product_ab: np.ndarray


def _mean_centre(
    values: np.ndarray, is_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each row's valid values, and their deviations from that mean.

    Shifting by the first valid value ensures that a constant row has exactly zero deviations.
    """
    offset = np.nan_to_num(
        np.take_along_axis(values, is_valid.argmax(axis=1)[:, None], axis=1)
    )
    shifted = np.where(is_valid, values - offset, 0)
    mean = shifted.sum(axis=1, keepdims=True) / is_valid.sum(
        axis=1, keepdims=True
    ).clip(1)
    return (offset + mean)[:, 0], (shifted - mean) * is_valid


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.array([np.asarray(array) for array in batch.columns])
    is_valid, chunks = ~np.isnan(values), []
    for i in range(len(values) - 1):
        both_valid = is_valid[i] & is_valid[i + 1 :]
        mean_a, a = _mean_centre(
            np.broadcast_to(values[i], both_valid.shape), both_valid
        )
        mean_b, b = _mean_centre(values[i + 1 :], both_valid)
        products = np.vecdot(a, a), np.vecdot(b, b), np.vecdot(a, b)
        chunks.append((both_valid.sum(axis=1, dtype=float), mean_a, mean_b, *products))
    return _Moments(*map(np.concatenate, zip(*chunks)))


def _merge_moments(x: _Moments, y: _Moments) -> _Moments:
    y_fraction = y.rows / (x.rows + y.rows).clip(1)
    delta_a = y.mean_a - x.mean_a
    delta_b = y.mean_b - x.mean_b
    weight = x.rows * y_fraction
    return _Moments(
        x.rows + y.rows,
        x.mean_a + delta_a * y_fraction,
        x.mean_b + delta_b * y_fraction,
        x.product_aa + y.product_aa + delta_a * delta_a * weight,
        x.product_bb + y.product_bb + delta_b * delta_b * weight,
        x.product_ab + y.product_ab + delta_a * delta_b * weight,
    )


def _partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (_batch_moments(batch) for batch in batches if len(batch))
    for first in batch_moments:
        merged = reduce(_merge_moments, batch_moments, first)
        yield pa.record_batch({"pair": np.arange(len(merged.rows)), **merged._asdict()})


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_rows`` and ``correlation`` for every pair.

    The correlation is null if either column is constant over the pair's rows, including when the
    pair has fewer than two rows.
    """
    names = sorted(set(columns))
    if len(names) < 2:
        raise ValueError("give at least two columns")
    schema = ", ".join(
        ["pair bigint", *(f"{name} double" for name in _Moments._fields)]
    )
    values = df.select(*(column(name).cast("double") for name in names))
    moments = values.mapInArrow(_partition_moments, schema).filter("rows > 0")

    n_rows = col("rows")
    pair_window = Window.partitionBy("pair")
    for side in "ab":
        shifted_mean = col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        grand_mean = F.sum(n_rows * col(side)).over(pair_window) / F.sum(n_rows).over(
            pair_window
        )
        moments = moments.withColumn(side, shifted_mean).withColumn(
            side, col(side) - grand_mean
        )

    def comoment(x: str, y: str) -> Column:
        return F.sum(col(f"product_{x}{y}") + n_rows * col(x) * col(y))

    corr = try_divide(
        comoment("a", "b"), sqrt(comoment("a", "a")) * sqrt(comoment("b", "b"))
    )
    correlations = moments.groupBy("pair").agg(
        F.sum(n_rows).alias("rows"), corr.alias("ratio")
    )
    indexed_pairs = ((i, *pair) for i, pair in enumerate(combinations(names, 2)))
    pairs = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair bigint, column_a string, column_b string"
    )
    return pairs.join(correlations, "pair", "left").select(
        "column_a",
        "column_b",
        or_zero(n_rows).cast("long").alias("pair_rows"),
        clip(finite(col("ratio")), -1.0, 1.0).alias("correlation"),
    )
