"""Tests for cleaning, missing-value handling and outlier bounds on hand-built tables."""

from __future__ import annotations

import datetime
import math
import random
import statistics

import pytest

from shelfcast.columns import SchemaError, drop_columns
from shelfcast.operators.cleaning import (
    TableCleaner,
    drop_duplicates,
    normalize_headers,
)
from shelfcast.operators.outliers import cap_outliers, count_capped, drop_outliers
from shelfcast.operators.profiling import count_duplicates, profile
from shelfcast.session import create_small_dataframe
from tests.support import collect_column

_REFERENCE_IMPUTERS = {
    "median": statistics.median,
    "mean": statistics.fmean,
    "mode": lambda values: min(statistics.multimode(values)),
    "placeholder": lambda values: "unknown",
}


@pytest.mark.parametrize("headers", [("Note", "note "), ("a", "%")])
def test_normalize_headers_rejects_duplicate_or_empty_names(spark, headers):
    with pytest.raises(SchemaError):
        normalize_headers(
            create_small_dataframe(spark, [], "a int, b int").toDF(*headers)
        )


def test_nan_is_treated_as_null(spark):
    rows = [(5, "a", None), (2, "a", math.nan), (9, "a", None), (7, "A", None)]
    df = create_small_dataframe(spark, rows, "line int, `t.x` string, n double")
    assert collect_column(drop_duplicates(df, "line"), "line") == [2, 7]
    assert count_duplicates(df, ["line"]).collect() == [(4, 2, 2)]
    assert collect_column(profile(df), "non_null", "position") == [4, 4, 0]


def test_outliers_are_dropped_or_capped_at_iqr_bounds(spark):
    df = create_small_dataframe(
        spark, [(v,) for v in (1, 2, 3, 4, 100, None, math.nan)], "n double"
    )
    assert collect_column(drop_outliers(df), "n") == [1, 2, 3, 4]
    capped = cap_outliers(df)
    assert collect_column(capped, "n") == [None, None, 1, 2, 3, 4, 7]
    assert count_capped(capped, ["n"]).collect() == [("n", 1)]


def test_outlier_bounds_exclude_previously_dropped_rows(spark):
    rows = [(1, 1), (1, 1), (1, 1), (1, 1), (1, 9), (None, 9), (None, 9)]
    df = create_small_dataframe(spark, rows, "a int, b int")
    assert drop_outliers(df).count() == 4
    assert drop_outliers(df, ["b", "a"]).count() == 5


def test_drop_columns_rejects_missing_column(spark):
    with pytest.raises(SchemaError, match="'b'"):
        drop_columns(create_small_dataframe(spark, [], "a int"), ["a", "b"])
