"""Check that operators that split large groups across tasks match their single-task equivalents."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    median,
    spark_partition_id,
    when,
)

from shelfcast.columns import SchemaError
from shelfcast.operators.keyed import first_per_key, last_per_key
from shelfcast.operators.ordered import with_running_totals, with_trailing_mean
from shelfcast.operators.quantiles import exact_quantiles, medians_by_group
from shelfcast.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    SkewedKeys,
    two_sided_salted_join,
    salted_join,
    with_group_total,
)
from shelfcast.session import create_small_dataframe
from tests.support import assert_same_rows

PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]


@pytest.fixture(autouse=True)
def as_if_large(uncoalesced, set_conf):
    set_conf(SKEW_THRESHOLD_SETTING, 100)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, a third with a single hot key and a tenth with a null key."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 1000 + [None] * 300 + [f"k{n}" for n in rng.integers(0, 200, 1700)]
    rows = [
        (
            int(idx),
            key,
            int(rng.integers(3)),
            None if idx % 9 == 0 else float(idx * 7 % 101),
        )
        for idx, key in zip(rng.permutation(len(keys)), keys)
    ]
    return create_small_dataframe(
        spark, rows, "id bigint, key string, time int, value double"
    )


def compute_quantiles(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "value double")
    return exact_quantiles(df, {"value": col("value")}, PROBABILITIES)["value"]


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([1, 2, 3, 10], id="even count"),
        pytest.param([5], id="one value"),
        pytest.param([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300], id="extremes"),
        pytest.param(np.random.default_rng(1).lognormal(0, 5, 5001), id="long tail"),
        pytest.param(
            [*(1 + np.arange(999) * 2.0**-52), 1 + 1e-9, 1.001], id="adjacent doubles"
        ),
        pytest.param([7] * 400 + list(range(20)), id="dominant value"),
    ],
)
def test_exact_quantiles(spark, values):
    expected = list(np.quantile(np.array(values, float), PROBABILITIES))
    assert compute_quantiles(spark, [*values, None, math.nan]) == expected


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy_on_arbitrary_values(spark, values):
    assert compute_quantiles(spark, values) == pytest.approx(
        np.quantile(values, PROBABILITIES)
    )


def test_quantiles_handle_all_null_input_and_infinities(spark):
    assert compute_quantiles(spark, [None]) == [None] * 5
    values = [-math.inf, 1, 2, 3, math.inf]
    assert compute_quantiles(spark, values) == values


def test_medians_by_group(skewed):
    expected = skewed.groupBy("key").agg(
        *(median(name).alias(name) for name in ("value", "id"))
    )
    assert_same_rows(medians_by_group(skewed, ["key"], ["value", "id"]), expected)


def test_skewed_keys_include_null(skewed):
    is_skewed = SkewedKeys.find(skewed, ["key"]).is_heavy
    assert {row.key for row in skewed.filter(is_skewed).collect()} == {"hot", None}
    assert skewed.filter(~is_skewed).count() == 1700
    assert not SkewedKeys.find(skewed, ["id"])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, a int"
    )
    skewed_keys = SkewedKeys.find(skewed, ["key"])
    joined_df = salted_join(skewed, lookup_df, on=skewed_keys, spread_by="id", how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_handles_skew_on_both_sides(spark, skewed):
    keys = ["hot", "hot", None, "absent", *["k1"] * 200, *["left only"] * 200]
    left_df = create_small_dataframe(
        spark, list(enumerate(keys)), "number int, key string"
    )
    skewed_keys = [SkewedKeys.find(df, ["key"]) for df in (left_df, skewed)]
    assert_same_rows(
        two_sided_salted_join(left_df, skewed, *skewed_keys),
        left_df.join(skewed, "key", "left"),
    )


def test_salted_join_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(SchemaError, match="id is int"):
        salted_join(
            skewed,
            create_small_dataframe(spark, [], "id int"),
            on=SkewedKeys(["id"]),
            spread_by="id",
        )


def test_group_total_distributes_skewed_key_across_partitions(skewed):
    skewed_keys = SkewedKeys.find(skewed, ["key"])
    totals_df = with_group_total(skewed, skewed_keys, "value", "total", spread_by="id")
    window_sum = coalesce(F.sum("value").over(Window.partitionBy("key")), lit(0))
    assert_same_rows(
        totals_df, skewed.withColumn("total", when(col("key").isNotNull(), window_sum))
    )
    partition_ids = [
        row[0] for row in totals_df.select(spark_partition_id(), "total").collect()
    ]
    assert np.bincount(partition_ids).max() < 0.2 * len(partition_ids)


@pytest.mark.parametrize(
    ("ids_below", "rows"),
    [(3000, 7), (3000, 1), pytest.param(60, 7, id="blocks shorter than the frame")],
)
def test_blockwise_trailing_mean_matches_window_average(
    skewed, set_conf, ids_below, rows
):
    set_conf(SKEW_THRESHOLD_SETTING, ids_below // 15)
    df = skewed.filter(col("id") < ids_below)
    skewed_keys = SkewedKeys.find(df, ["key"])
    assert skewed_keys
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(1 - rows, 0)
    assert_same_rows(
        with_trailing_mean(df, skewed_keys, ["time", "id"], "value", rows, "mean"),
        df.withColumn("mean", avg("value").over(window)),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_blockwise_running_totals_match_window_sums(skewed, keys):
    order = [desc("time"), "id"]
    window = Window.partitionBy(*keys)
    prior_sum = F.sum("value").over(
        window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "a_before": coalesce(prior_sum, lit(0)),
        "a_total": F.sum("value").over(window),
    }
    assert_same_rows(
        with_running_totals(skewed, keys, order, {"a": col("value")}),
        skewed.withColumns(expected),
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [("a", 1, None, "x"), ("a", 2, 5.0, "y"), ("a", 3, 6.0, None)]
    df = create_small_dataframe(
        spark, rows, "key string, position int, number double, label string"
    )
    assert first_per_key(df, ["key"], "position").collect() == [rows[0]]
    assert last_per_key(df, ["key"], "position").collect() == [rows[2]]
