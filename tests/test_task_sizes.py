"""Check that larger inputs increase task count, not task size, without changing results."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators import series
from shelfcast.operators.correlation import pairwise_correlations
from shelfcast.operators.deliveries import deduplicate_deliveries
from shelfcast.operators.skew import SKEW_THRESHOLD_SETTING
from shelfcast.plans import (
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    planning,
    planning_sql,
)
from shelfcast.session import ROWS_PER_TASK_SETTING, in_tasks
from shelfcast.sources.tables import read_series, read_table
from tests import odd_tables
from tests.support import assert_same_rows, read_csv_rows, month, run_sql

ROWS, TASKS = 3000, 12


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    set_conf(ROWS_PER_TASK_SETTING, ROWS // TASKS)
    set_conf("spark.sql.shuffle.partitions", 2)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic data for 200 products, with a duplicate month and duplicate deliveries."""
    monthly_rows = [
        (n, f"p{n % 200}", month(n // 200 % 14), n % 31, n % 47, 2.5)
        for n in range(ROWS)
    ]
    parameters = [
        (n, f"p{n % 190}", "name", 0.1, 6 + n % 9, n % 3, 1.5, 2.5) for n in range(220)
    ]

    def make_delivery(n):
        time = datetime.datetime(2023, 1 + n % 5, 1 + n % 28)
        product = f"p{n % 200 if n % 3 else 0}"
        return (
            n,
            product,
            n % 7 or None,
            time,
            time,
            n % 11 or None,
            "tender",
            n % 13 / 8 or None,
        )

    return odd_tables.write_tables(
        tmp_path_factory.mktemp("many"),
        product_months=monthly_rows,
        product_parameters=parameters,
        deliveries=[make_delivery(n % 2500) for n in range(ROWS)],
    )


@pytest.fixture
def steps_of(capsys):
    """Return a function that lists a DataFrame's physical plan operators, last executed first."""

    def get_plan_nodes(df):
        df.explain()
        return re.findall(r"[+:]- (.*)", capsys.readouterr().out)

    return get_plan_nodes


def largest_partition_fraction(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def assert_written_in_order_by_all_tasks(output_dir):
    keys = [(row["productid"], row["date"]) for row in read_csv_rows(output_dir)]
    assert keys == sorted(keys)
    assert len(list(output_dir.glob("part-*.csv"))) == TASKS


def test_feature_table_uses_small_partitions(spark, data_dir, tmp_path):
    features_df = features.feature_table(spark, data_dir, tmp_path)
    assert_same_rows(features_df, run_sql(features_sql.FEATURE_TABLE, data_dir))
    assert_written_in_order_by_all_tasks(tmp_path / "features")


def test_correlations_use_small_partitions(spark, data_dir, monkeypatch):
    partition_fractions = []

    def correlations_spy(df, columns):
        partition_fractions.append(largest_partition_fraction(df))
        return pairwise_correlations(df, columns)

    monkeypatch.setattr(features, "pairwise_correlations", correlations_spy)
    correlations_df = features.feature_correlations(spark, data_dir)
    assert_same_rows(
        correlations_df, run_sql(features_sql.FEATURE_CORRELATIONS, data_dir)
    )
    assert max(partition_fractions) < 2 / TASKS


@pytest.mark.parametrize("job", [features.feature_correlations, features.lag_features])
def test_scan_is_repartitioned_before_aggregation(spark, data_dir, steps_of, job):
    nodes = steps_of(job(spark, data_dir))
    nodes = [node for node in nodes if not node.startswith(("Project", "Filter"))]
    (scan_idx,) = (
        n for n, node in enumerate(nodes) if node.startswith("FileScan parquet [row_id")
    )
    assert re.match(
        rf"Exchange hashpartitioning\(productid#\d+, {TASKS}\)", nodes[scan_idx - 1]
    )


def test_skewed_product_is_deduplicated_before_repartition(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf(SKEW_THRESHOLD_SETTING, ROWS // TASKS)
    monthly_rows = [
        (
            n,
            f"p{n % 200}" if n % 2 else "flood",
            month(n % 7).replace(day=1 + n % 28),
            sales,
            n,
            2,
        )
        for n, sales in zip(range(ROWS, 0, -1), [None, 4, 9] * ROWS)
    ]
    expected = {
        (product, day.replace(day=1)): values
        for _, product, day, *values in monthly_rows
    }
    skewed_row_counts = []

    def in_tasks_spy(df, *args):
        skewed_row_counts.append(df.filter("productid = 'flood'").count())
        return in_tasks(df, *args)

    monkeypatch.setattr(series, "in_tasks", in_tasks_spy)
    months_df = read_series(
        spark, odd_tables.write_tables(tmp_path, product_months=monthly_rows)
    )
    assert sorted(months_df.collect()) == sorted(
        (*key, *values) for key, values in expected.items()
    )
    assert skewed_row_counts == [7]


def test_lead_time_fallback_uses_small_partitions(spark, data_dir):
    variants_df = features.lead_time_fallback(spark, data_dir)
    assert_same_rows(variants_df, run_sql(features_sql.LEAD_TIME_FALLBACK, data_dir))
    assert largest_partition_fraction(variants_df) < 2 / TASKS


def test_fallback_variants_share_one_scan_and_window(spark, data_dir, steps_of):
    nodes = steps_of(features.lead_time_fallback(spark, data_dir))
    assert sum(node.startswith("FileScan parquet [row_id") for node in nodes) == 1
    assert sum(node.startswith("Window [count(sales_units") for node in nodes) == 1


def test_inventory_metrics_use_small_partitions(spark, data_dir, tmp_path):
    metrics_df = features.inventory_metrics(spark, data_dir, tmp_path)
    assert_same_rows(metrics_df, run_sql(features_sql.INVENTORY_METRICS, data_dir))
    assert_written_in_order_by_all_tasks(tmp_path / "metrics")


def test_production_plan_uses_small_partitions(spark, data_dir):
    plan_df = planning.production_plan(spark, data_dir)
    assert_same_rows(plan_df, run_sql(planning_sql.PRODUCTION_PLAN, data_dir))
    assert largest_partition_fraction(plan_df) < 2 / TASKS


def test_inventory_roll_forward_reuses_forecast_sort_order(spark, data_dir, steps_of):
    operators = [
        node.split()[0] for node in steps_of(planning.production_plan(spark, data_dir))
    ]
    assert operators[: operators.index("Generate")].count("Sort") == 1


def test_delivery_deduplication_uses_small_partitions(spark, data_dir):
    latest_df = deliveries.last_n_per_series(spark, data_dir)
    assert_same_rows(latest_df, run_sql(deliveries_sql.LAST_N_PER_SERIES, data_dir))
    feed_df = read_table(spark, data_dir, "deliveries")
    assert (
        largest_partition_fraction(deduplicate_deliveries(feed_df, "productid"))
        < 2 / TASKS
    )


def test_monthly_demand_uses_small_partitions(spark, data_dir, tmp_path):
    demand_df = deliveries.monthly_demand(spark, data_dir, tmp_path)
    assert_same_rows(demand_df, run_sql(deliveries_sql.MONTHLY_DEMAND, data_dir))
    assert len(list(tmp_path.glob("monthly_demand/part-*"))) == TASKS
