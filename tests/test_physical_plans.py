"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from shelfcast.cli import available_jobs
from shelfcast.operators.backtesting import standard_runs

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_backtests_scan_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(available_jobs()["backtest_predictions"](spark, small_dir))
    assert count("Scan parquet", plan) == 1 and "Join" not in plan
    assert (
        "GreaterThanOrEqual(date,2023-01-01), LessThanOrEqual(date,2025-12-31)" in plan
    )
    assert "inventory_level" not in plan


@pytest.mark.parametrize("name", ["last_n_per_series", "top_expiration_risk"])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of, name):
    plan = plan_of(available_jobs()[name](spark, small_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_group_totals_reuse_deduplication_exchange(spark, small_dir, plan_of):
    totals_df = available_jobs()["group_total"](spark, small_dir)
    totals_df.collect()
    assert "ReusedExchange" in plan_of(totals_df)
