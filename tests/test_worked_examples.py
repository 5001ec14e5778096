"""Tests with hand-computed expected values, mostly covering each job's boundary conditions."""

from __future__ import annotations

import datetime
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pytest import approx

from shelfcast.plans import analysis, diagnostics, features, forecasting, planning
from tests import odd_tables
from tests.support import month

YEAR_END = datetime.date(2025, 12, 31)


def months(product, sales, stock=None, price=None, first=0):
    """Build consecutive product_months rows. A scalar stock or price applies to every row."""
    columns = (
        v if isinstance(v, list) else itertools.repeat(v) for v in (stock, price)
    )
    return [
        (product, month(n), *row) for n, row in enumerate(zip(sales, *columns), first)
    ]


def parameters(product, shelf_life=24, lead_time=1, safety=1.0, storage_cost=0.5):
    return product, "Name", storage_cost, shelf_life, lead_time, safety


def make_midnight_timestamp(offset, day=1):
    return datetime.datetime.combine(month(offset).replace(day=day), datetime.time.min)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that adds sequential row IDs to tables, runs a job and sorts its output."""

    def run_job(job, columns="*", **tables):
        tables_with_ids = {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        df = job(spark, odd_tables.write_tables(tmp_path, **tables_with_ids)).select(
            columns.split()
        )
        return [tuple(row) for row in df.orderBy(df.columns).collect()]

    return run_job


def test_reorder_recommendations(run):
    stocks = {
        "above": 31,
        "at level": 30,
        "no lead time": 4,
        "perishable": 5,
        "unlisted": 5,
    }
    ledger = [
        row
        for name, stock in stocks.items()
        for row in months(name, [99, 10, None, 11], stock)
    ]
    parameter_rows = [
        parameters("above", lead_time=2),
        parameters("at level", lead_time=2),
        parameters("no lead time", lead_time=0),
        parameters("perishable", shelf_life=1),
    ]
    columns = "productid demand reorder_level order_units advice"
    job = planning.reorder_recommendations
    assert run(
        job, columns, product_months=ledger, product_parameters=parameter_rows
    ) == [
        ("above", 10, 30, 0, "hold"),
        ("at level", 10, 30, 10, "order"),
        ("no lead time", 10, 10, 16, "order"),
        ("perishable", 10, 20, 5, "order"),
        ("unlisted", 10, None, None, "unknown"),
    ]


def test_production_plan(run):
    rows = run(
        planning.production_plan,
        "productid horizon demand opening_stock receipt_units closing_stock shortage_units",
        product_months=months("late", [7, 10, 13], 15) + months("prompt", [10], 0),
        product_parameters=[
            parameters("late", lead_time=2, safety=0.5),
            parameters("prompt", 24, 0),
        ],
    )
    assert len(rows) == 24
    assert rows[:3] == [
        ("late", 1, 10, 15, 0, 5, 0),
        ("late", 2, 10, 5, 0, 0, 5),
        ("late", 3, 10, 0, 15, 5, 0),
    ]
    assert rows[11:13] == [
        ("late", 12, 13, 5, 13, 5, 0),
        ("prompt", 1, 10, 0, 20, 10, 0),
    ]


def test_expiry_exposure(run):
    assert run(
        planning.expiry_exposure,
        "productid months_of_cover units_at_risk value_at_risk",
        product_months=[
            *months("exact", [10], 30, 2),
            *months("over", [10], 35, 2),
            *months("idle", [0], 4),
        ],
        product_parameters=[
            parameters(name, shelf_life=3) for name in ("exact", "over", "idle")
        ],
    ) == [("idle", None, 4, None), ("over", 3.5, 5, 10)]


def test_stockout_episodes(run):
    ledger = months("p", [10, 11, 4, 0, 5, None], [5, 5, 0, -1, None, 0])
    ledger += months("p", [2], 0, first=7)
    assert run(planning.stockout_episodes, product_months=ledger) == [
        ("p", month(2), month(3), 2, 4, 10.5, 17),
        ("p", month(5), month(5), 1, 0, 3, None),
        ("p", month(7), month(7), 1, 2, 5, 3),
    ]


def test_top_expiration_risk(run):
    tied_rows = [row for name in "kjihgfedcbZ" for row in months(name, [1], 2, 1)]
    ledger = [*tied_rows, *months("top", [1], 4, 3), *months("sold out", [2], 2, 9)]
    rows = run(
        planning.top_expiration_risk,
        "risk_rank productid share_of_month",
        product_months=ledger,
    )
    assert rows == [
        (1, "top", 0.45),
        *((rank, name, 0.05) for rank, name in enumerate("Zbcdefghi", 2)),
    ]


def test_allocate_supply(run):
    def lot(product, offset, units):
        return (
            YEAR_END,
            product,
            None,
            None if offset is None else month(offset, 2026),
            units,
        )

    assert run(
        planning.allocate_supply,
        "productid source lot_id first_needed sold_units expired_units left_units",
        product_months=months("p", [10]) + months("keeps", [10]),
        product_parameters=[parameters("p", shelf_life=3)],
        stock_batches=[
            lot("p", None, 200),
            lot("p", 2, 25),
            lot("p", 0, 9),
            lot("new", 5, 1),
        ],
        open_orders=[
            lot("p", 4, 50),
            lot("p", 14, 7),
            lot("keeps", 1, 500),
            lot("keeps", -3, 30),
        ],
    ) == [
        ("keeps", "order", 2, month(37), 110, 0, 390),
        ("keeps", "order", 3, month(36), 10, 0, 20),
        ("new", "batch", 3, None, None, None, None),
        ("p", "batch", 0, month(38), 70, 0, 130),
        ("p", "batch", 1, month(36), 20, 5, 0),
        ("p", "batch", 2, None, 0, 9, 0),
        ("p", "order", 0, month(40), 30, 20, 0),
        ("p", "order", 1, None, 0, 0, 7),
    ]


def test_abc_xyz_classes(run):
    ledger = [
        *months("first", [3, 4, 5], price=[0, 20, 0], first=24),
        *months("second", [1, 2, 3], price=2.5, first=24),
        *months("tie a", [0, 1], price=2.5, first=24),
        *months("tie b", [1], price=2.5, first=24),
        *months("free", [1], price=0, first=24),
    ]
    assert run(analysis.abc_xyz_classes, product_months=ledger) == [
        ("first", 80, 1, 0, "A", 0.25, "X"),
        ("second", 15, 2, 0.8, "B", 0.5, "Y"),
        ("tie a", 2.5, 3, 0.95, "C", approx(2**0.5), "Z"),
        ("tie b", 2.5, 4, 0.975, "C", None, None),
    ]


def test_portfolio_rollup(run):
    assert run(
        analysis.portfolio_rollup,
        product_months=[
            *months("p", [1, 3], [4, 0], 0.125, first=2),
            *months("q", [None], -1, first=3),
        ],
        product_parameters=[parameters("p")],
    ) == [
        ("all", "all", 2, 4, 0.5, 2, 2),
        ("month", "2023-03", 1, 1, 0.12, 2, 0),
        ("month", "2023-04", 2, 3, 0.38, 0, 2),
        ("quarter", "2023-Q1", 1, 1, 0.12, 2, 0),
        ("quarter", "2023-Q2", 2, 3, 0.38, 0, 2),
        ("year", "2023", 2, 4, 0.5, 2, 2),
    ]


def test_seasonality_index(run):
    ledger = (
        months("p", [2, 9, None]) + months("p", [4], first=12) + months("zero", [0])
    )
    assert run(analysis.seasonality_index, product_months=ledger) == [
        ("p", 1, 2, 3, 0.6),
        ("p", 2, 1, 9, 1.8),
        ("zero", 1, 1, 0, None),
    ]


def test_demand_and_stock_trends(run):
    ledger = months("gap", [10], 1) + months("gap", [2], 3, first=4)
    ledger += months("flat", [5, 5], [1, None])
    assert run(analysis.demand_and_stock_trends, product_months=ledger) == [
        ("flat", 2, 1, 0, None, False),
        ("gap", 2, 2, -2, 0.5, True),
    ]


def test_manual_vs_baseline(run):
    forecasts = [
        ("p", month(24), 99, 1, make_midnight_timestamp(23)),
        ("p", month(24), 18, 1, make_midnight_timestamp(23)),
        ("p", month(24), 20, 2, make_midnight_timestamp(24)),
        ("p", month(25), 50, 1, make_midnight_timestamp(24, day=31)),
    ]
    ledger = months("p", [10, 20, 30], first=23)
    rows = run(
        analysis.manual_vs_baseline, product_months=ledger, manual_forecasts=forecasts
    )
    assert rows == [(1, 2, 1, 44, 60)]


def test_plan_vs_actual(run):
    assert run(
        analysis.plan_vs_actual,
        product_months=[
            *months("p", [4, 6, 1], price=[2, None, 3], first=10),
            *months("q", [7, None], first=-1),
        ],
        financial_plan=[
            ("p", "", 20, 0, 0, 32, 0),
            ("p", "entered again", 1, 1, 1, 1, 1),
        ],
    ) == [
        ("p", 2023, 2, 10, 20, 0.5, 8, 32, 0.25),
        ("p", 2024, 1, 1, 0, None, 3, 0, None),
        ("q", 2023, 0, None, None, None, None, None, None),
    ]


def test_plan_vs_forecast_accuracy(run):
    assert run(
        analysis.plan_vs_forecast_accuracy,
        product_months=[
            *months("p", [*[9] * 11, 15, *[10] * 12], first=12),
            *months("q", [1] * 23, first=13),
        ],
        financial_plan=[("p", "", 0, 0, 126), ("q", "", 0, 0, 12)],
    ) == [
        ("Moving Average", 1, 10, 10, 0),
        ("Naive", 1, 50, 50, 0),
        ("Plan", 1, 5, 5, 1),
        ("Seasonal Naive", 1, 5, -5, 1),
    ]


def test_best_model_per_product(run):
    year_sales = [20, *[10] * 11]
    ledger = months("seasonal", [*year_sales, *year_sales, 10]) + months(
        "tied", [5] * 13
    )
    ledger += months("new", [5], first=24)
    assert run(forecasting.best_model_per_product, product_months=ledger) == [
        ("seasonal", "Seasonal Naive", 0, 100),
        ("tied", "Naive", 0, None),
    ]


def test_rolling_origin_backtest(run):
    ledger = months("p", [4], first=1) + months("p", [10, None, 20, 0], first=11)
    assert run(forecasting.rolling_origin_backtest, product_months=ledger) == [
        ("Moving Average", 1, 1, 13, 65),
        ("Moving Average", 2, 1, 13, 65),
        ("Naive", 1, 1, 10, 50),
        ("Naive", 2, 1, 10, 50),
        ("Seasonal Naive", 1, 1, 16, 80),
        ("Seasonal Naive", 2, 1, 16, 80),
    ]


def test_demand_variability_classes(run):
    sales = {
        "at the cut-off": [3, 10, 17],
        "beyond it": [2, 10, 18],
        "rare": [5, 0, 5],
        "rare and varied": [1, 0, 9],
        "sold once": [0, 4],
    }
    ledger = [row for name, units in sales.items() for row in months(name, units)]
    columns = "productid demand_interval squared_variation demand_class"
    assert run(
        diagnostics.demand_variability_classes, columns, product_months=ledger
    ) == [
        ("at the cut-off", 1, approx(0.49), "smooth"),
        ("beyond it", 1, approx(0.64), "erratic"),
        ("rare", 1.5, 0, "intermittent"),
        ("rare and varied", 1.5, approx(1.28), "lumpy"),
        ("sold once", 2, None, None),
    ]


def test_safety_stock_review(run):
    # Forecast errors are 0, 0, 0, 0, 0, 6, so required safety stock is 1.645 * sqrt(6) * sqrt(4) = 8.
    sales = [10, 10, 10, 10, 10, 10, 16]
    buffers = {"high": 1.0, "low": 0.25, "on the edge": 0.5}
    ledger = [row for name in (*buffers, "unlisted") for row in months(name, sales)]
    all_buffers = buffers | {"new": 1.0, "silent": 1.0}
    assert run(
        diagnostics.safety_stock_review,
        "productid current_buffer needed_buffer monthly_cost_change verdict reason",
        product_months=ledger + months("new", [3, 3]) + months("silent", [None]),
        product_parameters=[
            parameters(name, 24, 3, safety) for name, safety in all_buffers.items()
        ],
    ) == [
        ("high", 12, 8, -2, "lower", None),
        ("low", 3, 8, 2.5, "raise", None),
        ("new", 3, None, None, "unknown", "short_history"),
        ("on the edge", 6, 8, 1, "keep", None),
        ("silent", None, None, None, "unknown", "no_recent_sales"),
        ("unlisted", None, None, None, "unknown", "no_sound_parameters"),
    ]


def test_forecast_revision_value(run):
    versions_by_month = {
        24: [(4, 22), (9, 23)],
        25: [(11, 22), (13, 23)],
        26: [(5, 22), (10, 26)],
    }
    forecasts = [
        ("p", month(n), value, 7, make_midnight_timestamp(issue_month))
        for n, versions in versions_by_month.items()
        for value, issue_month in versions
    ]
    ledger = months("p", [10, 10, 10], first=24)
    rows = run(
        diagnostics.forecast_revision_value,
        product_months=ledger,
        manual_forecasts=forecasts,
    )
    assert rows == [(7, 2, 1, 1, 35, 20)]


def test_revenue_variance_bridge(run):
    ledger = [
        *months("whole", [10] * 12, price=3),
        *months("unpriced month", [1] * 12, price=[None, *[5] * 11]),
        *months("unplanned", [2], price=4),
    ]
    plan = [("whole", "", 100, 0, 0, 200), ("unpriced month", "", 12, 0, 0, 60)]
    rows = run(
        diagnostics.revenue_variance_bridge, product_months=ledger, financial_plan=plan
    )
    assert rows == [(2023, 3, 260, 40, 120, 3, 423, 2, 1, 1)]


def test_revenue_variance_bridge_reconciles_with_plan_vs_actual(spark, odd_dir):
    agg_exprs = count("*"), F.sum("plan_pln"), F.sum("actual_pln")
    totals = analysis.plan_vs_actual(spark, odd_dir).groupBy("year").agg(*agg_exprs)
    bridge_total_expr = "plan_pln + volume_effect + price_effect + unbridged_effect"
    bridge = diagnostics.revenue_variance_bridge(spark, odd_dir)
    rows = sorted(
        bridge.selectExpr("year", "products", "plan_pln", bridge_total_expr).collect()
    )
    assert [tuple(row) for row in rows] == [
        approx(tuple(row)) for row in sorted(totals.collect())
    ]


def test_feature_correlations(run):
    ledger = months("p", [*[9] * 11, 1, 2, 3, 1e12], [*[9] * 11, 1, 3, 2, None], 0.1)
    rows = run(
        features.feature_correlations, product_months=ledger, product_parameters=[]
    )
    stats_by_pair = {(a, b): stats for a, b, *stats in rows}
    assert len(stats_by_pair) == 780
    assert stats_by_pair["inventory_level", "sales_units"] == [3, approx(0.5)]
    assert stats_by_pair["next_sales", "sales_units"] == [3, approx(0.75**0.5)]
    assert stats_by_pair["price_pln_per_unit", "sales_units"] == [4, None]
    assert stats_by_pair["lead_time_months", "sales_units"] == [0, None]
