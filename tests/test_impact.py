"""Tests for the planning-year replay against a batch-level reference simulation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfcast.operators import impact
from shelfcast.operators.comparison import get_effective_forecasts
from shelfcast.plans.analysis import portfolio_rollup
from shelfcast.plans.planning import planning_impact
from shelfcast.session import create_small_dataframe
from shelfcast.sources.tables import read_parameters, read_series, read_table
from tests import odd_tables
from tests.support import month

SCHEMA = """
    productid int, policy string, opening double, lead_time_months bigint,
    safety_stock_months double, shelf_life_months bigint, storage_cost_pln_per_unit_month double,
    demand array<double>, price array<double>, received array<double>, forecast array<double>"""


def simulate_inventory_by_batch(
    opening_stock,
    lead_time,
    safety_months,
    shelf_life,
    cost,
    demand,
    price,
    received,
    forecast,
):
    batches = [
        [0, opening_stock],
        *([t, units] for t, units in enumerate(received[:lead_time])),
    ]
    monthly_outcomes = []
    for t, demand_units in enumerate(demand):
        target = round(forecast[t] * (lead_time + min(1 + safety_months, shelf_life)))
        batches.append(
            [t + lead_time, max(target - sum(units for _, units in batches), 0)]
        )
        lost = demand_units
        for batch in batches:
            sold = min(lost, batch[1]) if batch[0] <= t else 0
            lost, batch[1] = lost - sold, batch[1] - sold
        expired = sum(
            units for arrival, units in batches if t - arrival + 1 >= shelf_life
        )
        batches = [batch for batch in batches if t - batch[0] + 1 < shelf_life]
        on_hand = sum(units for arrival, units in batches if arrival <= t)
        loss_values = expired * price[t], lost * price[t]
        monthly_outcomes.append(
            (
                demand_units,
                lost,
                expired,
                lost > 0,
                on_hand <= 0,
                on_hand * cost,
                *loss_values,
            )
        )
    return [sum(outcome) for outcome in zip(*monthly_outcomes)]


def test_replay_matches_batch_level_simulation(spark):
    rng = random.Random(5)

    def generate_values(count):
        return [float(rng.randrange(40)) for _ in range(count)]

    products = [
        (
            float(rng.randrange(200)),
            rng.choice([0, 1, 3, 14]),
            rng.choice([0.0, 0.5, 2.0]),
            rng.choice([1, 2, 6, 24]),
            0.25,
            *(generate_values(num_months) for _ in range(3)),
            generate_values(12),
        )
        for num_months in rng.choices([12, 12, 5, 1], k=200)
    ]
    inputs = create_small_dataframe(
        spark, [(n, "any", *row) for n, row in enumerate(products)], SCHEMA
    )
    outcomes = impact.replay_policies(inputs).orderBy("productid").collect()
    assert [row[2:] for row in outcomes] == [
        pytest.approx(simulate_inventory_by_batch(*p)) for p in products
    ]


def test_accurate_forecast_avoids_lost_sales_from_low_plan(spark, tmp_path):
    data_dir = odd_tables.write_tables(
        tmp_path,
        product_months=[
            (n, "p", month(n), 10.0, 10.0, 2.0) for n in range(36) if n != 30
        ],
        product_parameters=[(1, "p", "Syrup", 0.5, 24, 0, 1.0, 2.0)],
        financial_plan=[(1, "p", "Syrup", 0, 0, 0)],
        manual_forecasts=[],
    )
    policies = {row.policy: row for row in planning_impact(spark, data_dir).collect()}
    existing = policies[impact.EXISTING]
    forecast_driven = policies[impact.FORECAST_DRIVEN]
    assert (existing.demand_units, existing.lost_units, existing.protected_revenue) == (
        120,
        110,
        0,
    )
    assert (
        forecast_driven.fill_rate,
        forecast_driven.shortages_avoided,
        forecast_driven.protected_revenue,
    ) == (1, 11, 220)
    assert forecast_driven.carrying_cost_saved == -60


def test_recorded_totals_include_replayed_and_skipped_products(spark, tmp_path):
    spans = {
        "full": range(36),
        "new": range(30, 36),
        "unplanned": range(36),
        "unknown": range(36),
    }
    product_months = [(product, n) for product, span in spans.items() for n in span]
    data_dir = odd_tables.write_tables(
        tmp_path,
        product_months=[
            (row_id, product, month(n), 10.0, 0.0 if n == 35 else 20.0, 2.0)
            for row_id, (product, n) in enumerate(product_months)
        ],
        product_parameters=[
            (n, p, "", 0.5, 24, 0, 1.0) for n, p in enumerate(list(spans)[:3])
        ],
        financial_plan=[
            (n, p, "", 0, 0, 120) for n, p in enumerate(["full", "new", "unknown"])
        ],
        manual_forecasts=[],
    )
    totals = planning_impact(spark, data_dir).filter(
        ~col("policy").isin(*impact.POLICIES)
    )
    recorded = totals.select(
        "policy", "reason", "products", "stockout_months", "carrying_cost"
    )
    assert set(recorded.collect()) == {
        (impact.RECORDED, None, 1, 1, 110),
        (impact.NOT_REPLAYED, "no_opening_stock_or_price", 1, 1, 50),
        (impact.NOT_REPLAYED, "no_plan", 1, 1, 110),
        (impact.NOT_REPLAYED, "no_sound_parameters", 1, 1, None),
    }
    rollup = portfolio_rollup(spark, data_dir).filter("period = '2025'").first()
    assert (rollup.stockout_months, rollup.carrying_cost) == (4, 270)


def test_policy_forecasts_have_no_lookahead(spark, odd_dir):
    series = read_series(spark, odd_dir)
    products = read_parameters(spark, odd_dir).withColumn("plan_2025_units", lit(120))
    manual_forecasts = get_effective_forecasts(
        read_table(spark, odd_dir, "manual_forecasts")
    )
    perturbed_sales = when(col("date") >= month(29), 999.0).otherwise(
        col("sales_units")
    )
    forecasts, perturbed_forecasts = (
        impact.build_replay_inputs(df, products, manual_forecasts, 2025)
        .select("productid", "policy", F.slice("forecast", 1, 6))
        .collect()
        for df in (series, series.withColumn("sales_units", perturbed_sales))
    )
    assert forecasts and sorted(forecasts) == sorted(perturbed_forecasts)
