"""Tests that the CSV workflow gives the same results step by step and end to end."""

from __future__ import annotations

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.models.holt_winters import holt_winters_forecast
from shelfcast.plans import forecasting, forecasting_sql
from shelfcast.sources.csv_files import read_csv
from tests.support import assert_same_rows, month, run_sql


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write synthetic CSVs (3 products, 36 months) with raw headers, nulls and duplicate rows."""
    data_dir = tmp_path_factory.mktemp("csv")
    products = pd.DataFrame(
        {"ProductID": ["001", "002", "010"], "Product_name": list("ABC")}
    )

    def make_sheet(offsets):
        rows = pd.concat(
            [products.assign(Type=kind) for kind in ("Sales", "Inventory_level")]
        )
        for n in offsets:
            rows[f"{month(n):%Y-%m}"] = [
                (n * 7 + row * 13) % 40 or None for row in range(6)
            ]
        return pd.concat([rows, rows.head(1)])

    plans = {
        f"Plan_{year}_{unit}": 100
        for unit in ("units", "PLN")
        for year in (2023, 2024, 2025)
    }
    tables = {
        "sales_train": make_sheet(range(24)),
        "sales_test": make_sheet(range(24, 36)),
        "product_parameters": products.assign(
            Storage_cost_PLN_per_unit_month=0.25,
            Shelf_life_months=[6, 12, None],
            Lead_time_months=2,
            Safety_stock_months=1.5,
            Price_PLN_per_unit=9.99,
        ),
        "financial_plan": products.assign(**plans, Price_PLN_per_unit=9.99),
    }
    excel_csv_options = {
        "index": False,
        "lineterminator": "\r\n",
        "encoding": "utf-8-sig",
    }
    for name, table in tables.items():
        table.to_csv(data_dir / f"{name}.csv", **excel_csv_options)
    return data_dir


def test_cli_writes_result(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    cli.main(
        [
            "forecast_moving_average",
            small_dir,
            str(tmp_path),
            "horizon=2",
            "--show",
            "1",
        ]
    )
    expected = f"FROM ({forecasting_sql.FORECAST_MOVING_AVERAGE}) WHERE horizon <= 2"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), run_sql(expected, small_dir)
    )
    assert "predicted_sales" in capsys.readouterr().out


def test_parse_options_resolves_nested_settings_and_functions():
    settings = [
        "run.split.train_end=2024-06-30",
        "run.split.test_start=2024-07-01",
        "run.forecaster=shelfcast.models.holt_winters:holt_winters_forecast",
        "run.options={}",
    ]
    run = cli.parse_options(forecasting.custom_forecaster_backtest, settings)["run"]
    assert (run.split.origin, run.split.test_start) == (month(17), month(18))
    assert (run.forecaster, run.options) == (holt_winters_forecast, {})


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "in", "out"],
        ["forecast_naive", "in", "out", "colour=red"],
        ["mape_by_horizon", "in", "out", "split.train_end=yesterday"],
        ["merge_files", "in", "out"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
