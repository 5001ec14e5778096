"""End-to-end forecasting study job, from the raw tables to the model summary."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import drop_columns
from shelfcast.operators import reshape
from shelfcast.operators.backtesting import backtest, standard_runs
from shelfcast.operators.cleaning import clean
from shelfcast.operators.features import build_features
from shelfcast.operators.metrics import with_inventory_metrics
from shelfcast.plans.forecasting import BACKTEST_TABLES, publish_backtest
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import PANEL_SOURCES
from shelfcast.sources.stages import run_stage
from shelfcast.sources.tables import read_table, resolve_table_path

__all__ = ["forecast_study"]

CLEAN_TABLES = tuple(f"clean/{name}" for name in PANEL_SOURCES)

_SUMMARY = """
    model string, products bigint, matched_rows bigint, overall_mape double,
    zero_actuals bigint, missing_predictions bigint, usable_mape double"""


def forecast_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage from the four raw tables to the features and the model summary.

    Writes the ``clean`` tables, ``merged``, ``panel``, ``metrics`` and ``features`` as Parquet, and
    the ``backtest`` tables as CSV. A rerun with the same output folder skips completed stages
    whose inputs have not changed.
    """
    output = OutputFolder.for_job(spark, "forecast_study", output_dir)

    def run_panel_stages() -> None:
        _run_table_stage(output, "merged", CLEAN_TABLES, _merge_sources)
        _run_table_stage(output, "panel", ["merged"], _drop_redundant_names)

    def run_model_stages() -> None:
        _run_table_stage(output, "metrics", CLEAN_TABLES, _build_metrics)
        run_concurrently(
            spark,
            partial(_run_table_stage, output, "features", ["metrics"], build_features),
            partial(_run_backtest_stage, output),
        )

    run_concurrently(
        spark,
        *(partial(_run_clean_stage, output, data_dir, name) for name in PANEL_SOURCES),
    )
    run_concurrently(spark, run_panel_stages, run_model_stages)
    summary = output.read_csv("backtest/summary", _SUMMARY)
    return summary.select("model", "products", "matched_rows", "overall_mape")


def _run_clean_stage(output: OutputFolder, data_dir: str, name: str) -> None:
    def write_clean_table() -> None:
        raw_df = read_table(output.spark, data_dir, name)
        output.write_parquet(f"clean/{name}", clean(raw_df, position="line_no"))

    run_stage(
        output,
        [resolve_table_path(output.spark, data_dir, name)],
        [f"clean/{name}"],
        write_clean_table,
    )


def _run_table_stage(
    output: OutputFolder,
    name: str,
    inputs: Sequence[str],
    build: Callable[..., DataFrame],
) -> None:
    def write_table() -> None:
        output.write_parquet(name, build(*map(output.read_parquet, inputs)))

    run_stage(output, [output.path_of(table) for table in inputs], [name], write_table)


def _run_backtest_stage(output: OutputFolder) -> None:
    def write_backtest_tables() -> None:
        matches = backtest(output.read_parquet("metrics"), standard_runs())
        publish_backtest(matches, output.subfolder("backtest"))

    tables = [f"backtest/{name}" for name in BACKTEST_TABLES]
    run_stage(output, [output.path_of("metrics")], tables, write_backtest_tables)


def _merge_sources(
    train: DataFrame, test: DataFrame, parameters: DataFrame, plan: DataFrame
) -> DataFrame:
    return reshape.merge_panel([train, test], parameters, plan)


def _drop_redundant_names(merged: DataFrame) -> DataFrame:
    return drop_columns(merged, reshape.REDUNDANT_NAME_COLUMNS)


def _build_metrics(
    train: DataFrame, test: DataFrame, parameters: DataFrame, plan: DataFrame
) -> DataFrame:
    # The panel duplicates a product for each spelling of its name, which would corrupt window aggregates.
    return with_inventory_metrics(
        _drop_redundant_names(
            reshape.build_product_series([train, test], parameters, plan)
        )
    )
