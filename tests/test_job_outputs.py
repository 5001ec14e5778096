"""Tests for batch job outputs, idempotent reruns and recovery after interruption."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfcast.columns import SchemaError
from shelfcast.operators.backtesting import Split
from shelfcast.operators.metrics import with_inventory_metrics
from shelfcast.operators.series import SeriesSpec
from shelfcast.operators.updates import MONTH_KEY, drop_tombstones
from shelfcast.plans import (
    deliveries,
    features,
    forecasting,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    profiling,
    study,
    study_sql,
)
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import PANEL_SOURCES
from shelfcast.sources.stored import StoredTable
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    month,
    run_sql,
    collect_column,
)


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def tables():
    return odd_tables.generate_tables(seed=1)


def export_lines(kind, **files):
    lines = [
        (name, kind, line) for name, text in files.items() for line in text.split("\n")
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def test_duplicate_months_are_reported(spark, tmp_path):
    rows = [(1, "p", month(0)), (2, "p", month(0).replace(day=9)), (3, "p", month(1))]
    data_dir = odd_tables.write_tables(tmp_path / "data", product_months=rows)
    features.densify_months(spark, data_dir, tmp_path)
    duplicates = read_csv_rows(tmp_path / "repeated_months")
    assert duplicates == [{"productid": "p", "date": "2023-01-01", "rows": "2"}]


def test_metrics_with_missing_input_columns_are_skipped(spark, odd_dir, tmp_path):
    missing = {
        "product_months": "inventory_level",
        "product_parameters": "lead_time_months",
    }
    for table, column in missing.items():
        incomplete_df = spark.read.parquet(f"{odd_dir}/{table}.parquet").drop(column)
        incomplete_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    metrics_df = features.inventory_metrics(spark, tmp_path, tmp_path)
    assert metrics_df.columns[5:] == [
        "monthly_revenue",
        "annual_sales",
        "average_monthly_demand",
    ]


@pytest.mark.usefixtures("uncoalesced")
def test_feature_table_writes_sorted_output_and_row_counts(spark, odd_dir, tmp_path):
    features.feature_table(spark, odd_dir, tmp_path, lags=[2], windows=[4])
    rows = read_csv_rows(tmp_path / "features")
    keys = [(row["productid"], row["date"]) for row in rows]
    assert len(list(tmp_path.glob("features/part-*"))) > 1
    assert keys == sorted(keys)
    assert [name for name in rows[0] if name.startswith("sales_lag")] == ["sales_lag_2"]
    report = read_csv_rows(tmp_path / "rows_per_product")
    assert sum(int(row["feature_rows"]) for row in report) == len(rows)


def test_backtests_write_thirteen_outputs_and_overwrite_on_rerun(
    spark, odd_dir, tmp_path
):
    forecasting.baseline_backtests(spark, odd_dir, tmp_path)
    summary_df = forecasting.baseline_backtests(
        spark,
        odd_dir,
        tmp_path,
        split=Split("2022-01-01", "2023-12-31", "2024-01-01", "2024-12-31"),
        spec=SeriesSpec(target="inventory_level"),
        horizon=2,
    )
    assert "Naive (2023 Validation)" in collect_column(summary_df, "model")
    assert len({path.parent for path in tmp_path.rglob("part-*.csv")}) == 13
    by_horizon = read_csv_rows(tmp_path / "mape_by_horizon" / "model=Naive")
    assert sorted(row["horizon"] for row in by_horizon) == ["1", "2"]
    assert "productid" in read_csv_rows(tmp_path / "mape_by_product" / "model=Naive")[0]


def test_custom_backtest_writes_all_mape_tables(spark, odd_dir, tmp_path):
    expected = forecasting.custom_forecaster_backtest(spark, odd_dir, tmp_path).count()
    model = "model=Damped Drift"
    for table in ("summary", f"mape_by_horizon/{model}", f"mape_by_product/{model}"):
        assert (
            sum(int(row["matched_rows"]) for row in read_csv_rows(tmp_path / table))
            == expected
        )


def test_deliveries_without_product_or_timestamp_are_quarantined(
    spark, odd_dir, tables, tmp_path
):
    deliveries.monthly_demand(spark, odd_dir, tmp_path)
    expected = sorted(
        row[0] for row in tables["deliveries"] if row[1] is None or row[3] is None
    )
    assert (
        collect_column(spark.read.parquet(str(tmp_path / "quarantine")), "delivery_id")
        == expected
    )


def test_violations_are_counted_per_table_and_rule(spark, odd_dir, tmp_path):
    violations = profiling.validate_sources(spark, odd_dir, tmp_path).collect()
    counts = read_csv_rows(tmp_path / "violation_counts")
    reported = {
        (row["table_name"], row["rule"]): int(row["violations"]) for row in counts
    }
    assert reported == Counter((row.table_name, row.rule) for row in violations)
    assert len({rule for _, rule in reported}) == 8


def test_validation_fails_on_type_mismatch(spark, odd_dir, tables, tmp_path):
    odd_tables.write_tables(
        tmp_path, **{name: tables[name] for name in PANEL_SOURCES[1:]}
    )
    sheet_df = spark.read.parquet(f"{odd_dir}/sales_train.parquet")
    invalid_df = sheet_df.withColumn("m202305", sheet_df.m202305.cast("string"))
    invalid_df.write.parquet(str(tmp_path / "sales_train.parquet"))
    with pytest.raises(SchemaError, match="m202305 is string"):
        profiling.validate_sources(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("sheet", "absent", "complaint"),
    [
        ("sales_train", ["m202305"], r"sales_train lacks the months \['202305'\]"),
        (
            "sales_test",
            [f"m2025{n:02d}" for n in range(1, 13)],
            "lacks the months.*202501.*202512",
        ),
        ("sales_test", ["product_name"], "sales_test lacks the columns.*product_name"),
    ],
)
def test_validation_fails_on_missing_column(
    spark, tables, tmp_path, sheet, absent, complaint
):
    odd_tables.write_tables(tmp_path, **{name: tables[name] for name in PANEL_SOURCES})
    incomplete_table = odd_tables.make_arrow_table(sheet, tables[sheet]).drop_columns(
        absent
    )
    pq.write_table(incomplete_table, tmp_path / f"{sheet}.parquet")
    with pytest.raises(SchemaError, match=complaint):
        profiling.validate_sources(spark, str(tmp_path))


def test_parameter_cleaning_reports_invalid_and_duplicate_rows(spark, tmp_path):
    # Lines 4 to 6 are intentionally invalid.
    text = 'ProductID,Lead time months\np,1\np,1.0\np,two\n"p,3'
    lines = export_lines("parameters", a=text, b='Product"ID\nq')
    data_dir = odd_tables.write_tables(tmp_path / "data", export_lines=lines)
    ingestion.clean_parameter_files(spark, data_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path / "quarantine")).orderBy(
        "line_id"
    ).collect() == [
        (4, "a", "p,two", "bad_number"),
        (5, "a", '"p,3', "malformed"),
        (6, "b", 'Product"ID', "malformed_header"),
        (7, "b", "q", "malformed_header"),
    ]
    assert read_csv_rows(tmp_path / "duplicates_dropped") == [
        {"file_name": "a", "duplicates": "1"}
    ]


def test_sheet_loading_quarantines_invalid_lines_cells_and_headers(spark, tmp_path):
    # Intentionally invalid input that covers every quarantine reason for a sheet.
    text = "productid,type,2026-01,2026-13\np,sales,x,1\n ,sales,1\np,other,1\np,sales,1,2,3"
    lines = export_lines("sheet", a=text, b='"productid')
    data_dir = odd_tables.write_tables(tmp_path / "data", export_lines=lines)
    assert ingestion.load_sheet_files(spark, data_dir, tmp_path).isEmpty()
    assert collect_column(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason", "line_id"
    ) == [
        "invalid_month",
        "bad_number",
        "missing_product",
        "unknown_type",
        "malformed",
        "malformed_header",
    ]


def test_sheet_loading_resumes_with_unprocessed_files(
    spark, odd_dir, tables, tmp_path, monkeypatch
):
    later_file_lines = [line for line in tables["export_lines"] if line[1] >= "sheet_3"]
    partial_dir = odd_tables.write_tables(
        tmp_path / "data", export_lines=later_file_lines
    )
    first_load_df = ingestion.load_sheet_files(spark, partial_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "pivot_measures", stop)
        ingestion.load_sheet_files(spark, odd_dir, tmp_path)
    interrupted_df = StoredTable(
        OutputFolder(spark, str(tmp_path / "months")), MONTH_KEY
    ).read()
    for _ in range(2):
        months_df = ingestion.load_sheet_files(spark, odd_dir, tmp_path)
        assert_same_rows(months_df, run_sql(ingestion_sql.LOAD_SHEET_FILES, odd_dir))
    for snapshot_df in (first_load_df, interrupted_df):
        assert_same_rows(
            snapshot_df, run_sql(ingestion_sql.LOAD_SHEET_FILES, partial_dir)
        )
    _, second_load_dir = sorted(tmp_path.glob("loaded_files/*-changes"))
    loaded_files = collect_column(spark.read.parquet(str(second_load_dir)), "file_name")
    assert loaded_files == [f"sheet_{number}.csv" for number in range(3)]


def test_parameter_file_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        maintenance.upsert_parameter_files(spark, odd_dir, tmp_path) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert set(collect_column(second_df, "outcome")) == {"unchanged"}


def test_incremental_refresh_matches_full_rebuild_with_out_of_order_updates(
    spark, odd_dir, tables, tmp_path
):
    newer_updates = [update for update in tables["month_updates"] if update[0] > 300]
    newer_dir = odd_tables.write_tables(
        tmp_path / "data",
        product_months=tables["product_months"],
        month_updates=newer_updates,
    )
    for data_dir in (newer_dir, odd_dir, odd_dir):
        months_df = maintenance.upsert_month_updates(spark, data_dir, tmp_path)
        changes_df = maintenance.refresh_inventory_metrics(spark, data_dir, tmp_path)
    assert changes_df.isEmpty()
    assert_same_rows(months_df, run_sql(maintenance_sql.UPSERT_MONTH_UPDATES, odd_dir))
    stored_df = StoredTable(
        OutputFolder(spark, str(tmp_path / "metrics")), MONTH_KEY
    ).read()
    refreshed_df = drop_tombstones(stored_df)
    assert_same_rows(
        refreshed_df, with_inventory_metrics(months_df).select(*refreshed_df.columns)
    )


def test_study_recomputes_only_incomplete_or_stale_tables(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = odd_tables.write_tables(tmp_path / "data", **tables)

    def get_commit_times():
        return {
            path.parent.name: path.stat().st_mtime_ns
            for path in tmp_path.rglob("_SUCCESS")
        }

    def run_and_get_written_tables():
        before = get_commit_times()
        summary_df = study.forecast_study(spark, data_dir, tmp_path)
        assert_same_rows(summary_df, run_sql(study_sql.FORECAST_STUDY, data_dir))
        return {
            name
            for name, mtime in get_commit_times().items()
            if mtime > before.get(name, -math.inf)
        }

    def build_failing_features(metrics_df):
        return metrics_df.selectExpr("CAST(raise_error('stopped') AS int) AS feature")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(study, "build_features", build_failing_features)
        study.forecast_study(spark, data_dir, tmp_path)
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "features" / "part-00000.parquet").write_text("half a file")
    assert run_and_get_written_tables() == {"features"}
    assert len(spark.read.parquet(str(tmp_path / "features")).columns) == 43
    assert len(spark.read.parquet(str(tmp_path / "metrics")).columns) == 30
    assert run_and_get_written_tables() == set()

    odd_tables.write_tables(tmp_path / "data", sales_test=tables["sales_test"][20:])
    unchanged_tables = {"sales_train", "product_parameters", "financial_plan"}
    assert run_and_get_written_tables() == set(get_commit_times()) - unchanged_tables
