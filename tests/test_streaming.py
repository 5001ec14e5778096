"""Check that streaming results do not depend on micro-batching, arrival order or restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.sources.stored import StoredTable
from shelfcast.streaming import ledgers, ledgers_sql, monitors, monitors_sql
from tests import odd_tables
from tests.support import assert_same_rows, month, run_sql, collect_column

STREAMS = [
    (ledgers.stream_monthly_demand, ledgers_sql.STREAM_MONTHLY_DEMAND, "deliveries"),
    (ledgers.stream_month_updates, ledgers_sql.STREAM_MONTH_UPDATES, "month_updates"),
    (
        monitors.stream_reorder_alerts,
        monitors_sql.STREAM_REORDER_ALERTS,
        "month_updates",
    ),
    (
        monitors.stream_forecast_accuracy,
        monitors_sql.STREAM_FORECAST_ACCURACY,
        "month_updates",
    ),
    (
        monitors.stream_forecast_refresh,
        monitors_sql.STREAM_FORECAST_REFRESH,
        "product_months",
    ),
]


@pytest.mark.parametrize(
    ("job", "sql", "feed"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_resumes_after_failure(spark, tmp_path, monkeypatch, job, sql, feed):
    monkeypatch.setattr(StoredTable, "compact_after", 2)
    tables = odd_tables.generate_tables(seed=2)
    rows = tables.pop(feed)
    feed_dir = tmp_path / "data" / f"{feed}.parquet"
    data_dir = odd_tables.write_tables(feed_dir.parent, **tables)
    feed_dir.mkdir()

    def write_part_file(part):
        pq.write_table(
            odd_tables.make_arrow_table(feed, rows[part::3]),
            feed_dir / f"{part}.parquet",
        )

    def upsert_then_fail(table, changes, version):
        written = original_upsert(table, changes, version)
        if version == 1:
            raise InterruptedError(
                "stopped after writing, before the batch was committed"
            )
        return written

    initial_df = job(spark, data_dir, tmp_path)
    assert initial_df.isEmpty()

    write_part_file(0)
    write_part_file(1)
    original_upsert = StoredTable.upsert
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        job(spark, data_dir, tmp_path, files_per_batch=1)

    write_part_file(2)
    # A copied file may retain an old modification time.
    os.utime(feed_dir / "2.parquet", (1e9, 1e9))
    result_df = job(spark, data_dir, tmp_path, files_per_batch=1)
    assert result_df.dtypes == initial_df.dtypes
    assert_same_rows(result_df, run_sql(sql, data_dir))
    assert not spark.streams.active


def test_updates_with_null_keys_are_quarantined_once(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    for _ in range(2):
        ledgers.stream_month_updates(spark, odd_dir, tmp_path)
    null_key_rows = run_sql(
        "FROM month_updates WHERE productid IS NULL OR date IS NULL", odd_dir
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_column(quarantine_df, "update_id") == sorted(
        null_key_rows["update_id"].to_pylist()
    )
    assert spark.conf.getAll == original_conf


def write_feed_file(data_dir, feed, *rows):
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        odd_tables.make_arrow_table(feed, rows), feed_dir / f"{rows[0][0]}.parquet"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_near_zero_actual_is_scored_and_fully_retracted_on_correction(
    spark, tmp_path, set_conf, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    data_dir = tmp_path / "data"
    odd_tables.write_tables(
        data_dir, product_months=[(1, "p", month(0), 8.0), (2, "q", month(0), 5.0)]
    )

    def update_and_score_naive(*updates):
        rows = [
            (n, product, month(1), sales, None, None, False)
            for n, product, sales in updates
        ]
        write_feed_file(data_dir, "month_updates", *rows)
        accuracy_df = monitors.stream_forecast_accuracy(spark, data_dir, tmp_path)
        return [row[2:] for row in accuracy_df.filter("model = 'Naive'").collect()]

    assert update_and_score_naive((1, "p", 1e-22), (2, "q", 4.0)) == [
        (2, pytest.approx(4e24))
    ]
    assert update_and_score_naive((3, "p", 10.0)) == [(2, 22.5)]
    assert update_and_score_naive((4, "p", 0.0), (5, "q", None)) == []


def test_forecast_refresh_reads_history_only_from_affected_bucket(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    forecast = monitors.forecast_side_by_side
    buckets_read = []

    def forecast_spy(history_df, *args, **kwargs):
        buckets_read.append({path.split("/")[-2] for path in history_df.inputFiles()})
        return forecast(history_df, *args, **kwargs)

    monkeypatch.setattr(monitors, "forecast_side_by_side", forecast_spy)
    for rows in (
        [(n, f"p{n}", month(0), 2.0) for n in range(99)],
        [(99, "p7", month(1), 4.0)],
    ):
        write_feed_file(data_dir, "product_months", *rows)
        forecasts_df = monitors.stream_forecast_refresh(spark, data_dir, tmp_path)
    assert [len(buckets) for buckets in buckets_read] == [8, 1]
    assert forecasts_df.filter("productid = 'p7'").collect() == [
        ("p7", month(2), 4, None, 3)
    ]
