"""Tests for reshaping wide-format sheets into the monthly product panel."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.columns import SchemaError
from shelfcast.operators import reshape
from shelfcast.operators.skew import SKEW_THRESHOLD_SETTING
from shelfcast.session import create_small_dataframe
from tests.support import assert_same_rows, month


@pytest.fixture
def sheet(spark):
    def make_sheet(month_labels, *rows):
        month_ddl = "".join(f", `{label}` bigint" for label in month_labels)
        schema = f"line_no bigint, productid string, product_name string, type string{month_ddl}"
        return create_small_dataframe(
            spark, [(line_no, *row) for line_no, row in enumerate(rows)], schema
        )

    return make_sheet


@pytest.fixture
def products(spark):
    schema = "line_no bigint, productid string, product_name string, price double"
    return [
        create_small_dataframe(spark, [(1, "p", "listed", price)], schema)
        for price in (2.0, 3.0)
    ]


def test_months_are_inferred_from_sheet_columns(sheet, products):
    earlier_df = sheet(["199912"], ("p", "n", "Sales", 1))
    later_df = sheet(["m203001", "203002"], ("p", "n", " INVENTORY_LEVEL", 2, None))
    panel_df = reshape.merge_panel([earlier_df, later_df], *products).orderBy("date")
    joined_columns = panel_df.columns[5:-1]
    assert joined_columns == [
        "product_name_params",
        "price",
        "product_name_plan",
        "price_plan",
    ]
    assert panel_df.collect() == [
        ("p", "n", "199912", None, 1, "listed", 2, "listed", 3, month(11, 1999)),
        ("p", "n", "203001", 2, None, "listed", 2, "listed", 3, month(0, 2030)),
    ]


def test_duplicates_resolve_to_first_non_null_value(sheet, products):
    rows = [("p", "n", "Sales", value) for value in (None, 5, 9)]
    assert (
        reshape.merge_panel([sheet(["202301"], *rows)], *products).first().sales_units
        == 5
    )


@pytest.mark.parametrize("label", ["m202313", "20231", "total"])
def test_invalid_month_column_raises_schema_error(sheet, products, label):
    with pytest.raises(SchemaError, match=label):
        reshape.merge_panel([sheet([label])], *products)


def test_sheet_without_month_columns_produces_empty_panel(sheet, products):
    assert reshape.merge_panel([sheet([], ("p", "n", "Sales"))], *products).isEmpty()


def test_salting_preserves_results_for_product_with_many_names(
    sheet, products, set_conf
):
    sheets = [sheet(["202301"], *(("p", f"name {n}", "Sales", n) for n in range(50)))]
    unsalted_df = reshape.merge_panel(sheets, *products)
    set_conf(SKEW_THRESHOLD_SETTING, 10)
    assert_same_rows(reshape.merge_panel(sheets, *products), unsalted_df)


@pytest.mark.parametrize("entries", [(40, 40), (20, 80)])
def test_product_skewed_only_by_join_fanout_is_salted(spark, sheet, set_conf, entries):
    sheets = [sheet(["202301"], ("p", "n", "Sales", 1), ("q", "n", "Sales", 2))]
    schema = "line_no bigint, productid string, price double"
    tables = [
        create_small_dataframe(spark, [(n, "p", 2.0) for n in range(size)], schema)
        for size in entries
    ]
    unsalted_df = reshape.merge_panel(sheets, *tables, every_entry=True)
    set_conf(SKEW_THRESHOLD_SETTING, 100)
    salted_df = reshape.merge_panel(sheets, *tables, every_entry=True)
    assert_same_rows(salted_df, unsalted_df)
    partition_sizes = Counter(
        row[0] for row in salted_df.select(spark_partition_id(), "*").collect()
    )
    assert partition_sizes.total() == 1601 and max(partition_sizes.values()) < 500


def test_merge_names_coalesces_each_measure_independently(sheet, products):
    rows = [
        ("p", "stock name", "Inventory_level", 30, None),
        ("p", "sales name", "Sales", None, 2),
        ("p", "third name", "Sales", 7, 8),
    ]
    panel_df = reshape.merge_panel(
        [sheet(["202301", "202302"], *rows)], *products, merge_names=True
    )
    assert [row[1:6] for row in panel_df.orderBy("date").collect()] == [
        ("stock name", "202301", 30, 7, 2),
        ("stock name", "202302", None, 2, 2),
    ]


def test_product_series_have_one_row_per_month(sheet, products):
    rows = [
        ("p", "first", "Sales", 1),
        ("p", "next", "Sales", 2),
        ("p", "x", "Inventory_level", 3),
    ]
    overlapping_df = sheet(["202301", "202302"], ("p", "first", "Sales", 8, 9))
    series_df = reshape.build_product_series(
        [sheet(["202301"], *rows), overlapping_df], *products
    )
    measures_df = series_df.orderBy("date").select(
        "product_name", "sales_units", "inventory_level"
    )
    assert measures_df.collect() == [("first", 1, 3), ("first", 9, None)]
