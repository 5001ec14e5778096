"""Tests for column expressions against hand-computed values or the standard library."""

from __future__ import annotations

import csv
import datetime
import io
import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.functions import accuracy, csv_fields, dates, inventory, numbers, text
from shelfcast.session import create_small_dataframe


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on lists of values of one data type."""

    def evaluate(function, data_type, *arguments):
        names = [f"argument_{index}" for index in range(len(arguments))]
        schema = ", ".join(f"{name} {data_type}" for name in names)
        df = create_small_dataframe(spark, list(zip(*arguments)), schema)
        return [row[0] for row in df.select(function(*map(col, names))).collect()]

    return evaluate


def test_whole_units_rounds_half_to_even(apply):
    assert apply(numbers.whole_units, "double", [0.5, 1.5, 2.5, -2.5, None]) == [
        0,
        2,
        2,
        -2,
        None,
    ]


def test_two_places_matches_numpy_rounding(apply):
    values = np.arange(-5000, 5000) / 1000
    assert apply(numbers.two_places, "double", values) == list(values.round(2))


def test_growth_is_zero_for_null_or_zero_base(apply):
    current = [5, 10, None, 3, 1]
    previous = [0, 5, 10, None, -2]
    assert apply(numbers.growth, "double", current, previous) == [0, 1, 0, 0, -1.5]


def test_bounds_preserve_nulls(apply):
    assert apply(numbers.not_negative, "double", [-1, 2, None]) == [0, 2, None]
    assert apply(lambda v: numbers.clip(v, 0, 1), "double", [-1, 0.5, 2, None]) == [
        0,
        0.5,
        1,
        None,
    ]
    assert apply(numbers.finite, "double", [1, math.nan, -math.inf]) == [1, None, None]


def test_normalize_strips_unicode_whitespace(apply):
    values = ["\t AB ", " ", None, "\xa0ŻÓŁW\n", "a  b"]
    assert apply(text.normalize, "string", values) == ["ab", None, None, "żółw", "a  b"]


def test_whitespace_character_set_is_complete():
    separators = set(map(chr, range(0x1C, 0x20)))
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_column_name_cleaning_matches_in_spark_and_python(apply):
    expected = {
        " Unit  Price (PLN) ": "unit__price_pln",
        "2023-01": "202301",
        "\N{ZERO WIDTH NO-BREAK SPACE}ProductID": "productid",
        "Źródło\tdanych m²": "źródłodanych_m²",
        "%": "",
    }
    names = [*expected, *expected.values()]
    assert apply(text.clean_name, "string", names) == [*expected.values()] * 2
    assert [text.clean_column_name(name) for name in names] == [*expected.values()] * 2


def test_month_labels(apply):
    labels = ["202402", "202413", "202400", "20241", "000001", "202402\n", None]
    parsed = apply(dates.parse_month_label, "string", labels)
    assert parsed == [datetime.date(2024, 2, 1), *[None] * 6]
    assert apply(dates.month_label, "date", [datetime.date(987, 3, 9)]) == ["098703"]
    assert dates.shift_month(datetime.date(2024, 1, 31), -2) == datetime.date(
        2023, 11, 1
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(alphabet='ab ,"é😀\\'), min_size=2, max_size=5), max_size=30
    )
)
def test_split_fields_round_trips_csv_writer_output(apply, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(csv_fields.split_fields, "string", buffer.getvalue().split("\n")[:-1])
        == records
    )


def test_split_fields_rejects_malformed_quoting(apply):
    # These lines are deliberately malformed.
    lines = ['a"b', '"a', '"a"b,c', ' "a"', '"a""']
    assert apply(csv_fields.split_fields, "string", lines) == [None] * len(lines)


def test_split_fields_handles_very_long_lines(apply):
    line = '"' + 'x""' * 50_000 + '"' + "," * 50_000
    (fields,) = apply(csv_fields.split_fields, "string", [line])
    assert fields == ['x"' * 50_000, *[""] * 50_000]


def test_number_and_date_parsing_is_strict(apply):
    fields = ["-1.5", "7", "1e3", " 7", "7\n", ".5", "NaN"]
    assert apply(csv_fields.to_number, "string", fields) == [-1.5, 7, *[None] * 5]
    days = ["2024-02-29 23:59:59", "2023-02-29", "2024-2-29", "2024-02-29 24:00:00"]
    assert apply(csv_fields.to_day, "string", days) == [
        datetime.date(2024, 2, 29),
        *[None] * 3,
    ]


@pytest.mark.parametrize(
    ("actual", "predicted", "strict", "usable"),
    [
        ([100, 50, None], [90, 60, 5], 15, 15),
        ([0], [1], 1e10, None),
        ([0], [0], 0, None),
        ([10, 10], [None, 5], None, 50),
        ([None], [1], None, None),
    ],
)
def test_mape(apply, actual, predicted, strict, usable):
    assert apply(accuracy.mape, "double", actual, predicted) == pytest.approx([strict])
    assert apply(accuracy.usable_mape, "double", actual, predicted) == pytest.approx(
        [usable]
    )


def test_wape_and_bias_skip_null_predictions(apply):
    actual = [10, -10, 1000]
    predicted = [15, -11, None]
    assert apply(accuracy.wape, "double", actual, predicted) == [30]
    assert apply(accuracy.bias_pct, "double", actual, predicted) == [20]


def test_error_categories(apply):
    categories = apply(accuracy.error_category, "double", [0, 10, 50, 51, None])
    assert categories == [None, "low", "medium", "high", None]


def test_inventory_formulas(apply):
    assert apply(inventory.reorder_point, "double", [25, 25], [2, 0]) == [12, None]
    assert apply(inventory.reorder_level, "double", [5], [2], [0.5]) == [12]
    assert apply(inventory.safe_demand, "double", [0, None, 4]) == [1, 1, 4]
    assert apply(inventory.short_shelf_life_flag, "bigint", [6, 7, None]) == [1, 0, 0]
