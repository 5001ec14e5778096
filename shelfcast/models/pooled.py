"""Pooled linear regression across all products, predicting monthly sales from earlier months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.numbers import row_sum, finite
from shelfcast.operators import features
from shelfcast.operators.series import PRODUCT_SALES, densify

# Feature table columns that are available before the target month begins.
FEATURES = (
    "sales_lag_1",
    "sales_lag_3",
    "sales_lag_12",
    "sales_roll_mean_3",
    "sales_roll_mean_6",
    "inventory_lag_1",
    "month_sin",
    "month_cos",
)


def complete_cases(series_df: DataFrame) -> DataFrame:
    """Return sales and ``FEATURES`` for the input rows that have no missing features."""
    finite_cols = {
        name: finite(col(name)) for name in ("sales_units", "inventory_level")
    }
    return (
        densify(series_df.withColumns(finite_cols))
        .transform(features.with_sales_lags)
        .transform(features.with_rolling_sales)
        .transform(features.with_stock_lags)
        .transform(features.with_calendar)
        .filter(~col("inserted"))
        .dropna(subset=list(FEATURES))
        .select(*PRODUCT_SALES.row_key, "sales_units", *FEATURES)
    )


def fit(train_df: DataFrame) -> dict[str, float]:
    """Return the least-squares intercept and coefficients, or ``{}`` if no row is labelled."""
    labelled_df = train_df.dropna(subset=["sales_units"])
    if labelled_df.isEmpty():
        return {}
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = LinearRegression(labelCol="sales_units", solver="normal").fit(features_df)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def prediction(coefficients: Mapping[str, float]) -> Column:
    """Return the prediction for a row with all features, or null if ``coefficients`` is empty."""
    if not coefficients:
        return lit(None).cast("double")
    return coefficients["intercept"] + row_sum(
        coefficients[name] * col(name) for name in FEATURES
    )
