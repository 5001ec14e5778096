"""Linear trend with sinusoidal annual seasonality, fitted to each series by least squares.

The normal equations need only each series' means and covariances. Spark aggregates those, and the
3x3 system is solved with Cramer's rule using native column expressions.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, try_divide

from shelfcast.functions.dates import (
    MONTHS_PER_YEAR,
    month_diff,
    cyclical_month_features,
)
from shelfcast.functions.numbers import row_sum
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, group_by_series

MIN_OBSERVATIONS = MONTHS_PER_YEAR


def _regression_terms(spec: SeriesSpec, start_date: datetime.date) -> dict[str, Column]:
    date = col(spec.date)
    return {"trend": month_diff(date, lit(start_date)), **cyclical_month_features(date)}


def _determinant(rows: Sequence[Column]) -> Column:
    a, b, c, d, e, f, g, h, i = (row[index] for row in rows for index in range(3))
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit(
    train_df: DataFrame, start_date: datetime.date, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Return each series' ``intercept``, ``trend``, ``month_sin`` and ``month_cos`` coefficients.

    Series with fewer than 12 observations are dropped. The trend is in units per calendar month
    since ``start_date``.
    """
    terms = _regression_terms(spec, start_date)
    target = spec.target
    variables = {**terms, target: col(target)}

    def compute_covariances(name: str) -> Column:
        return array(*(covar_pop(variables[name], term) for term in terms.values()))

    def compute_determinant(replaced_term: str | None = None) -> Column:
        row_names = (target if term == replaced_term else term for term in terms)
        return _determinant([col(f"cov_{name}") for name in row_names])

    intercept = col(f"mean_{target}") - row_sum(
        col(t) * col(f"mean_{t}") for t in terms
    )
    return (
        group_by_series(train_df.dropna(subset=[target]), spec)
        .agg(
            count("*").alias("observations"),
            *(avg(expr).alias(f"mean_{name}") for name, expr in variables.items()),
            *(compute_covariances(name).alias(f"cov_{name}") for name in variables),
        )
        .filter(col("observations") >= MIN_OBSERVATIONS)
        .withColumn("divisor", compute_determinant())
        .withColumns(
            {term: try_divide(compute_determinant(term), "divisor") for term in terms}
        )
        .select(*spec.keys, intercept.alias("intercept"), *terms)
    )


def fitted_value(start_date: datetime.date, spec: SeriesSpec = PRODUCT_SALES) -> Column:
    """Return the fitted value at each row's date, using the coefficient columns from ``fit``."""
    terms = _regression_terms(spec, start_date).items()
    return col("intercept") + row_sum(col(name) * expr for name, expr in terms)
