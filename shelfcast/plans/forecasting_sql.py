"""DuckDB reference queries for the baseline forecast and backtest jobs."""

from shelfcast.plans.shared_sql import (
    HOSPITAL_SERIES,
    MAPE,
    MATCHES,
    SERIES,
    USABLE_MAPE,
    forecasts,
    add_months_sql,
)


def _forecast_sql(model: str) -> str:
    return f"""
WITH {SERIES}, {forecasts("forecasts")}
SELECT productid, date, horizon, predicted_sales FROM forecasts WHERE model = '{model}'"""


FORECAST_NAIVE = _forecast_sql("Naive")
FORECAST_SEASONAL = _forecast_sql("Seasonal Naive")
FORECAST_MOVING_AVERAGE = _forecast_sql("Moving Average")

BACKTEST_PREDICTIONS = f"WITH {SERIES}, {MATCHES} SELECT * FROM matches"

BASELINE_BACKTESTS = f"""
WITH {SERIES}, {MATCHES}
SELECT model, count(*) AS matched_rows, {MAPE} AS overall_mape,
       count(*) FILTER (actual_sales = 0) AS zero_actuals,
       count(actual_sales) FILTER (predicted_sales IS NULL) AS missing_predictions,
       {USABLE_MAPE} AS usable_mape
FROM matches GROUP BY model"""


def _grouped_mape_sql(group_col: str) -> str:
    return f"""
WITH {SERIES}, {MATCHES}
SELECT model, {group_col}, count(*) AS matched_rows, {MAPE} AS mape, {USABLE_MAPE} AS usable_mape
FROM matches GROUP BY model, {group_col}"""


MAPE_BY_HORIZON = _grouped_mape_sql("horizon")
MAPE_BY_PRODUCT = _grouped_mape_sql("productid")

WEIGHTED_ACCURACY = f"""
WITH {SERIES}, {MATCHES}
SELECT model, count(*) AS scored_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       100 * sum(abs(miss)) / nullif(sum(abs(actual_sales)), 0) AS wape,
       100 * sum(miss) / nullif(sum(abs(actual_sales)), 0) AS bias_pct
FROM (SELECT *, predicted_sales - actual_sales AS miss FROM matches)
WHERE miss IS NOT NULL GROUP BY model"""

_YEARLY_MAPES = f"""{SERIES}, {MATCHES},
mapes AS (
    SELECT * FROM (SELECT model, productid, {MAPE} AS mape_2024 FROM matches_2024 GROUP BY ALL)
    FULL JOIN (SELECT model, productid, {MAPE} AS mape_2025 FROM matches_2025 GROUP BY ALL)
    USING (model, productid))"""

PRIOR_YEAR_VALIDATION = f"""
WITH {_YEARLY_MAPES}
SELECT productid, mape_2024, mape_2025, mape_2025 / nullif(mape_2024, 0) AS mape_ratio
FROM mapes WHERE model = 'Naive'"""

BEST_MODEL_PER_PRODUCT = f"""
WITH {_YEARLY_MAPES}
SELECT productid, model, mape_2024 AS validation_mape, mape_2025 AS test_mape
FROM (FROM mapes QUALIFY mape_2024 <= (1 + 1e-9) * min(mape_2024) OVER (PARTITION BY productid))
QUALIFY row_number() OVER (
    PARTITION BY productid
    ORDER BY list_position(['Naive', 'Seasonal Naive', 'Moving Average'], model)) = 1"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {SERIES},
origins AS (
    SELECT productid, date AS origin,
           last_value(sales_units IGNORE NULLS) OVER product AS last_sales,
           avg(sales_units) OVER (product ROWS 2 PRECEDING) AS recent_sales
    FROM series WINDOW product AS (PARTITION BY productid ORDER BY date)),
matches AS (
    SELECT date_diff('month', origin, target.date)::INT AS horizon,
           target.sales_units AS actual_sales,
           unnest(['Naive', 'Seasonal Naive', 'Moving Average']) AS model,
           unnest([last_sales, past.sales_units, recent_sales]) AS predicted_sales
    FROM origins JOIN series target USING (productid)
    LEFT JOIN series past
      ON past.productid = target.productid AND {add_months_sql("past.date", "12")} = target.date
    WHERE origin >= DATE '2023-12-01' AND horizon BETWEEN 1 AND 12)
SELECT model, horizon, count(*) AS scored_rows, avg(abs(actual_sales - predicted_sales)) AS mae,
       100 * avg(abs(actual_sales - predicted_sales) / abs(actual_sales)) AS mape
FROM matches WHERE predicted_sales IS NOT NULL AND actual_sales <> 0 GROUP BY model, horizon"""

CUSTOM_FORECASTER_BACKTEST = f"""
WITH {SERIES},
lines AS (
    SELECT productid, max(date) AS origin,
           list(sales_units ORDER BY date) FILTER (sales_units IS NOT NULL) AS sales,
           list(date ORDER BY date) FILTER (sales_units IS NOT NULL) AS dates,
           (sales[-1] - sales[1]) / greatest(date_diff('month', dates[1], dates[-1]), 1) AS slope
    FROM series WHERE year(date) IN (2023, 2024) GROUP BY productid)
SELECT productid, date, date_diff('month', origin, date)::INT AS horizon,
       sales[-1] + 0.5 * slope * horizon AS predicted_sales, sales_units AS actual_sales
FROM lines JOIN series USING (productid) WHERE year(date) = 2025 AND horizon <= 12"""

HOSPITAL_SERIES_BACKTEST = f"""
WITH {HOSPITAL_SERIES},
origins AS (
    SELECT productid, hospital_id, max(date) AS origin,
           list_avg(list(units ORDER BY date DESC)[:3]) AS predicted_sales
    FROM hospital_series WHERE year(date) IN (2023, 2024) GROUP BY productid, hospital_id)
SELECT productid, hospital_id, origin, predicted_sales, count(*) AS matched_rows, {MAPE} AS mape
FROM origins
JOIN (SELECT *, units AS actual_sales FROM hospital_series) USING (productid, hospital_id)
WHERE year(date) = 2025 AND date_diff('month', origin, date) <= 12
GROUP BY productid, hospital_id, origin, predicted_sales"""
