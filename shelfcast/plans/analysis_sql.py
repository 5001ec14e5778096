"""DuckDB reference queries for the analysis jobs."""

from shelfcast.plans.shared_sql import (
    METRICS,
    PLAN,
    SERIES,
    backtest_matches_cte,
    month_start_sql,
    nan_to_null_sql,
)

SEASONALITY_INDEX = f"""
WITH {SERIES}
SELECT productid, month(date)::INT AS month, count(*) AS observations,
       avg(sales_units) AS mean_sales,
       CASE WHEN min(usual) > 0 THEN mean_sales / min(usual) END AS seasonal_index
FROM (SELECT *, avg(sales_units) OVER (PARTITION BY productid) AS usual FROM series)
WHERE sales_units IS NOT NULL GROUP BY productid, month(date)"""

DEMAND_AND_STOCK_TRENDS = f"""
WITH {SERIES}
SELECT productid, count(sales_units) AS sales_months, count(inventory_level) AS inventory_months,
       CASE WHEN sales_months > 1 THEN regr_slope(sales_units, step) END AS sales_slope,
       CASE WHEN inventory_months > 1 THEN regr_slope(inventory_level, step) END AS inventory_slope,
       coalesce(inventory_slope > 1e-9 AND sales_slope < -1e-9, false) AS stock_building
FROM (SELECT *, date_diff('month', DATE '2023-01-01', date) AS step FROM series)
GROUP BY productid"""

ABC_XYZ_CLASSES = f"""
WITH {SERIES},
products AS (
    SELECT productid, sum(round_even(sales_units * price_pln_per_unit * 100, 0)) AS cents,
           CASE WHEN avg(sales_units) > 0 THEN stddev_samp(sales_units) / avg(sales_units) END
               AS variation
    FROM series WHERE year(date) = 2025 GROUP BY productid HAVING cents > 0)
SELECT productid, cents / 100 AS revenue, row_number() OVER best_first AS revenue_rank,
       (sum(cents) OVER best_first - cents) / sum(cents) OVER () AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
           AS abc_class,
       variation,
       CASE WHEN round(variation, 9) <= 0.25 THEN 'X' WHEN round(variation, 9) <= 0.5 THEN 'Y'
            WHEN variation IS NOT NULL THEN 'Z' END AS xyz_class
FROM products WINDOW best_first AS (ORDER BY cents DESC, productid)"""

PORTFOLIO_ROLLUP = f"""
WITH {METRICS}
SELECT grain, period, count(DISTINCT productid) AS products, sum(sales_units) AS sales_units,
       sum(monthly_revenue) AS revenue, sum(inventory_carrying_cost) AS carrying_cost,
       count(*) FILTER (inventory_level <= 0) AS stockout_months
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
             unnest([strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter(date),
                     strftime(date, '%Y'), 'all']) AS period FROM metrics)
GROUP BY grain, period"""

MANUAL_FORECASTS = f"""
manual AS (
    SELECT * REPLACE ({month_start_sql("date")} AS date, {nan_to_null_sql("forecast_value")} AS forecast_value)
    FROM manual_forecasts)"""

MANUAL_FORECAST_ERRORS = f"""
WITH {SERIES}, {MANUAL_FORECASTS}
SELECT forecast_id, productid, date, forecast_value, sales_units AS actual_value,
       round_even((sales_units - forecast_value) / nullif(forecast_value, 0) * 100 * 100, 0) / 100
           AS forecast_error_pct,
       abs(sales_units - forecast_value) AS absolute_error,
       CASE WHEN absolute_error > 50 THEN 'high' WHEN absolute_error > 10 THEN 'medium'
            WHEN absolute_error > 0 THEN 'low' END AS error_category
FROM manual JOIN series USING (productid, date)"""

MANUAL_VS_BASELINE = f"""
WITH {SERIES}, {MANUAL_FORECASTS}, {backtest_matches_cte(2025)},
standing AS (
    SELECT * FROM manual WHERE forecast_value IS NOT NULL AND issued_at < date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY productid, date ORDER BY issued_at DESC, forecast_id DESC) = 1),
scored AS (
    SELECT planner_id, abs(actual_sales) AS volume,
           abs(actual_sales - forecast_value) AS manual_error,
           abs(actual_sales - predicted_sales) AS baseline_error
    FROM matches_2025 JOIN standing USING (productid, date)
    WHERE model = 'Moving Average' AND baseline_error IS NOT NULL)
SELECT planner_id, count(*) AS scored_rows,
       count(*) FILTER (manual_error < baseline_error) AS manual_wins,
       100 * sum(manual_error) / nullif(sum(volume), 0) AS manual_wape,
       100 * sum(baseline_error) / nullif(sum(volume), 0) AS baseline_wape
FROM scored GROUP BY planner_id"""

PLAN_VS_ACTUAL = f"""
WITH {SERIES}, {PLAN},
actuals AS (
    SELECT productid, year(date)::INT AS year, count(sales_units) AS months_reported,
           sum(sales_units) AS actual_units,
           sum(round_even(sales_units * price_pln_per_unit * 100, 0)) / 100 AS actual_pln
    FROM series WHERE year(date) BETWEEN 2023 AND 2025 GROUP BY productid, year(date))
SELECT productid, year, months_reported, actual_units,
       [plan_2023_units, plan_2024_units, plan_2025_units][year - 2022] AS plan_units,
       actual_units / nullif(plan_units, 0) AS units_attainment, actual_pln,
       [plan_2023_pln, plan_2024_pln, plan_2025_pln][year - 2022] AS plan_pln,
       actual_pln / nullif(plan_pln, 0) AS pln_attainment
FROM actuals LEFT JOIN plans USING (productid)"""

PLAN_VS_FORECAST_ACCURACY = f"""
WITH {SERIES}, {PLAN},
products AS (
    SELECT productid, list(sales_units ORDER BY date) AS sales FROM series
    WHERE year(date) IN (2024, 2025) GROUP BY productid HAVING count(sales_units) = 24),
estimates AS (
    SELECT productid, list_sum(sales[13:]) AS actual,
           unnest(['Plan', 'Naive', 'Seasonal Naive', 'Moving Average']) AS method,
           unnest([plan_2025_units, 12 * sales[12], list_sum(sales[:12]),
                   4 * list_sum(sales[10:12])]) - actual AS miss
    FROM products JOIN plans USING (productid) WHERE plan_2025_units IS NOT NULL)
SELECT method, count(*) AS products, 100 * sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS wape,
       100 * sum(miss) / nullif(sum(abs(actual)), 0) AS bias_pct,
       count(*) FILTER (abs(miss) = closest) AS wins
FROM (SELECT *, min(abs(miss)) OVER (PARTITION BY productid) AS closest FROM estimates)
GROUP BY method"""
