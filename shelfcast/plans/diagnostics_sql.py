"""DuckDB reference queries for the diagnostic jobs."""

from shelfcast.plans.analysis_sql import MANUAL_FORECASTS
from shelfcast.plans.planning_sql import INVENTORY_POSITIONS
from shelfcast.plans.shared_sql import MATCHES, PLAN, SERIES

DEMAND_VARIABILITY_CLASSES = f"""
WITH {SERIES}
SELECT productid, count(sales_units) AS observed_months, count(size) AS demand_months,
       observed_months / nullif(demand_months, 0) AS demand_interval,
       var_samp(size) / avg(size) ** 2 AS squared_variation,
       ['smooth', 'erratic', 'intermittent', 'lumpy'][
           1 + (round(squared_variation, 9) > 0.49)::INT + 2 * (demand_interval > 1.32)::INT
       ] AS demand_class
FROM (SELECT *, CASE WHEN sales_units > 0 THEN sales_units END AS size FROM series)
GROUP BY productid"""

FORECAST_INTERVALS = f"""
WITH {SERIES}, {MATCHES},
spreads AS (
    SELECT model, horizon, quantile_cont(
        (actual_sales - predicted_sales) / (abs(predicted_sales) + 1), [0.1, 0.9]) AS offsets
    FROM matches_2024 GROUP BY model, horizon),
bounded AS (
    SELECT *, predicted_sales + (abs(predicted_sales) + 1) * offsets[1] AS low,
           predicted_sales + (abs(predicted_sales) + 1) * offsets[2] AS high
    FROM matches_2025 LEFT JOIN spreads USING (model, horizon) WHERE model = 'Moving Average')
SELECT productid, date, horizon, predicted_sales, actual_sales,
       CASE WHEN low < 0 THEN 0 ELSE low END AS lower_sales,
       CASE WHEN high < 0 THEN 0 ELSE high END AS upper_sales
FROM bounded"""

SAFETY_STOCK_REVIEW = f"""
WITH {INVENTORY_POSITIONS},
misses AS (
    SELECT productid, sales_units
           - avg(sales_units) OVER (product ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS miss
    FROM series WINDOW product AS (PARTITION BY productid ORDER BY date)
    QUALIFY date_diff('month', lag(date) OVER product, date) = 1),
errors AS (
    SELECT productid, sqrt(avg(miss * miss)) AS rmse, count(miss) AS known
    FROM misses GROUP BY productid)
SELECT productid, demand, rmse,
       CASE WHEN safety_stock_months >= 0
            THEN round_even(demand * safety_stock_months, 0) END AS current_buffer,
       CASE WHEN known >= 6 AND lead_time_months >= 0
            THEN round_even(1.6448536269514722 * rmse * sqrt(lead_time_months + 1), 0)
       END AS needed_buffer,
       (needed_buffer - current_buffer) * storage_cost_pln_per_unit_month AS monthly_cost_change,
       CASE WHEN current_buffer + needed_buffer IS NULL THEN 'unknown'
            WHEN current_buffer < 0.75 * needed_buffer THEN 'raise'
            WHEN current_buffer > 1.25 * needed_buffer THEN 'lower' ELSE 'keep' END AS verdict,
       CASE WHEN (lead_time_months >= 0 AND safety_stock_months >= 0) IS NOT TRUE
            THEN 'no_sound_parameters' WHEN demand IS NULL THEN 'no_recent_sales'
            WHEN coalesce(known, 0) < 6 THEN 'short_history' END AS reason
FROM positions LEFT JOIN errors USING (productid)"""

FORECAST_REVISION_VALUE = f"""
WITH {SERIES}, {MANUAL_FORECASTS},
versions AS (
    SELECT productid, date, list(forecast_value ORDER BY issued_at, forecast_id) AS issued,
           last(planner_id ORDER BY issued_at, forecast_id) AS planner_id
    FROM manual WHERE forecast_value IS NOT NULL AND issued_at < date::TIMESTAMP
    GROUP BY productid, date),
scored AS (
    SELECT planner_id, abs(sales_units) AS volume, abs(sales_units - issued[1]) AS first_error,
           abs(sales_units - issued[-1]) AS final_error
    FROM versions JOIN series USING (productid, date)
    WHERE issued[1] <> issued[-1] AND sales_units IS NOT NULL)
SELECT planner_id, count(*) AS revised_months,
       count(*) FILTER (final_error < first_error) AS improved,
       count(*) FILTER (final_error > first_error) AS worsened,
       100 * sum(first_error) / nullif(sum(volume), 0) AS first_wape,
       100 * sum(final_error) / nullif(sum(volume), 0) AS final_wape
FROM scored GROUP BY planner_id"""

REVENUE_VARIANCE_BRIDGE = f"""
WITH {SERIES}, {PLAN},
actuals AS (
    SELECT productid, year(date)::INT AS year, sum(sales_units) AS units,
           count(sales_units * price_pln_per_unit) AS months,
           coalesce(sum(round_even(sales_units * price_pln_per_unit * 100, 0)), 0) AS cents
    FROM series WHERE year(date) BETWEEN 2023 AND 2025 GROUP BY productid, year(date)),
effects AS (
    SELECT *, [plan_2023_units, plan_2024_units, plan_2025_units][year - 2022] AS planned_units,
           [plan_2023_pln, plan_2024_pln, plan_2025_pln][year - 2022] AS planned_pln,
           planned_pln / nullif(planned_units, 0) AS planned_price,
           coalesce(round_even(planned_pln * 100, 0), 0) AS plan_cents,
           CASE WHEN months = 12 THEN round_even((units - planned_units) * planned_price * 100, 0)
           END AS volume_cents
    FROM actuals LEFT JOIN plans USING (productid))
SELECT year, count(*) AS products, sum(plan_cents) / 100 AS plan_pln,
       coalesce(sum(volume_cents), 0) / 100 AS volume_effect,
       coalesce(sum(cents - plan_cents - volume_cents), 0) / 100 AS price_effect,
       sum(if(volume_cents IS NULL, cents - plan_cents, 0)) / 100 AS unbridged_effect,
       sum(cents) / 100 AS actual_pln, count(*) - count(volume_cents) AS unbridged_products,
       count(*) - count(planned_price) AS without_plan,
       unbridged_products - without_plan AS with_gaps
FROM effects GROUP BY year"""
