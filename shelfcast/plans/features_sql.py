"""DuckDB reference queries for the metrics and feature jobs."""

from shelfcast.plans.shared_sql import METRICS, SERIES, expand_template, month_start_sql

_METRIC_COLUMNS = """
    monthly_revenue, inventory_carrying_cost, annual_sales, average_inventory,
    average_monthly_demand, excess_inventory, inventory_turnover, lead_time_demand, reorder_point,
    expiration_risk"""

INVENTORY_METRICS = f"""
WITH {METRICS}
SELECT productid, date, sales_units, inventory_level, strftime(date, '%Y') AS year,
       strftime(date, '%Y%m')::INT AS year_month_numeric, {_METRIC_COLUMNS}
FROM metrics"""


def _growth_rate_sql(column: str, lag_months: int) -> str:
    lagged = f"lag({column}, {lag_months}) OVER product"
    return f"coalesce(({column} - {lagged}) / nullif({lagged}, 0), 0)"


def _cyclical_month_sql(date_column: str) -> str:
    return expand_template(
        f"@(2 * pi() * month({date_column}) / 12) AS month_@", ["sin", "cos"]
    )


_ROLLING_STATS_TEMPLATE = """
avg(sales_units) OVER (product ROWS BETWEEN @ PRECEDING AND 1 PRECEDING) AS sales_roll_mean_@,
coalesce(stddev_samp(sales_units) OVER (product ROWS BETWEEN @ PRECEDING AND 1 PRECEDING), 0)
    AS sales_roll_std_@"""

_FEATURES = f"""{METRICS},
calendar AS (
    SELECT productid, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM series GROUP BY productid),
features AS (
    SELECT *, metrics.date AS booked, row_number() OVER product AS age,
           {expand_template("lag(sales_units, @) OVER product AS sales_lag_@", ["1", "3", "12"])},
           {expand_template(_ROLLING_STATS_TEMPLATE, ["3", "6"])},
           lag(price_pln_per_unit) OVER product AS price_lag_1,
           {expand_template("lag(inventory_level, @) OVER product AS inventory_lag_@", ["1", "3"])},
           {_growth_rate_sql("price_pln_per_unit", 1)} AS price_pln_per_unit_pct_change,
           {_growth_rate_sql("sales_units", 1)} AS sales_mom_1,
           {_growth_rate_sql("inventory_level", 1)} AS inventory_mom_1,
           {_growth_rate_sql("sales_units", 12)} AS sales_yoy_growth,
           coalesce(nullif(average_monthly_demand, 0), 1) AS average_monthly_demand_safe,
           inventory_level / average_monthly_demand_safe AS inventory_to_avg_monthly_demand,
           excess_inventory / average_monthly_demand_safe AS excess_inventory_pct_of_avg_demand,
           coalesce(shelf_life_months <= 6, false)::INT AS short_shelf_life_flag
    FROM calendar LEFT JOIN metrics USING (productid, date)
    WINDOW product AS (PARTITION BY productid ORDER BY calendar.date))"""

_ROLLING_COLUMNS = (
    "sales_roll_mean_3, sales_roll_std_3, sales_roll_mean_6, sales_roll_std_6"
)
_RATIO_COLUMNS = """
    average_monthly_demand_safe, inventory_to_avg_monthly_demand,
    excess_inventory_pct_of_avg_demand, short_shelf_life_flag"""

FEATURE_TABLE = f"""
WITH {_FEATURES}
SELECT productid, product_name, strftime(booked, '%Y%m') AS year_month, date, inventory_level,
       sales_units, price_pln_per_unit, storage_cost_pln_per_unit_month, shelf_life_months,
       lead_time_months, safety_stock_months, {_METRIC_COLUMNS},
       year(booked)::INT AS year, month(booked)::INT AS month, {_cyclical_month_sql("booked")},
       sales_lag_1, sales_lag_3, sales_lag_12, {_ROLLING_COLUMNS},
       price_lag_1, price_pln_per_unit_pct_change, inventory_lag_1, inventory_lag_3,
       sales_mom_1, inventory_mom_1, sales_yoy_growth, {_RATIO_COLUMNS}
FROM features WHERE age > 11"""

FEATURE_CORRELATIONS = f"""
WITH variables AS (
    SELECT * EXCLUDE (product_name, year_month),
           lead(sales_units) OVER (PARTITION BY productid ORDER BY date) AS next_sales
    FROM ({FEATURE_TABLE})),
cells AS (
    FROM (SELECT productid, date, COLUMNS(* EXCLUDE (productid, date))::DOUBLE FROM variables)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (productid, date)))))
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells a JOIN cells b USING (productid, date) WHERE a.name < b.name GROUP BY ALL"""

DENSIFY_MONTHS = f"""
WITH {_FEATURES}
SELECT productid, date, sales_units, inventory_level, price_pln_per_unit, booked IS NULL AS inserted
FROM features"""

CALENDAR_FEATURES = f"""
SELECT row_id, productid, {month_start_sql("date")} AS date,
       {expand_template("@(date)::INT AS @", ["year", "quarter", "month"])}, {_cyclical_month_sql("date")}
FROM product_months"""

LAG_FEATURES = f"""
WITH {_FEATURES}
SELECT productid, date, sales_lag_1, sales_lag_3, sales_lag_12, price_lag_1,
       inventory_lag_1, inventory_lag_3
FROM features"""

ROLLING_FEATURES = (
    f"WITH {_FEATURES} SELECT productid, date, {_ROLLING_COLUMNS} FROM features"
)

GROWTH_FEATURES = f"""
WITH {_FEATURES}
SELECT productid, date, price_pln_per_unit_pct_change, sales_mom_1, inventory_mom_1,
       sales_yoy_growth
FROM features"""

STOCK_RATIO_FEATURES = (
    f"WITH {_FEATURES} SELECT productid, date, {_RATIO_COLUMNS} FROM features"
)

LEAD_TIME_FALLBACK = f"""
WITH {_FEATURES}
SELECT unnest(['with_lead_time', 'without_lead_time']) AS variant, productid, date,
       average_monthly_demand_safe,
       unnest([average_monthly_demand_safe * lead_time_months, 0]) AS lead_time_demand
FROM features WHERE booked IS NOT NULL"""

ROWS_PER_SERIES = f"""
WITH {SERIES}
SELECT productid, min(date) AS first_month, max(date) AS last_month, count(*) AS observed_months,
       date_diff('month', first_month, last_month) + 1 - observed_months AS missing_months,
       greatest(observed_months + missing_months - 11, 0) AS feature_rows,
       feature_rows = 25 AS as_expected
FROM series GROUP BY productid"""
