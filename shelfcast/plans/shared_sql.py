"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries define each job's expected result and favor readability over scalability. They
expect each source table to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from shelfcast.sources.schemas import LEDGER_MEASURES, PARAMETER_NUMERIC_COLUMNS

SHEET_MONTHS = {
    "sales_train": [
        f"m{year}{month:02d}" for year in (2023, 2024) for month in range(1, 13)
    ],
    "sales_test": [f"m2025{month:02d}" for month in range(1, 13)],
}
PLAN_VALUE_COLUMNS = [
    f"plan_{year}_{unit}" for unit in ("units", "pln") for year in (2023, 2024, 2025)
]

# (text columns, numeric columns) for each of the four panel source tables.
SOURCE_COLUMNS = {
    "sales_train": (["productid", "product_name", "type"], SHEET_MONTHS["sales_train"]),
    "sales_test": (["productid", "product_name", "type"], SHEET_MONTHS["sales_test"]),
    "product_parameters": (["productid", "product_name"], PARAMETER_NUMERIC_COLUMNS),
    "financial_plan": (
        ["productid", "product_name"],
        [*PLAN_VALUE_COLUMNS, "price_pln_per_unit"],
    ),
}


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    # Avoid isnan: DuckDB may evaluate it from Parquet min/max statistics, which exclude NaN.
    return f"(CASE WHEN {expr}::TEXT NOT LIKE '%nan' THEN {expr} END)"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims and lowercases text, converting an empty result to null."""
    return f"nullif(lower({trim_sql(expr)}), '')"


def month_start_sql(date_expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def add_months_sql(date_expr: str, months: str) -> str:
    """Return SQL that adds ``months`` months to a date."""
    return f"({date_expr} + to_months(({months})::INT))::DATE"


def clean_table(name: str) -> str:
    """Build the CTEs ``<name>_distinct``, ``<name>_filled`` and ``<name>_clean``."""
    text_cols, numeric_cols = SOURCE_COLUMNS[name]
    return f"""
{name}_distinct AS (
    SELECT min(line_no) AS line_no, {expand_template("@", text_cols)},
           {expand_template(nan_to_null_sql("@") + "::DOUBLE AS @", numeric_cols)}
    FROM {name} GROUP BY ALL),
{name}_filled AS (
    SELECT line_no, {expand_template("coalesce(@, 'unknown') AS @", text_cols)},
           {expand_template("coalesce(@, median(@) OVER ()) AS @", numeric_cols)}
    FROM {name}_distinct),
{name}_clean AS (SELECT * REPLACE ({expand_template(normalize_text_sql("@") + " AS @", text_cols)}) FROM {name}_filled)"""


CLEAN_TABLES = ",".join(map(clean_table, SOURCE_COLUMNS))

MEASURES = expand_template(nan_to_null_sql("@") + " AS @", LEDGER_MEASURES)

SERIES = f"""
series AS (
    SELECT productid, {month_start_sql("date")} AS date, {MEASURES}
    FROM product_months ledger WHERE productid IS NOT NULL AND ledger.date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY productid, {month_start_sql("ledger.date")} ORDER BY row_id) = 1)"""

PARAMETERS = f"""
parameters AS (
    SELECT productid, product_name, {expand_template(nan_to_null_sql("@") + " AS @", PARAMETER_NUMERIC_COLUMNS[:-1])}
    FROM product_parameters
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY line_no) = 1)"""

PLAN = f"""
plans AS (
    SELECT productid, {expand_template(nan_to_null_sql("@") + " AS @", PLAN_VALUE_COLUMNS)} FROM financial_plan
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY line_no) = 1)"""

LATEST_UPDATES = f"""
dated_updates AS (
    SELECT DISTINCT update_id, productid, {month_start_sql("date")} AS date, {MEASURES}, withdrawn
    FROM month_updates WHERE productid IS NOT NULL AND date IS NOT NULL),
latest_updates AS (
    SELECT *, count(*) OVER (PARTITION BY productid, date) AS versions FROM dated_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY productid, date))"""

VALID_DELIVERIES = f"""
placed AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql("sales_value")} AS sales_value),
           {month_start_sql("delivered_at")} AS date
    FROM deliveries WHERE productid IS NOT NULL AND delivered_at IS NOT NULL)"""

HOSPITAL_SERIES = f"""{VALID_DELIVERIES},
hospital_series AS (
    SELECT productid, hospital_id, date, sum(quantity)::DOUBLE AS units FROM placed
    WHERE hospital_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)"""

_MAPE_EXPRESSION = (
    "100 * avg(abs(actual_sales - predicted_sales) / greatest(abs(actual_sales), 1e-8))"
)

MAPE = f"""
CASE WHEN count(actual_sales) = count(actual_sales + predicted_sales) THEN {_MAPE_EXPRESSION} END"""

USABLE_MAPE = f"{_MAPE_EXPRESSION} FILTER (actual_sales <> 0)"


def forecasts(name: str, train_filter: str = "true") -> str:
    """Build CTEs with each baseline's 12-month forecast from the rows matching ``train_filter``."""
    return f"""
{name}_rows AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY date DESC) AS recency
    FROM series WHERE {train_filter}),
{name}_origins AS (
    SELECT productid, max(date) AS origin,
           arg_max(sales_units, date) FILTER (sales_units IS NOT NULL) AS last_sales,
           avg(sales_units) FILTER (recency <= 3) AS recent_sales
    FROM {name}_rows GROUP BY productid),
{name}_steps AS (
    SELECT *, {add_months_sql("origin", "horizon")} AS date
    FROM (SELECT *, unnest(range(1, 13))::INT AS horizon FROM {name}_origins)),
{name} AS (
    SELECT 'Naive' AS model, productid, date, horizon, last_sales AS predicted_sales
    FROM {name}_steps
    UNION ALL SELECT 'Moving Average', productid, date, horizon, recent_sales FROM {name}_steps
    UNION ALL SELECT 'Seasonal Naive', step.productid, step.date, horizon, past.sales_units
    FROM {name}_steps step LEFT JOIN {name}_rows past
      ON past.productid = step.productid AND {add_months_sql("past.date", "12")} = step.date)"""


def backtest_matches_cte(year: int) -> str:
    """Build the CTE ``matches_<year>``, which joins baseline forecasts to that year's actuals."""
    return f"""{forecasts(f"forecasts_{year}", f"year(date) BETWEEN 2023 AND {year - 1}")},
matches_{year} AS (
    SELECT model, productid, date, horizon, predicted_sales, sales_units AS actual_sales
    FROM forecasts_{year} JOIN series USING (productid, date) WHERE year(date) = {year})"""


MATCHES = f"""{backtest_matches_cte(2024)}, {backtest_matches_cte(2025)},
matches AS (
    SELECT * FROM matches_2025 UNION ALL
    SELECT * REPLACE ('Naive (2024 Validation)' AS model)
    FROM matches_2024 WHERE model = 'Naive')"""


def rolling_annual_sum_sql(expr: str) -> str:
    """Return SQL for a rolling 12-row sum per product, null unless all 12 values are present."""
    window = "OVER (PARTITION BY productid ORDER BY date ROWS 11 PRECEDING)"
    return f"(CASE WHEN count({expr}) {window} = 12 THEN sum({expr}) {window} END)"


YEARLY_METRICS = f"""
round_even({rolling_annual_sum_sql("sales_units")}, 0) AS annual_sales,
round_even({rolling_annual_sum_sql("inventory_level")} / 12, 0) AS average_inventory"""

METRICS = f"""{SERIES}, {PARAMETERS},
yearly AS (SELECT *, {YEARLY_METRICS} FROM series LEFT JOIN parameters USING (productid)),
metrics AS (
    SELECT *,
           round_even(sales_units * price_pln_per_unit * 100, 0) / 100 AS monthly_revenue,
           round_even(inventory_level * storage_cost_pln_per_unit_month * 100, 0) / 100
               AS inventory_carrying_cost,
           round_even(annual_sales / 12, 0) AS average_monthly_demand,
           inventory_level - sales_units AS excess_inventory,
           annual_sales / nullif(average_inventory, 0) AS inventory_turnover,
           average_monthly_demand * lead_time_months AS lead_time_demand,
           round_even(lead_time_demand / nullif(safety_stock_months, 0), 0) AS reorder_point,
           excess_inventory * price_pln_per_unit AS expiration_risk
    FROM yearly)"""
