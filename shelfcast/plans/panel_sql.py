"""DuckDB reference queries for the panel jobs."""

from shelfcast.plans.shared_sql import (
    CLEAN_TABLES,
    MEASURES,
    PLAN_VALUE_COLUMNS,
    expand_template,
    normalize_text_sql,
    nan_to_null_sql,
)
from shelfcast.sources.schemas import PARAMETER_NUMERIC_COLUMNS


def _merge_panel_sql(
    sheet_tables: list[str], parameters_table: str, plan_table: str
) -> str:
    unpivot_template = (
        "FROM (UNPIVOT @ ON COLUMNS('^m[0-9]+$') INTO NAME label VALUE units)"
    )
    return f"""
SELECT months.*, parameters.product_name AS product_name_params,
       {expand_template(nan_to_null_sql("parameters.@") + " AS @", PARAMETER_NUMERIC_COLUMNS)},
       plans.product_name AS product_name_plan, {expand_template(nan_to_null_sql("plans.@") + " AS @", PLAN_VALUE_COLUMNS)},
       {nan_to_null_sql("plans.price_pln_per_unit")} AS price_pln_per_unit_plan,
       strptime(year_month, '%Y%m')::DATE AS date
FROM (
    SELECT productid, product_name, label[2:] AS year_month,
           arg_min(units, line_no) FILTER (measure = 'inventory_level') AS inventory_level,
           arg_min(units, line_no) FILTER (measure = 'sales') AS sales_units
    FROM (SELECT *, {normalize_text_sql("type")} AS measure FROM ({expand_template(unpivot_template, sheet_tables, " UNION ALL ")}))
    WHERE productid IS NOT NULL AND product_name IS NOT NULL AND {nan_to_null_sql("units")} IS NOT NULL
      AND measure IN ('sales', 'inventory_level')
    GROUP BY productid, product_name, label) months
LEFT JOIN {parameters_table} parameters USING (productid) LEFT JOIN {plan_table} plans USING (productid)"""


def _deduplicate_products_sql(table: str) -> str:
    return f"(FROM {table}_clean QUALIFY line_no = min(line_no) OVER (PARTITION BY productid))"


MERGE_TABLES = _merge_panel_sql(
    ["sales_train", "sales_test"], "product_parameters", "financial_plan"
)

_CLEAN_MERGED = _merge_panel_sql(
    ["sales_train_clean", "sales_test_clean"],
    _deduplicate_products_sql("product_parameters"),
    _deduplicate_products_sql("financial_plan"),
)

BUILD_PANEL = f"""
WITH {CLEAN_TABLES}
SELECT * EXCLUDE (product_name_params, product_name_plan) FROM ({_CLEAN_MERGED})"""

EXPORT_SORTED_PANEL = f"""
SELECT row_number() OVER (ORDER BY productid NULLS LAST, date NULLS LAST, row_id) AS position,
       row_id, productid, date, {MEASURES}
FROM product_months"""

PREVIEW_PANEL = f"""
SELECT position::INT AS position, row_id, productid, date, sales_units, inventory_level
FROM ({EXPORT_SORTED_PANEL}) WHERE position <= 20"""
