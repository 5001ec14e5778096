"""DuckDB reference queries for the first run of each table maintenance job."""

from shelfcast.plans.ingestion_sql import PARAMETER_LINES
from shelfcast.plans.shared_sql import (
    LATEST_UPDATES,
    SERIES,
    YEARLY_METRICS,
    expand_template,
    normalize_text_sql,
    nan_to_null_sql,
)
from shelfcast.sources.schemas import PARAMETER_NUMERIC_COLUMNS

_VALUE_COLUMNS = ["product_name", *PARAMETER_NUMERIC_COLUMNS]
_CHANGE_CONDITION = expand_template(
    "coalesce(change.@, target.@) IS DISTINCT FROM target.@", _VALUE_COLUMNS, " OR "
)

UPSERT_PARAMETER_FILES = f"""
WITH {PARAMETER_LINES},
target AS (
    SELECT {normalize_text_sql("productid")} AS product, product_name,
           {expand_template(nan_to_null_sql("@") + "::DOUBLE AS @", PARAMETER_NUMERIC_COLUMNS)}
    FROM product_parameters WHERE product IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product)),
change AS (
    SELECT {normalize_text_sql("productid")} AS product, * FROM parameter_lines WHERE product IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product))
SELECT product AS productid, {expand_template("coalesce(change.@, target.@) AS @", _VALUE_COLUMNS)},
       CASE WHEN target.product IS NULL THEN 'inserted'
            WHEN {_CHANGE_CONDITION} THEN 'updated' ELSE 'unchanged' END AS outcome
FROM target FULL JOIN change USING (product)"""

_UPDATED_SERIES = f"""{SERIES}, {LATEST_UPDATES},
updated AS (
    SELECT *, NULL::BIGINT AS update_id FROM series ANTI JOIN latest_updates USING (productid, date)
    UNION ALL
    SELECT productid, date, sales_units, inventory_level, price_pln_per_unit, update_id
    FROM latest_updates WHERE NOT withdrawn)"""

UPSERT_MONTH_UPDATES = f"WITH {_UPDATED_SERIES} SELECT * FROM updated"

REFRESH_INVENTORY_METRICS = f"""
WITH {_UPDATED_SERIES},
earlier AS (SELECT productid, date, {YEARLY_METRICS} FROM series),
later AS (SELECT productid, date, {YEARLY_METRICS} FROM updated)
SELECT productid, date,
       CASE WHEN earlier.date IS NULL THEN 'added' WHEN later.date IS NULL THEN 'removed'
            WHEN later.annual_sales IS DISTINCT FROM earlier.annual_sales
              OR later.average_inventory IS DISTINCT FROM earlier.average_inventory
            THEN 'changed' END AS outcome,
       later.annual_sales, later.average_inventory,
       later.annual_sales / nullif(later.average_inventory, 0) AS inventory_turnover
FROM earlier FULL JOIN later USING (productid, date) WHERE outcome IS NOT NULL"""
