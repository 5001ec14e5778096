"""DuckDB reference query for the end-to-end forecasting study."""

from shelfcast.plans.shared_sql import CLEAN_TABLES, MAPE, MATCHES, expand_template

_SHEET_SALES = """
SELECT productid, strptime(label, 'm%Y%m')::DATE AS date, sales_units
FROM (FROM @_clean WHERE type = 'sales' AND productid IS NOT NULL AND product_name IS NOT NULL
      QUALIFY line_no = min(line_no) OVER (PARTITION BY productid))
UNPIVOT INCLUDE NULLS (sales_units FOR label IN (COLUMNS('^m[0-9]+$')))"""

FORECAST_STUDY = f"""
WITH {CLEAN_TABLES},
series AS ({expand_template(_SHEET_SALES, ["sales_train", "sales_test"], " UNION ALL ")}), {MATCHES}
SELECT model, count(DISTINCT productid) AS products, count(*) AS matched_rows,
       {MAPE} AS overall_mape
FROM matches GROUP BY model"""
