"""DuckDB reference queries for the cleaning jobs."""

from shelfcast.plans.shared_sql import (
    CLEAN_TABLES,
    MEASURES,
    SOURCE_COLUMNS,
    clean_table,
    expand_template,
    nan_to_null_sql,
)
from shelfcast.sources.schemas import LEDGER_MEASURES, PARAMETER_NUMERIC_COLUMNS

CLEAN_SALES_SHEET = f"WITH {clean_table('sales_train')} SELECT * FROM sales_train_clean"


def _cleaning_summary_sql(table: str) -> str:
    text_cols, numeric_cols = SOURCE_COLUMNS[table]
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
       (SELECT count(*) FROM {table}) - count(*) AS duplicates_dropped, count(*) AS rows_out,
       {expand_template("count(filled.@) - count(kept.@)", numeric_cols, " + ")} AS numbers_filled,
       {expand_template("count(filled.@) - count(kept.@)", text_cols, " + ")} AS texts_filled,
       {expand_template("count(*) FILTER (filled.@ <> clean.@)", text_cols, " + ")} AS texts_changed,
       {expand_template("count(filled.@) - count(clean.@)", text_cols, " + ")} AS texts_emptied
FROM {table}_distinct kept
JOIN {table}_filled filled USING (line_no) JOIN {table}_clean clean USING (line_no)"""


CLEAN_SOURCE_TABLES = f"WITH {CLEAN_TABLES} " + " UNION ALL ".join(
    map(_cleaning_summary_sql, SOURCE_COLUMNS)
)

_DELIVERY_FEED = f"""
feed AS (
    SELECT * REPLACE (quantity::DOUBLE AS quantity, {nan_to_null_sql("sales_value")} AS sales_value)
    FROM deliveries)"""

IMPUTE_MEDIAN = f"""
WITH {_DELIVERY_FEED}
SELECT delivery_id, coalesce(productid, 'unknown') AS productid,
       coalesce(quantity, (SELECT median(quantity) FROM feed)) AS quantity,
       coalesce(channel, 'unknown') AS channel,
       coalesce(sales_value, (SELECT median(sales_value) FROM feed)) AS sales_value
FROM feed"""

_MEAN_IMPUTED_COLUMNS = expand_template(
    "coalesce(@, (SELECT avg(@) FROM ledger)) AS @", LEDGER_MEASURES
)

IMPUTE_MEAN = f"""
WITH ledger AS (SELECT row_id, productid, date, {MEASURES} FROM product_months)
SELECT row_id, productid, date, {_MEAN_IMPUTED_COLUMNS} FROM ledger"""

_MODE_IMPUTED_COLUMNS = expand_template(
    """coalesce(@, (
        SELECT @ FROM deliveries WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1
    )) AS @""",
    ["productid", "channel"],
)

IMPUTE_MODE = f"SELECT delivery_id, {_MODE_IMPUTED_COLUMNS} FROM deliveries"

DROP_MISSING_NUMERIC = "SELECT * FROM financial_plan WHERE " + expand_template(
    nan_to_null_sql("@") + " IS NOT NULL", SOURCE_COLUMNS["financial_plan"][1], " AND "
)

DROP_MISSING_TEXT = f"""
SELECT delivery_id, productid, delivered_at, quantity, channel,
       {nan_to_null_sql("sales_value")} AS sales_value
FROM deliveries WHERE productid IS NOT NULL AND delivered_at IS NOT NULL AND channel IS NOT NULL"""

HANDLE_MISSING_IN_ORDER = f"""
WITH {_DELIVERY_FEED},
with_product AS (SELECT * FROM feed WHERE productid IS NOT NULL),
with_channel AS (SELECT * FROM with_product WHERE channel IS NOT NULL)
SELECT delivery_id, productid,
       coalesce(quantity, (SELECT median(quantity) FROM with_product)) AS quantity, channel,
       coalesce(sales_value, (SELECT median(sales_value) FROM with_channel)) AS sales_value
FROM with_channel"""


def _fences(value: str, rows: str) -> str:
    def quantile_sql(probability: str) -> str:
        index = f"((len(sorted) - 1) * {probability}::DOUBLE)"
        low = f"sorted[floor({index})::BIGINT + 1]"
        high = f"sorted[ceil({index})::BIGINT + 1]"
        return f"{low} + ({high} - {low}) * ({index} % 1)"

    return f"""
{value}_fences AS (
    SELECT {quantile_sql("0.25")} AS q1, {quantile_sql("0.75")} AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT list({value}::DOUBLE ORDER BY {value}) AS sorted
          FROM {rows} WHERE {nan_to_null_sql(value)} IS NOT NULL))"""


def _iqr_filter_cte(value: str, rows: str) -> str:
    return f"""{_fences(value, rows)},
{value}_passed AS (
    SELECT * FROM {rows} WHERE {nan_to_null_sql(value)}
    BETWEEN (SELECT low FROM {value}_fences) AND (SELECT high FROM {value}_fences))"""


_IQR_FILTER_STAGES = [
    "product_parameters",
    *(f"{name}_passed" for name in PARAMETER_NUMERIC_COLUMNS),
]

IQR_FILTER = f"""
WITH {",".join(map(_iqr_filter_cte, PARAMETER_NUMERIC_COLUMNS, _IQR_FILTER_STAGES))}
SELECT * FROM {_IQR_FILTER_STAGES[-1]}"""

_IQR_CAP_TEMPLATE = """
CASE WHEN feed.@ < (SELECT low FROM @_fences) THEN (SELECT low FROM @_fences)
     WHEN feed.@ > (SELECT high FROM @_fences) THEN (SELECT high FROM @_fences) ELSE feed.@ END"""

IQR_CAP = f"""
WITH {_DELIVERY_FEED}, {_fences("quantity", "feed")}, {_fences("sales_value", "feed")}
SELECT delivery_id, {expand_template(_IQR_CAP_TEMPLATE + " AS @", ["quantity", "sales_value"])},
       {expand_template(_IQR_CAP_TEMPLATE + " IS DISTINCT FROM feed.@ AS @_capped", ["quantity", "sales_value"])}
FROM feed"""
