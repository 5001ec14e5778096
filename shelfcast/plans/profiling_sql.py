"""DuckDB reference queries for the profiling jobs."""

from shelfcast.plans.shared_sql import (
    SOURCE_COLUMNS,
    expand_template,
    normalize_text_sql,
    nan_to_null_sql,
    trim_sql,
)

_RAW_TABLES = [*SOURCE_COLUMNS, "product_months", "deliveries"]

_MISSING_CONDITION = "COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan'"

PROFILE_TABLES = expand_template(
    f"""
SELECT '@' AS table_name, column_name, column_index::INT AS position,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM @) AS row_count, (count(*) OVER ())::INT AS column_count, non_null
FROM (SELECT * FROM duckdb_columns() WHERE table_name = '@')
JOIN (UNPIVOT (SELECT count(CASE WHEN NOT ({_MISSING_CONDITION}) THEN 1 END) FROM @)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null) USING (column_name)""",
    _RAW_TABLES,
    " UNION ALL ",
)

DUPLICATE_COUNT = expand_template(
    f"""
SELECT '@' AS table_name, (SELECT count(*) FROM @) AS row_count, count(*) AS distinct_rows,
       (SELECT count(*) FROM @) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT CASE WHEN NOT ({_MISSING_CONDITION}) THEN COLUMNS(*) END
      FROM (SELECT COLUMNS(lambda name: name NOT IN ('line_no', 'row_id')) FROM @))""",
    _RAW_TABLES,
    " UNION ALL ",
)


def _violations_sql(table: str) -> str:
    text_cols, numeric_cols = SOURCE_COLUMNS[table]
    same_type = (
        "AND earlier.type IS NOT DISTINCT FROM line.type" if "type" in text_cols else ""
    )
    rules = {
        "repeated_key": f"""EXISTS (
            FROM {table} earlier WHERE earlier.productid = line.productid {same_type}
            AND earlier.line_no < line.line_no)""",
        "negative_value": expand_template("@ < 0", numeric_cols, " OR "),
    }
    if "type" in text_cols:
        measure = f"coalesce({normalize_text_sql('type')}, '')"
        anti_join = "NOT EXISTS (FROM @ listed WHERE listed.productid = line.productid)"
        rules |= {
            "unknown_type": f"{measure} NOT IN ('sales', 'inventory_level')",
            "no_parameters": expand_template(anti_join, ["product_parameters"]),
            "no_plan": expand_template(anti_join, ["financial_plan"]),
        }
    if table == "financial_plan":
        list_price = """(
            SELECT first(listed.price_pln_per_unit ORDER BY listed.line_no)
            FROM product_parameters listed WHERE listed.productid = line.productid)"""
        revenue_diff = nan_to_null_sql(
            "abs(plan_@_pln - plan_@_units * price_pln_per_unit)"
        )
        rules |= {
            "price_mismatch": nan_to_null_sql(f"abs(price_pln_per_unit - {list_price})")
            + " > 0.005",
            "revenue_mismatch": expand_template(
                revenue_diff + " > 0.005", ["2023", "2024", "2025"], " OR "
            ),
        }
    has_key = f"coalesce({trim_sql('productid')}, '') <> ''"
    conditions = {"missing_key": f"NOT {has_key}"}
    conditions |= {
        rule: f"{has_key} AND ({predicate})" for rule, predicate in rules.items()
    }
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, line_no, '{rule}' AS rule, productid
FROM {table} line WHERE {condition}""" for rule, condition in conditions.items())


VALIDATE_SOURCES = " UNION ALL ".join(map(_violations_sql, SOURCE_COLUMNS))
