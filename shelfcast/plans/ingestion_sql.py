"""DuckDB reference queries for the raw CSV ingestion jobs."""

from collections.abc import Sequence

from shelfcast.plans.shared_sql import expand_template, normalize_text_sql, trim_sql
from shelfcast.sources.schemas import PARAMETER_NUMERIC_COLUMNS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

RAW_CELLS = rf"""
records AS (
    SELECT line_id, file_name, kind, regexp_replace(line_text, '\r$', '') || ',' AS record,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM export_lines WHERE {trim_sql("line_text")} <> ''),
split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN list_transform(
        regexp_extract_all(record, '({_CSV_FIELD_PATTERN}),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields FROM records),
header_fields AS (
    SELECT *, regexp_replace(
        replace(lower({trim_sql("raw_name")}), ' ', '_'), '[^\pL\pN_]', '', 'g') AS name
    FROM (SELECT file_name, unnest(range(1, len(fields) + 1))::INT AS position,
                 unnest(fields) AS raw_name FROM split WHERE is_header)),
data_lines AS (
    SELECT line.*, coalesce(len(line.fields) > len(header.fields), true) AS malformed
    FROM split line JOIN split header USING (file_name)
    WHERE header.is_header AND header.fields IS NOT NULL AND NOT line.is_header),
cells AS (
    SELECT line_id, file_name, kind, position, name,
           CASE WHEN fields[position]
                NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
           THEN fields[position] END AS text
    FROM data_lines JOIN header_fields USING (file_name) WHERE NOT malformed),
named_cells AS (
    SELECT * FROM cells QUALIFY position = min(position) OVER (PARTITION BY file_name, name))"""


def _parsed_lines_sql(kind: str, columns: Sequence[str]) -> str:
    return f"""
SELECT line_id, file_name, malformed, {expand_template("max(text) FILTER (name = '@') AS @", columns)}
FROM data_lines LEFT JOIN named_cells USING (line_id, file_name, kind)
WHERE kind = '{kind}' GROUP BY line_id, file_name, malformed"""


def _all_numeric_sql(columns: Sequence[str]) -> str:
    return (
        "("
        + expand_template(
            f"coalesce(regexp_full_match(@, {_NUMBER_PATTERN}), true)", columns, " AND "
        )
        + ")"
    )


PARAMETER_LINES = f"""{RAW_CELLS},
parameter_lines AS (
    SELECT line_id, file_name, productid, product_name,
           {expand_template("try_cast(@ AS DOUBLE) AS @", PARAMETER_NUMERIC_COLUMNS)}
    FROM ({_parsed_lines_sql("parameters", ["productid", "product_name", *PARAMETER_NUMERIC_COLUMNS])})
    WHERE NOT malformed AND {_all_numeric_sql(PARAMETER_NUMERIC_COLUMNS)})"""

NORMALIZE_HEADERS = f"""
WITH {RAW_CELLS}
SELECT file_name, position, raw_name, name AS clean_name,
       CASE WHEN name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY file_name, name) > 1 THEN 'collision'
            ELSE 'ok' END AS status
FROM header_fields"""

INFER_FILE_SCHEMAS = f"""
WITH {RAW_CELLS}
SELECT file_name, position, name AS column_name,
       CASE WHEN count(line_id) = 0 OR NOT bool_and(regexp_full_match(text, {_NUMBER_PATTERN}))
            THEN 'string'
            WHEN bool_and(regexp_full_match(coalesce(text, ''), '-?[0-9]{{1,18}}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(line_id) AS row_count, count(text) AS non_null
FROM header_fields LEFT JOIN cells USING (file_name, position, name)
GROUP BY file_name, position, name"""

SCAN_HISTORY_FILES = rf"""
WITH {RAW_CELLS},
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                    AND date NOT LIKE '0000%'
              THEN try_strptime(date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE END AS day
    FROM ({_parsed_lines_sql("history", ["productid", "date", "sales_units", "inventory_level"])})),
judged AS (
    SELECT *, CASE WHEN malformed THEN 'malformed'
                   WHEN date IS NOT NULL AND day IS NULL THEN 'bad_date'
                   WHEN NOT {_all_numeric_sql(["sales_units", "inventory_level"])} THEN 'bad_number'
                   ELSE 'ok' END AS status FROM dated)
SELECT line_id, file_name, status, productid, day AS date, sales_units::DOUBLE AS sales_units,
       inventory_level::DOUBLE AS inventory_level FROM judged WHERE status = 'ok'
UNION ALL
SELECT line_id, file_name, status, NULL, NULL, NULL, NULL FROM judged WHERE status <> 'ok'"""

_CLEAN_TEXT_COLUMNS = expand_template(
    normalize_text_sql("coalesce(@, 'unknown')") + " AS @",
    ["productid", "product_name"],
)

CLEAN_PARAMETER_FILES = f"""
WITH {PARAMETER_LINES}
SELECT line_id, file_name, {_CLEAN_TEXT_COLUMNS},
       {expand_template("coalesce(@, median(@) OVER (PARTITION BY file_name)) AS @", PARAMETER_NUMERIC_COLUMNS)}
FROM (SELECT min(line_id) AS line_id, * EXCLUDE (line_id) FROM parameter_lines GROUP BY ALL)"""

LOAD_SHEET_FILES = rf"""
WITH {RAW_CELLS},
sheet_lines AS (
    SELECT line_id, {normalize_text_sql("productid")} AS productid, {normalize_text_sql("type")} AS type
    FROM ({_parsed_lines_sql("sheet", ["productid", "type"])})),
numbers AS (
    SELECT *, try_strptime(name[:4] || '-' || name[5:], '%Y-%m')::DATE AS date,
           try_cast(text AS DOUBLE) AS value
    FROM sheet_lines JOIN named_cells USING (line_id)
    WHERE regexp_full_match(name, '\d{{6}}') AND name NOT LIKE '0000%'
      AND regexp_full_match(text, {_NUMBER_PATTERN}) AND type IN ('sales', 'inventory_level'))
SELECT productid, date, arg_min(value, line_id) FILTER (type = 'sales') AS sales_units,
       arg_min(value, line_id) FILTER (type = 'inventory_level') AS inventory_level
FROM numbers WHERE productid IS NOT NULL AND date IS NOT NULL GROUP BY productid, date"""
