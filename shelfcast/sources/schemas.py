"""Source table schemas, as Spark DDL."""

# A wide sheet also has one column of doubles per month, named YYYYMM or mYYYYMM.
SHEET_SCHEMA = "line_no bigint, productid string, product_name string, type string"

SCHEMAS = {
    "sales_train": SHEET_SCHEMA,
    "sales_test": SHEET_SCHEMA,
    "product_parameters": """
        line_no bigint, productid string, product_name string,
        storage_cost_pln_per_unit_month double, shelf_life_months bigint, lead_time_months bigint,
        safety_stock_months double, price_pln_per_unit double""",
    "financial_plan": """
        line_no bigint, productid string, product_name string,
        plan_2023_units bigint, plan_2024_units bigint, plan_2025_units bigint,
        plan_2023_pln double, plan_2024_pln double, plan_2025_pln double,
        price_pln_per_unit double""",
    "product_months": """
        row_id bigint, productid string, date date,
        sales_units double, inventory_level double, price_pln_per_unit double""",
    "month_updates": """
        update_id bigint, productid string, date date,
        sales_units double, inventory_level double, price_pln_per_unit double,
        withdrawn boolean, issued_at timestamp_ntz, received_at timestamp_ntz""",
    "manual_forecasts": """
        forecast_id bigint, productid string, date date, forecast_value double,
        planner_id bigint, issued_at timestamp_ntz, remark string""",
    "deliveries": """
        delivery_id bigint, productid string, hospital_id bigint,
        delivered_at timestamp_ntz, booked_at timestamp_ntz,
        quantity bigint, channel string, sales_value double, remark string""",
    "export_lines": "line_id bigint, file_name string, kind string, line_text string",
    "stock_batches": """
        batch_id bigint, as_of date, productid string, received_on date, expires_on date,
        units bigint""",
    "open_orders": """
        order_id bigint, as_of date, productid string, ordered_on date, due_on date,
        units bigint""",
}

SHEET_TABLES = ("sales_train", "sales_test")
PANEL_SOURCES = (*SHEET_TABLES, "product_parameters", "financial_plan")

# Metadata columns that record a row's position in its source, used only for ordering.
POSITION_COLUMNS = ("line_no", "row_id", "line_id")

PARAMETER_TEXT_COLUMNS = ("productid", "product_name")
PARAMETER_NUMERIC_COLUMNS = (
    "storage_cost_pln_per_unit_month",
    "shelf_life_months",
    "lead_time_months",
    "safety_stock_months",
    "price_pln_per_unit",
)
LEDGER_MEASURES = ("sales_units", "inventory_level", "price_pln_per_unit")
