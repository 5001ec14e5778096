"""DuckDB SQL for the expected output of the monthly table streams after all input is processed."""

from shelfcast.plans.shared_sql import LATEST_UPDATES, VALID_DELIVERIES, month_start_sql

STREAM_MONTHLY_DEMAND = f"""
WITH {VALID_DELIVERIES}
SELECT productid, date, count(*) AS deliveries, sum(quantity)::BIGINT AS sales_units,
       count(*) FILTER ({month_start_sql("booked_at")} > date) AS late_deliveries
FROM placed GROUP BY productid, date"""

STREAM_MONTH_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT productid, date, update_id, sales_units, inventory_level, price_pln_per_unit, versions
FROM latest_updates WHERE NOT withdrawn"""
