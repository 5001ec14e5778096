"""DuckDB reference queries for the delivery jobs."""

from shelfcast.plans.shared_sql import VALID_DELIVERIES

MONTHLY_DEMAND = f"""
WITH {VALID_DELIVERIES}
SELECT productid, date, count(*) AS deliveries, count(DISTINCT hospital_id) AS hospitals,
       sum(quantity)::BIGINT AS sales_units, sum(round_even(sales_value * 100, 0)) / 100 AS revenue
FROM placed GROUP BY productid, date"""

TRAILING_MEAN = f"""
WITH {VALID_DELIVERIES}
SELECT delivery_id, productid, round_even(avg(round_even(sales_value * 100, 0)) OVER (
           PARTITION BY productid ORDER BY delivered_at, delivery_id ROWS 6 PRECEDING
       ), 0) / 100 AS sales_7day_avg
FROM placed"""

GROUP_TOTAL = """
SELECT *, CASE WHEN productid IS NOT NULL
               THEN coalesce(sum(quantity) OVER (PARTITION BY productid), 0)::BIGINT
          END AS product_total_qty
FROM (SELECT DISTINCT delivery_id, productid, quantity FROM deliveries)"""

LAST_N_PER_SERIES = f"""
WITH {VALID_DELIVERIES}
SELECT productid,
       row_number() OVER (PARTITION BY productid ORDER BY delivered_at DESC, delivery_id DESC)::INT
           AS recency,
       delivery_id, delivered_at, quantity
FROM placed QUALIFY recency <= 3"""
