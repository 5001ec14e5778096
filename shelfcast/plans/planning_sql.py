"""DuckDB reference queries for the inventory planning jobs."""

from shelfcast.plans.shared_sql import METRICS, PARAMETERS, SERIES, add_months_sql

STOCKOUT_EPISODES = f"""
WITH {SERIES},
empty_months AS (SELECT * FROM series WHERE inventory_level <= 0),
starts AS (
    SELECT productid, date AS start_month FROM empty_months this WHERE NOT EXISTS (
        FROM empty_months previous WHERE previous.productid = this.productid
        AND {add_months_sql("previous.date", "1")} = this.date)),
runs AS (
    SELECT starts.*, max(date) AS end_month, count(*)::INT AS months,
           coalesce(sum(sales_units), 0) AS sold_units, count(sales_units) AS reported
    FROM empty_months ASOF JOIN starts
      ON empty_months.productid = starts.productid AND date >= start_month GROUP BY ALL),
with_demand AS (
    SELECT *, (SELECT avg(sales_units) FROM series WHERE series.productid = runs.productid
               AND date_diff('month', date, start_month) BETWEEN 1 AND 3) AS prior_demand
    FROM runs)
SELECT * EXCLUDE (reported),
       CASE WHEN reported = months AND prior_demand IS NOT NULL
            THEN greatest(round_even(prior_demand * months - sold_units, 0), 0) END AS lost_units
FROM with_demand"""

INVENTORY_POSITIONS = f"""{SERIES}, {PARAMETERS},
latest AS (
    SELECT *, avg(sales_units) OVER (PARTITION BY productid ORDER BY date ROWS 2 PRECEDING) AS mean
    FROM series QUALIFY date = max(date) OVER (PARTITION BY productid)),
positions AS (
    SELECT *, CASE WHEN mean < 0 THEN 0 ELSE round_even(mean, 0) END AS demand
    FROM latest LEFT JOIN parameters USING (productid))"""

EXPIRY_EXPOSURE = f"""
WITH {INVENTORY_POSITIONS}
SELECT productid, date, inventory_level, demand, shelf_life_months,
       inventory_level / nullif(demand, 0) AS months_of_cover,
       inventory_level - demand * shelf_life_months AS units_at_risk,
       units_at_risk * price_pln_per_unit AS value_at_risk
FROM positions WHERE units_at_risk > 0"""

TOP_EXPIRATION_RISK = f"""
WITH {METRICS}
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY expiration_risk DESC, productid)::INT
           AS risk_rank,
       productid, expiration_risk,
       expiration_risk / sum(expiration_risk) OVER (PARTITION BY date) AS share_of_month
FROM metrics WHERE expiration_risk > 0 QUALIFY risk_rank <= 10"""

REORDER_RECOMMENDATIONS = f"""
WITH {INVENTORY_POSITIONS}
SELECT productid, date, inventory_level, demand,
       CASE WHEN inventory_level IS NOT NULL AND lead_time_months >= 0
             AND safety_stock_months >= 0 AND shelf_life_months >= 0
            THEN round_even(demand * lead_time_months + demand * safety_stock_months, 0)
       END AS reorder_level,
       CASE WHEN reorder_level IS NULL THEN NULL WHEN inventory_level > reorder_level THEN 0
            ELSE greatest(
                least(reorder_level + demand, demand * shelf_life_months) - inventory_level, 0)
       END AS order_units,
       CASE WHEN order_units IS NULL THEN 'unknown' WHEN order_units > 0 THEN 'order' ELSE 'hold'
       END AS advice
FROM positions"""

PRODUCTION_PLAN = f"""
WITH RECURSIVE {INVENTORY_POSITIONS},
steps AS (
    SELECT *, unnest(range(1, 13))::INT AS horizon FROM positions
    WHERE demand IS NOT NULL AND lead_time_months >= 0 AND safety_stock_months >= 0),
needs AS (
    SELECT steps.productid, {add_months_sql("steps.date", "horizon")} AS date, horizon,
           greatest(coalesce(past.sales_units, demand), 0) AS demand, lead_time_months,
           round_even(steps.demand * safety_stock_months, 0) AS buffer
    FROM steps LEFT JOIN series past ON past.productid = steps.productid
     AND past.date = {add_months_sql("steps.date", "horizon - 12")}),
rolled AS (
    SELECT productid, date, 0 AS horizon, 0e0 AS demand, 0e0 AS opening_stock,
           0e0 AS receipt_units, greatest(inventory_level, 0) AS closing_stock,
           0e0 AS shortage_units
    FROM positions WHERE inventory_level IS NOT NULL
    UNION ALL
    SELECT needs.productid, needs.date, needs.horizon, needs.demand, closing_stock AS opening,
           CASE WHEN needs.horizon <= lead_time_months THEN 0
                ELSE greatest(needs.demand + buffer - opening, 0) END AS receipt,
           greatest(opening + receipt - needs.demand, 0),
           greatest(needs.demand - opening - receipt, 0)
    FROM rolled JOIN needs
      ON needs.productid = rolled.productid AND needs.horizon = rolled.horizon + 1)
SELECT * FROM rolled WHERE horizon > 0"""

ALLOCATE_SUPPLY = f"""
WITH RECURSIVE {INVENTORY_POSITIONS},
lots AS (
    SELECT 'batch' AS source, batch_id AS lot_id, productid, units, as_of, 1 AS arrival,
           date_diff('month', as_of, expires_on) AS expiry
    FROM stock_batches
    UNION ALL
    SELECT 'order', order_id, productid, units, as_of,
           greatest(date_diff('month', as_of, due_on), 1) AS arrival, arrival + shelf_life_months
    FROM open_orders LEFT JOIN parameters USING (productid)),
rolled AS (
    SELECT lots.*, demand::BIGINT AS demand, 0 AS step, 0::BIGINT AS sold
    FROM lots LEFT JOIN positions USING (productid) WHERE as_of = '2025-12-31' AND units > 0
    UNION ALL
    SELECT * EXCLUDE (stock) REPLACE (step + 1 AS step, sold + least(stock, greatest(
        demand + stock - sum(stock) OVER (
            PARTITION BY productid ORDER BY expiry NULLS LAST, source, lot_id), 0))::BIGINT AS sold)
    FROM (SELECT *, if(arrival <= step + 1 AND coalesce(expiry > step + 1, true), units - sold, 0)
                    AS stock
          FROM rolled WHERE step < 12)),
totals AS (
    SELECT source, lot_id, productid, units, arrival <= 12 AND expiry <= 12 AS scrapped,
           min(step) FILTER (sold > 0) AS first_step, max(sold) FILTER (demand IS NOT NULL) AS sold
    FROM rolled GROUP BY ALL)
SELECT source, lot_id, productid, units,
       {add_months_sql("DATE '2025-12-01'", "first_step")} AS first_needed, sold AS sold_units,
       (units - sold) * if(scrapped, 1, 0) AS expired_units,
       units - sold - expired_units AS left_units
FROM totals"""
