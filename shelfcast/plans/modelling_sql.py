"""DuckDB reference queries for the smoothing jobs, using recursive CTEs for the recurrences."""

from shelfcast.plans.shared_sql import HOSPITAL_SERIES, SERIES

EXPONENTIAL_SMOOTHING_FORECAST = f"""
WITH RECURSIVE {SERIES},
observed AS (
    SELECT productid, sales_units, count(*) OVER (PARTITION BY productid) AS observations,
           row_number() OVER (PARTITION BY productid ORDER BY date) AS step
    FROM series WHERE sales_units IS NOT NULL QUALIFY observations >= 3),
smoothed AS (
    SELECT productid, observations, step, unnest(range(1, 10)) / 10 AS alpha,
           sales_units AS level, 0e0 AS squares
    FROM observed WHERE step = 1
    UNION ALL
    SELECT next.productid, next.observations, next.step, alpha,
           level + alpha * (sales_units - level), squares + (sales_units - level) ** 2
    FROM smoothed JOIN observed next
      ON next.productid = smoothed.productid AND next.step = smoothed.step + 1),
tied AS (
    FROM smoothed WHERE step = observations
    QUALIFY squares <= (1 + 1e-9) * min(squares) OVER (PARTITION BY productid))
SELECT productid, observations, alpha, sqrt(squares / (observations - 1)) AS rmse,
       level AS predicted_sales
FROM tied QUALIFY alpha = min(alpha) OVER (PARTITION BY productid)"""

INTERMITTENT_DEMAND_FORECAST = f"""
WITH RECURSIVE {HOSPITAL_SERIES},
demands AS (
    SELECT *, row_number() OVER pair AS step, date_diff('month', lag(date) OVER pair, date) AS gap
    FROM hospital_series WHERE units > 0
    WINDOW pair AS (PARTITION BY productid, hospital_id ORDER BY date)),
smoothed AS (
    SELECT productid, hospital_id, step AS demand_months, units AS demand_size,
           NULL::DOUBLE AS demand_interval
    FROM demands WHERE step = 1
    UNION ALL
    SELECT productid, hospital_id, step, demand_size + 0.1 * (units - demand_size),
           coalesce(demand_interval + 0.1 * (gap - demand_interval), gap)
    FROM (SELECT *, demand_months + 1 AS step FROM smoothed)
    JOIN demands USING (productid, hospital_id, step))
SELECT *, demand_size / demand_interval AS predicted_sales FROM smoothed WHERE demand_months >= 2
QUALIFY demand_months = max(demand_months) OVER (PARTITION BY productid, hospital_id)"""
