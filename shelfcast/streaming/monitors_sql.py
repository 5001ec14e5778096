"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from shelfcast.plans.shared_sql import LATEST_UPDATES, METRICS, SERIES, forecasts

STREAM_REORDER_ALERTS = f"""
WITH {METRICS}, {LATEST_UPDATES},
points AS (FROM metrics QUALIFY date = max(date) OVER (PARTITION BY productid))
SELECT update_id, productid, report.date, report.inventory_level, reorder_point,
       reorder_point - report.inventory_level AS shortfall
FROM dated_updates report JOIN points USING (productid)
WHERE NOT withdrawn AND report.date > points.date AND report.inventory_level <= reorder_point"""

STREAM_FORECAST_ACCURACY = f"""
WITH {SERIES}, {LATEST_UPDATES}, {forecasts("forecasts")}
SELECT model, horizon, count(*) AS scored_rows,
       100 * avg(abs(sales_units - predicted_sales) / abs(sales_units)) AS mape
FROM forecasts JOIN latest_updates USING (productid, date)
WHERE NOT withdrawn AND sales_units <> 0 AND predicted_sales IS NOT NULL GROUP BY model, horizon"""

STREAM_FORECAST_REFRESH = f"""
WITH {SERIES}, {forecasts("forecasts")}
SELECT productid, date, max(predicted_sales) FILTER (model = 'Naive') AS naive_sales,
       max(predicted_sales) FILTER (model = 'Seasonal Naive') AS seasonal_sales,
       max(predicted_sales) FILTER (model = 'Moving Average') AS moving_average_sales
FROM forecasts WHERE horizon = 1 GROUP BY productid, date"""
