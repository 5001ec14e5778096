"""Exploratory analysis of product series: seasonality, trends, ABC/XYZ and period totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lag,
    lit,
    quarter,
    regr_slope,
    stddev,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from shelfcast.functions.dates import month_index
from shelfcast.functions.inventory import is_stockout
from shelfcast.functions.numbers import to_cents
from shelfcast.operators.metrics import PRICE, STOCK, STORAGE_COST
from shelfcast.operators.ordered import with_running_totals
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, group_by_series

# Slopes within this tolerance of zero are treated as floating-point noise.
FLAT_SLOPE = 1e-9

# A product is class A or B if the revenue share of all higher-ranked products is below this limit.
A_SHARE, B_SHARE = 0.8, 0.95

# Maximum coefficient of variation for classes X and Y.
X_VARIATION, Y_VARIATION = 0.25, 0.5


def seasonal_indexes(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Divide each calendar month's mean sales by the series mean, where the latter is positive."""
    monthly_totals = (
        series.dropna(subset=[spec.target])
        .repartition(*spec.keys)
        .groupBy(*spec.keys, F.month(spec.date).alias("month"))
        .agg(count("*").alias("observations"), F.sum(spec.target).alias("total"))
    )
    series_window = Window.partitionBy(*spec.keys)
    mean = col("total") / col("observations")
    series_mean = F.sum("total").over(series_window) / F.sum("observations").over(
        series_window
    )
    indexes = {
        "mean_sales": mean,
        "seasonal_index": when(series_mean > 0, try_divide(mean, series_mean)),
    }
    return monthly_totals.withColumns(indexes).drop("total")


def trends(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Fit linear monthly trends to sales and stock, and flag rising stock with falling sales."""
    month = month_index(col(spec.date))

    def fit_slope(name: str) -> Column:
        return regr_slope(name, when(col(name).isNotNull(), month))

    has_buildup = (col("inventory_slope") > FLAT_SLOPE) & (
        col("sales_slope") < -FLAT_SLOPE
    )
    slopes = group_by_series(series, spec).agg(
        count(spec.target).alias("sales_months"),
        count(STOCK).alias("inventory_months"),
        fit_slope(spec.target).alias("sales_slope"),
        fit_slope(STOCK).alias("inventory_slope"),
    )
    return slopes.withColumn("stock_building", coalesce(has_buildup, lit(False)))


def abc_xyz(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Classify series with positive revenue by revenue share (ABC) and demand variability (XYZ)."""
    sales, cents = col(spec.target), col("cents")
    products = group_by_series(series, spec).agg(
        F.sum(to_cents(sales * col(PRICE))).alias("cents"),
        when(avg(sales) > 0, try_divide(stddev(sales), avg(sales))).alias("variation"),
    )
    ranked = with_running_totals(
        products.filter(cents > 0),
        keys=[],
        order=[cents.desc(), *spec.keys],
        amounts={"products": lit(1), "cents": cents},
    )
    share_before = col("cents_before") / col("cents_total")
    variation = F.round("variation", 9)
    abc = (
        when(share_before < A_SHARE, "A")
        .when(share_before < B_SHARE, "B")
        .otherwise("C")
    )
    xyz = (
        when(variation <= X_VARIATION, "X")
        .when(variation <= Y_VARIATION, "Y")
        .when(variation.isNotNull(), "Z")
    )
    return ranked.select(
        *spec.keys,
        (cents / 100).alias("revenue"),
        (col("products_before") + 1).alias("revenue_rank"),
        share_before.alias("share_before"),
        abc.alias("abc_class"),
        "variation",
        xyz.alias("xyz_class"),
    )


def period_totals(panel: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Aggregate sales, revenue, carrying cost and stockouts by month, quarter, year and overall.

    Each product is counted only on its first row in a period. This makes the distinct product
    count additive like the other metrics, so only one row per month has to be rolled up.
    """
    date = col(spec.date)
    sales = col(spec.target)
    stock = col(STOCK)
    period_labels = {
        "month": format_string("%04d-%02d", year(date), F.month(date)),
        "quarter": format_string("%04d-Q%d", year(date), quarter(date)),
        "year": format_string("%04d", year(date)),
        "all": lit("all"),
    }

    def count_first_seen(grain: str) -> Column:
        is_first = col("previous").isNull()
        if grain != "all":
            is_first |= col("previous") < trunc(date, grain)
        return count_if(is_first)

    grains = [
        struct(
            lit(grain).alias("grain"),
            label.alias("period"),
            count_first_seen(grain).alias("new"),
        )
        for grain, label in period_labels.items()
    ]
    monthly_totals = (
        panel.withColumn("previous", lag(date).over(spec.in_order))
        .groupBy(date)
        .agg(
            array(*grains).alias("grains"),
            F.sum(sales).alias("units"),
            F.sum(to_cents(sales * col(PRICE))).alias("revenue_cents"),
            F.sum(to_cents(stock * col(STORAGE_COST))).alias("cost_cents"),
            count_if(is_stockout(stock)).alias("stockouts"),
        )
    )
    return (
        monthly_totals.select("*", inline("grains"))
        .groupBy("grain", "period")
        .agg(
            F.sum("new").alias("products"),
            F.sum("units").alias("sales_units"),
            (F.sum("revenue_cents") / 100).alias("revenue"),
            (F.sum("cost_cents") / 100).alias("carrying_cost"),
            F.sum("stockouts").alias("stockout_months"),
        )
    )
