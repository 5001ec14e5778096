"""Compare the financial plan and the planners' manual forecasts with actual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    month,
    struct,
    try_divide,
    when,
)

from shelfcast.columns import nan_to_null
from shelfcast.functions import accuracy
from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.numbers import sum_money, or_zero, two_places
from shelfcast.operators.keyed import last_per_key
from shelfcast.operators.metrics import PRICE
from shelfcast.operators.series import (
    PRODUCT_SALES,
    normalize_series_rows,
    group_by_series,
)
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.operators.validation import get_plan_years


def with_actual_values(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Inner join manual forecasts to ``series``, adding monthly sales as ``actual_value``."""
    normalized = normalize_series_rows(nan_to_null(forecasts))
    actuals = series.select(
        *PRODUCT_SALES.row_key, col("sales_units").alias("actual_value")
    )
    skewed_keys = SkewedKeys.find(normalized, PRODUCT_SALES.row_key)
    return salted_join(
        normalized, actuals, on=skewed_keys, spread_by="forecast_id", how="inner"
    )


def filter_timely_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep non-null manual forecasts issued before the start of their target month."""
    normalized = normalize_series_rows(nan_to_null(forecasts)).dropna(
        subset=["forecast_value"]
    )
    return normalized.filter(col("issued_at").cast("date") < col("date"))


def get_effective_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return, per product and month, the latest manual forecast issued before the month began."""
    issue_order = struct("issued_at", "forecast_id")
    return last_per_key(
        filter_timely_forecasts(forecasts), PRODUCT_SALES.row_key, issue_order
    )


def compare_planners_to_model(
    effective_forecasts: DataFrame, backtest_results: DataFrame
) -> DataFrame:
    """Score each planner against one backtested model on months where both have a forecast."""
    actual, manual, model = map(
        col, ("actual_sales", "forecast_value", "predicted_sales")
    )
    manual_wins = accuracy.absolute_error(actual, manual) < accuracy.absolute_error(
        actual, model
    )
    return (
        backtest_results.dropna(subset=["actual_sales", "predicted_sales"])
        .join(effective_forecasts, PRODUCT_SALES.row_key)
        .groupBy("planner_id")
        .agg(
            count("*").alias("scored_rows"),
            count_if(manual_wins).alias("manual_wins"),
            accuracy.wape(actual, manual).alias("manual_wape"),
            accuracy.wape(actual, model).alias("baseline_wape"),
        )
    )


def revision_effects(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compare first and effective forecast accuracy per planner, on months where they differ."""
    issue_order = struct("issued_at", "forecast_id")
    actual, first, final = map(col, ("sales_units", "first_value", "final_value"))
    improvement = accuracy.absolute_error(actual, first) - accuracy.absolute_error(
        actual, final
    )
    return (
        filter_timely_forecasts(forecasts)
        .groupBy(*PRODUCT_SALES.row_key)
        .agg(
            min_by("forecast_value", issue_order).alias("first_value"),
            max_by("forecast_value", issue_order).alias("final_value"),
            max_by("planner_id", issue_order).alias("planner_id"),
        )
        .filter(first != final)
        .join(series.dropna(subset=["sales_units"]), PRODUCT_SALES.row_key)
        .groupBy("planner_id")
        .agg(
            count("*").alias("revised_months"),
            count_if(improvement > 0).alias("improved"),
            count_if(improvement < 0).alias("worsened"),
            accuracy.wape(actual, first).alias("first_wape"),
            accuracy.wape(actual, final).alias("final_wape"),
        )
    )


def plan_attainment(series: DataFrame, plan: DataFrame) -> DataFrame:
    """Return sales and revenue per product and plan year, with actual-to-plan ratios.

    ``months_reported`` counts months with sales; ``months_priced`` counts those with a price too.
    """
    years = get_plan_years(plan)
    sales = col("sales_units")

    def get_plan_value(metric: str) -> Column:
        by_year = (
            when(col("year") == year, col(f"plan_{year}_{metric}")) for year in years
        )
        return coalesce(*by_year)

    actuals = (
        series.filter(F.year("date").isin(years))
        .repartition("productid")
        .groupBy("productid", F.year("date").alias("year"))
        .agg(
            count(sales).alias("months_reported"),
            count(sales * col(PRICE)).alias("months_priced"),
            F.sum(sales).alias("actual_units"),
            sum_money(sales * col(PRICE)).alias("actual_pln"),
        )
    )
    comparisons = [
        value
        for metric in ("units", "pln")
        for value in (
            col(f"actual_{metric}"),
            get_plan_value(metric).alias(f"plan_{metric}"),
            try_divide(f"actual_{metric}", get_plan_value(metric)).alias(
                f"{metric}_attainment"
            ),
        )
    ]
    joined = actuals.join(plan, "productid", "left")
    return joined.select(
        "productid", "year", "months_reported", "months_priced", *comparisons
    )


def variance_bridge(attainment: DataFrame) -> DataFrame:
    """Decompose each year's actual-to-plan revenue variance into volume and price effects.

    The volume effect is each product's unit variance at its planned price; the remainder is the
    price effect. This requires a planned price and twelve months of priced sales, since a missing
    value would look like lost volume or a price cut. Other products are counted as ``without_plan``
    or ``with_gaps``, and their variance is reported as ``unbridged_effect``. The plan and the three
    effects therefore sum to the actual revenue of all products.
    """
    planned_price = try_divide("plan_pln", "plan_units")
    volume_effect = (col("actual_units") - col("plan_units")) * planned_price
    is_bridged = planned_price.isNotNull() & (col("months_priced") == MONTHS_PER_YEAR)

    def sum_if(amount: Column, condition: Column) -> Column:
        return or_zero(sum_money(when(condition, amount)))

    def sum_variance(condition: Column) -> Column:
        return sum_if(col("actual_pln"), condition) - sum_if(col("plan_pln"), condition)

    return attainment.groupBy("year").agg(
        count("*").alias("products"),
        sum_if(col("plan_pln"), lit(True)).alias("plan_pln"),
        sum_if(volume_effect, is_bridged).alias("volume_effect"),
        two_places(sum_variance(is_bridged) - sum_if(volume_effect, is_bridged)).alias(
            "price_effect"
        ),
        two_places(sum_variance(~is_bridged)).alias("unbridged_effect"),
        sum_if(col("actual_pln"), lit(True)).alias("actual_pln"),
        count_if(~is_bridged).alias("unbridged_products"),
        count_if(planned_price.isNull()).alias("without_plan"),
        count_if(planned_price.isNotNull() & ~is_bridged).alias("with_gaps"),
    )


def yearly_volume_accuracy(series: DataFrame, plan: DataFrame, year: int) -> DataFrame:
    """Score the plan and the baselines as estimates of each product's volume in ``year``.

    Only products with a plan and with sales in every month of that year and the prior year are
    compared. The method with the lowest absolute error wins a product; tied methods all win.
    """

    def annualize_sales(
        sales_year: int, last_n_months: int = MONTHS_PER_YEAR
    ) -> Column:
        in_period = (F.year("date") == sales_year) & (
            month("date") > MONTHS_PER_YEAR - last_n_months
        )
        return F.sum(when(in_period, col("sales_units"))) * (
            MONTHS_PER_YEAR / last_n_months
        )

    # Given a complete year, each baseline is equivalent to annualizing this many trailing months.
    lookbacks = {"Naive": 1, "Seasonal Naive": MONTHS_PER_YEAR, "Moving Average": 3}
    volumes = (
        group_by_series(series.filter(F.year("date").between(year - 1, year)))
        .agg(
            count("sales_units").alias("months"),
            annualize_sales(year).alias("actual"),
            *(
                annualize_sales(year - 1, n).alias(method)
                for method, n in lookbacks.items()
            ),
        )
        .filter(col("months") == 2 * MONTHS_PER_YEAR)
    )
    planned = plan.select(
        "productid", col(f"plan_{year}_units").cast("double").alias("Plan")
    )

    methods = ["Plan", *lookbacks]
    actual = col("actual")
    estimate = col("estimate")
    min_error = least(
        *(accuracy.absolute_error(actual, col(method)) for method in methods)
    )
    return (
        volumes.join(planned.dropna(), "productid")
        .withColumn("closest", min_error)
        .unpivot(["actual", "closest"], methods, "method", "estimate")
        .groupBy("method")
        .agg(
            count("*").alias("products"),
            accuracy.wape(actual, estimate).alias("wape"),
            accuracy.bias_pct(actual, estimate).alias("bias_pct"),
            count_if(accuracy.absolute_error(actual, estimate) <= col("closest")).alias(
                "wins"
            ),
        )
    )
