"""Predict the probability that an in-stock product is out of stock at the end of next month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lag, log, stddev

from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.inventory import is_stockout
from shelfcast.functions.numbers import clip, finite, not_negative, or_zero
from shelfcast.operators.metrics import STOCK
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, densify
from shelfcast.session import create_small_dataframe

# Just enough L2 regularization to keep the coefficients finite under perfect separation.
_PENALTY = 1e-3


@dataclass(frozen=True)
class FeatureLimits:
    """Feature clipping bounds that keep data entry mistakes from dominating the fit.

    ``log_ratio`` caps the absolute value of log ratios such as stock to demand. ``months`` caps
    the lead time and the safety stock.
    """

    log_ratio: float = 3.0
    months: float = MONTHS_PER_YEAR


def _build_features(limits: FeatureLimits) -> dict[str, Column]:
    def log_ratio(numerator: Column, denominator: Column) -> Column:
        unclipped = log((not_negative(numerator) + 1) / (not_negative(denominator) + 1))
        return clip(unclipped, -limits.log_ratio, limits.log_ratio)

    stock_lag_1 = col("stock_1")
    stock_lag_2 = col("stock_2")
    sales_lag_1 = col("sales_1")
    recent_cover = log_ratio(stock_lag_1, col("recent_sales"))
    return {
        "cover_of_usual_demand": log_ratio(stock_lag_1, col("usual_sales")),
        "cover_of_recent_demand": recent_cover,
        "cover_beyond_a_month": not_negative(recent_cover),
        "cover_of_seasonal_demand": log_ratio(stock_lag_1, col("sales_12")),
        "stock_change": log_ratio(stock_lag_1, stock_lag_2),
        "nothing_received": stock_lag_1 - stock_lag_2 + sales_lag_1 <= 0,
        "volatility": log_ratio(col("sales_spread"), col("usual_sales")),
        "stockout_share": col("stockout_share"),
        "just_restocked": is_stockout(stock_lag_2),
        "stockout_a_year_ago": is_stockout(col("stock_12")),
        "lead_time": clip(col("lead_time_months"), 0, limits.months),
        "safety_stock": clip(col("safety_stock_months"), 0, limits.months),
    }


def stockout_cases(
    panel_df: DataFrame,
    spec: SeriesSpec = PRODUCT_SALES,
    limits: FeatureLimits = FeatureLimits(),
) -> DataFrame:
    """Build a labelled example for each month with known stock that follows an in-stock month.

    ``stockout`` is the label. Features use earlier months only and default to 0 when missing.
    """
    sales = not_negative(col(spec.target))
    stock = col(STOCK)
    past_year_window = spec.in_order.rowsBetween(-MONTHS_PER_YEAR, -1)
    history_cols = {
        **{
            f"stock_{n}": lag(stock, n).over(spec.in_order)
            for n in (1, 2, MONTHS_PER_YEAR)
        },
        **{
            f"sales_{n}": lag(sales, n).over(spec.in_order)
            for n in (1, MONTHS_PER_YEAR)
        },
        "recent_sales": avg(sales).over(spec.in_order.rowsBetween(-3, -1)),
        "usual_sales": avg(sales).over(past_year_window),
        "sales_spread": stddev(sales).over(past_year_window),
        "stockout_share": avg(is_stockout(stock).cast("double")).over(past_year_window),
    }
    monthly_df = densify(panel_df, spec).withColumns(history_cols)
    features = _build_features(limits)
    return monthly_df.filter(stock.isNotNull() & (col("stock_1") > 0)).select(
        *spec.row_key,
        is_stockout(stock).cast("int").alias("stockout"),
        *(
            or_zero(finite(expr.cast("double"))).alias(name)
            for name, expr in features.items()
        ),
    )


def train(train_df: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> PipelineModel:
    """Fit a logistic regression model that adds a ``probability`` column.

    Falls back to the Laplace-smoothed stockout rate if either class is missing.
    """
    num_rows, num_stockouts = train_df.agg(
        count("*"), count_if(col("stockout") == 1)
    ).first()
    if num_stockouts in (0, num_rows):
        rate = (num_stockouts + 1) / (num_rows + 2)
        statement = f"SELECT *, CAST({rate} AS double) AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    feature_cols = train_df.drop(*spec.row_key, "stockout").columns
    # With only a dozen features, IRLS needs far fewer passes than a gradient-based solver.
    glm = GeneralizedLinearRegression(
        family="binomial",
        labelCol="stockout",
        predictionCol="probability",
        regParam=_PENALTY,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, glm]).fit(train_df)


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row with the example count, ROC AUC, actual stockout rate and mean probability."""
    num_rows, rate, mean_prob = scored_df.agg(
        count("*"), avg("stockout"), avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="stockout"
    )
    auc = evaluator.evaluate(scored_df) if num_rows and 0 < rate < 1 else None
    schema = "cases bigint, area_under_roc double, stockout_rate double, mean_probability double"
    return create_small_dataframe(
        scored_df.sparkSession, [(num_rows, auc, rate, mean_prob)], schema
    )
