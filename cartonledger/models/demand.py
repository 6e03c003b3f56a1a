"""Forecast the cartons each team will sell of each SKU one week ahead."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
)

from cartonledger.analytics.weeks import fill_missing_weeks
from cartonledger.models.common import ModelResult, get_first_test_week
from cartonledger.operators.sales import POSITION_KEYS, SERIES_KEYS
from cartonledger.runtime import materialize

# Window sizes, in weeks, of the rolling sales means used as forecast features.
ROLLING_WINDOW_WEEKS = (1, 3, 6, 13)
_FEATURES = [f"mean_{num_weeks}" for num_weeks in ROLLING_WINDOW_WEEKS]


def forecast_demand(
    weekly_sales: DataFrame,
    calendar: Sequence[date],
    max_growth: float = 3.0,
    large_week_quantile: float = 0.95,
) -> ModelResult:
    """Forecast the last weeks of ``calendar`` for every series with prior sales, using only earlier weeks.

    To keep a mistyped quantity from inflating the forecasts, weekly sales in features and training labels are capped at
    ``max_growth`` times the series' recent peak or the ``large_week_quantile`` of all training weeks, whichever is larger.
    Errors are measured against uncapped sales. The summary reports the RMSE of the model, a previous-week baseline and
    a zero baseline.
    """
    weekly_sales = materialize(weekly_sales)
    is_test = col("week_start") >= get_first_test_week(calendar)
    (min_cap,) = (
        weekly_sales.filter(~is_test)
        .agg(percentile_approx("sold", large_week_quantile))
        .first()
    )
    features_df = materialize(
        _build_lag_features(
            weekly_sales, calendar, max(min_cap or 0.0, 1.0), max_growth
        )
    )
    forecast = greatest(
        _fit_weighted_least_squares(features_df.filter(~is_test)), lit(0.0)
    )
    predictions = features_df.filter(is_test).select(
        *POSITION_KEYS, "actual", "previous", forecast.alias("forecast")
    )
    metrics = predictions.selectExpr(
        "count(*) AS forecasts",
        "sqrt(avg(pow(forecast - actual, 2))) AS rmse_model",
        "sqrt(avg(pow(previous - actual, 2))) AS rmse_previous_week",
        "sqrt(avg(pow(actual, 2))) AS rmse_zero",
    )
    return ModelResult(predictions, metrics)


def _build_lag_features(
    weekly_sales: DataFrame, calendar: Sequence[date], min_cap: float, max_growth: float
) -> DataFrame:
    """Return capped sales (``credible``) and their lagged rolling means for each week of a series after its first."""
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY week_start"

    def trailing_window(num_weeks: int) -> str:
        return (
            f"OVER ({window_spec} ROWS BETWEEN {num_weeks} PRECEDING AND 1 PRECEDING)"
        )

    cap_sql = (
        f"greatest({float(max_growth)}D * max(sold) {trailing_window(6)}, {min_cap}D)"
    )
    previous_sql = f"coalesce(max(sold) OVER ({window_spec} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING), 0D)"
    means = (
        f"avg(credible) {trailing_window(weeks)} AS {feature}"
        for weeks, feature in zip(ROLLING_WINDOW_WEEKS, _FEATURES)
    )
    return (
        fill_missing_weeks(weekly_sales, SERIES_KEYS, calendar)
        .selectExpr(
            "*",
            f"least(greatest(sold, 0D), {cap_sql}) AS credible",
            f"{previous_sql} AS previous",
        )
        .selectExpr(*POSITION_KEYS, "sold AS actual", "previous", "credible", *means)
        .filter(isnotnull(_FEATURES[0]))
    )


def _fit_weighted_least_squares(train_df: DataFrame) -> Column:
    """Fit a weighted linear regression and return its prediction expression.

    Errors grow with a series' sales volume, so a few best sellers would dominate an unweighted fit.
    """
    train_df = train_df.filter(col(_FEATURES[-1]) > 0)
    if not train_df.selectExpr("min(credible) < max(credible)").first()[0]:
        return col(_FEATURES[-1])
    examples = train_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("credible").alias("label"),
        F.pow(1 + greatest(*_FEATURES), -1).alias("weight"),
    )
    model = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal", regParam=0.01
    ).fit(examples)
    return sum(
        col(feature) * float(coef)
        for feature, coef in zip(_FEATURES, model.coefficients)
    )
