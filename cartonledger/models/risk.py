"""Predict on Saturday which teams will oversell which SKUs in the coming week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartonledger.models.common import (
    MAX_AMOUNT,
    UNLIMITED_ITERATIONS,
    ModelResult,
    clip_amount_sql,
    get_first_test_week,
)
from cartonledger.operators.sales import POSITION_KEYS, SERIES_KEYS
from cartonledger.runtime import materialize
from cartonledger.scaling.running import running_sums
from cartonledger.sources.tables import collect_distinct_weeks

# Rolling means over a series' preceding weeks, as name -> (SQL expression, window size in weeks).
_HISTORY_FEATURES = {
    "usual_sold": ("sold", 12),
    "recent_sold": ("sold", 3),
    "usual_top_up": ("wed + additional", 12),
    "selling_rate": ("int(sold > 0)", 12),
    "oversold_rate": ("int(remaining < 0)", 12),
}

# Features use only data available on Saturday: the history and ``stock``, the Saturday allocation.
_FEATURES = (
    "log1p(stock)",
    "int(stock < 1)",
    "int(sat < 0)",
    "int(is_new)",
    "log1p(usual_sold)",
    "log1p(recent_sold)",
    "log1p(stock + usual_top_up)",
    "sqrt(selling_rate)",
    "selling_rate",
    "sqrt(selling_rate) * int(stock < 1)",
    "oversold_rate",
    "tanh((usual_sold - stock - usual_top_up) / (1 + usual_sold))",
)


def oversell_risk(
    positions: DataFrame, max_amount: float = MAX_AMOUNT, tolerance: float = 1e-6
) -> ModelResult:
    """Predict the probability (``risk``) that each position in the test weeks ends below zero, using logistic regression.

    Input amounts are clipped to between 0 and ``max_amount``, and ``tolerance`` is the convergence tolerance. The summary
    reports the exact ROC AUC, the MSE of the model and of a baseline that always predicts the training base rate, the
    number of ``iterations`` and whether the fit ``converged``.
    """
    examples = materialize(_build_examples(positions, max_amount))
    is_test = col("week_start") >= get_first_test_week(collect_distinct_weeks(examples))
    train_df = examples.filter(~is_test)
    base_rate = train_df.selectExpr("avg(int(oversold))").first()[0] or 0.0
    risk, iterations = (
        _fit_logistic_regression(train_df, tolerance)
        if 0 < base_rate < 1
        else (lit(base_rate), 0)
    )
    predictions = examples.filter(is_test).select(
        *POSITION_KEYS, "sat", "oversold", risk.alias("risk")
    )
    fit_stats = {
        "iterations": lit(iterations),
        "converged": lit(iterations < UNLIMITED_ITERATIONS),
    }
    return ModelResult(
        predictions,
        _evaluate_predictions(predictions, base_rate).withColumns(fit_stats),
    )


def _build_examples(positions: DataFrame, max_amount: float) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY week_start"
    history_exprs = (
        f"coalesce(avg({clip_amount_sql(expr, max_amount)}) OVER ({window_spec} ROWS BETWEEN {weeks} PRECEDING AND 1 PRECEDING)"
        f", 0D) AS {name}"
        for name, (expr, weeks) in _HISTORY_FEATURES.items()
    )
    inputs_df = positions.selectExpr(
        "*",
        f"{clip_amount_sql('sat', max_amount)} AS stock",
        f"row_number() OVER ({window_spec}) = 1 AS is_new",
        *history_exprs,
    )
    return inputs_df.selectExpr(
        *POSITION_KEYS,
        "sat",
        "remaining < 0 AS oversold",
        f"array({', '.join(_FEATURES)}) AS features",
    )


def _fit_logistic_regression(
    train_df: DataFrame, tolerance: float
) -> tuple[Column, int]:
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        F.expr("double(oversold) AS label"),
    )
    model = LogisticRegression(
        regParam=1e-4, maxIter=UNLIMITED_ITERATIONS, tol=tolerance
    ).fit(examples)
    terms = " + ".join(
        f"features[{i}] * {float(coef)}D" for i, coef in enumerate(model.coefficients)
    )
    return (
        F.expr(f"1 / (1 + exp(-({terms} + {model.intercept}D)))"),
        model.summary.totalIterations,
    )


def _evaluate_predictions(predictions: DataFrame, base_rate: float) -> DataFrame:
    stats_by_risk = predictions.groupBy(lit("roc").alias("curve"), "risk").agg(
        F.expr("double(count_if(oversold)) AS hits"),
        F.expr("double(count_if(NOT oversold)) AS misses"),
        F.expr("sum(pow(risk - int(oversold), 2)) AS squared_error"),
    )
    return running_sums(stats_by_risk, ["curve"], ["risk"], "misses").selectExpr(
        "try_divide(sum(hits * (misses_before + misses / 2)), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(squared_error) / sum(hits + misses) AS mse_model",
        f"sum(hits * pow(1 - {base_rate}D, 2) + misses * pow({base_rate}D, 2)) / sum(hits + misses) AS mse_base_rate",
    )
