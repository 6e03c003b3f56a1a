"""Forecasts and classifiers. Each query returns its predictions and also writes a small ``summary`` table."""

from pyspark.sql import DataFrame, SparkSession

from cartonledger.models import demand, risk, roles, segments, teams
from cartonledger.models.common import ModelResult
from cartonledger.operators.sales import credited_lines, sold_by_leader
from cartonledger.plans.inputs import FORM_TABLES, SALES_TABLES, read_balance_inputs
from cartonledger.runtime import make_unique_path
from cartonledger.sinks.stored_table import publish
from cartonledger.sources.tables import (
    read_inputs,
    read_table,
    load_rules,
    collect_distinct_weeks,
)


def forecast_team_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast next week's cartons per team, location and SKU, backtested on the last four weeks vs. two baselines."""
    orders, roster, leaders = read_inputs(spark, data_dir, *SALES_TABLES)
    weekly_sales = sold_by_leader(
        credited_lines(orders, roster, leaders, rules=load_rules(data_dir))
    )
    return _report(
        demand.forecast_demand(weekly_sales, collect_distinct_weeks(orders)),
        output or make_unique_path(spark, "demand-forecast"),
    )


def oversell_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability, as of Saturday, that a team oversells a SKU, backtested on the last four weeks."""
    result = risk.oversell_risk(read_balance_inputs(spark, data_dir).positions())
    return _report(result, output or make_unique_path(spark, "oversell-risk"))


def infer_unknown_teams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the team of each salesperson missing from the roster, evaluated on held-out roster names."""
    result = teams.infer_teams(*read_inputs(spark, data_dir, *SALES_TABLES))
    return _report(result, output or make_unique_path(spark, "inferred-teams"))


def infer_column_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the role of each column in the latest forms from its cell values alone."""
    result = roles.infer_column_roles(
        *read_inputs(spark, data_dir, *FORM_TABLES, "leaders")
    )
    return _report(result, output or make_unique_path(spark, "column-roles"))


def sku_demand_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster SKUs into four segments by demand pattern. The summary contains each segment's mean profile."""
    result = segments.demand_segments(read_table(spark, data_dir, "sales_orders"))
    return _report(result, output or make_unique_path(spark, "demand-segments"))


def _report(result: ModelResult, output: str) -> DataFrame:
    publish(result.summary, f"{output}/summary")
    return result.predictions
