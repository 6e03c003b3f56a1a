"""Queries for carton transfer and allocation planning."""

from pyspark.sql import DataFrame, SparkSession

from cartonledger.planning import fitting, shares, transfers
from cartonledger.plans.inputs import read_balance_inputs


def location_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of a team's surplus at one location to cover its shortfall at the other."""
    return transfers.location_transfers(
        read_balance_inputs(spark, data_dir).active_positions()
    )


def team_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers from teams with a surplus to teams that oversold the same SKU at the same location."""
    return transfers.team_rebalancing(
        read_balance_inputs(spark, data_dir).active_positions()
    )


def propose_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each SKU's Saturday cartons across teams by recent sales, in whole cartons."""
    inputs, weekly_sales = read_balance_inputs(spark, data_dir).with_weekly_sales()
    return shares.propose_allocation(inputs.positions(), weekly_sales, inputs.leaders)


def fair_share_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a max-min fair allocation for each SKU whose demand exceeds supply, meeting small demands first."""
    return shares.allocate_fair_share(
        read_balance_inputs(spark, data_dir).active_positions()
    )


def fit_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each week's allocation to recent sales, preserving each SKU's supply and each team's total."""
    inputs, weekly_sales = read_balance_inputs(spark, data_dir).with_weekly_sales()
    return fitting.fit_allocation_plan(inputs.positions(), weekly_sales, inputs.leaders)
