"""Additional cartons granted outside the two weekly batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from cartonledger.functions.numbers import sum_or_zero, to_number
from cartonledger.operators.sales import POSITION_KEYS
from cartonledger.rules import LOCATIONS
from cartonledger.sources.tables import require_columns

GRANT_COLUMNS = ("sku", "manager", *(f"{location}_allo" for location in LOCATIONS))


def unpivot_grants(additional: DataFrame) -> DataFrame:
    """Unpivot to one row per grant and ``location``, with the cell text in ``raw_value`` and its number in ``cartons``."""
    stack_args = ", ".join(
        f"'{location}', CAST({location}_allo AS STRING)" for location in LOCATIONS
    )
    stacked = additional.selectExpr(
        "*", f"stack({len(LOCATIONS)}, {stack_args}) AS (location, raw_value)"
    )
    return stacked.withColumn("cartons", to_number(col("raw_value")))


def match_grants_to_leaders(additional: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Keep the grants whose lowercased manager is in ``leaders``, adding that name as ``leader``."""
    return additional.withColumn("leader", lower("manager")).filter(
        col("leader").isin(list(leaders))
    )


def get_credited_grants(additional: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Return the grant cells credited to a team, with ``leader``, ``location`` and ``cartons``."""
    require_columns(additional, "additional", GRANT_COLUMNS)
    return unpivot_grants(
        match_grants_to_leaders(additional, leaders).filter("sku IS NOT NULL")
    )


def sum_grants_by_leader(grants: DataFrame) -> DataFrame:
    """Aggregate credited grants per position into a count of numeric cells (``numbers``) and their sum (``additional``)."""
    return grants.groupBy(*POSITION_KEYS).agg(
        expr("count(cartons) AS numbers"), sum_or_zero("cartons").alias("additional")
    )
