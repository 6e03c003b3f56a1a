"""Reconcile every order line and grant cell: either counted in the balance or dropped with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    upper,
    when,
)

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.functions.text import is_blank, is_sku, location_of
from cartonledger.operators.allocations import (
    get_listed_skus,
    filter_saturday_lines,
    filter_sku_cells,
)
from cartonledger.operators.grants import unpivot_grants
from cartonledger.operators.sales import is_countable_unit, with_cartons
from cartonledger.operators.teams import assign_team
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import join_sparse_lookup

COUNTED = "counted"


def classify_order_lines(
    orders: DataFrame,
    roster: DataFrame,
    allocations: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every order line with its ``cartons`` and ``outcome``: the first matching drop reason, or ``counted``."""
    outcome = (
        when(isnull("sku"), "no_sku")
        .when(isnull("matched_name"), "no_roster_match")
        .when(isnull("team") | ~col("team").isin(list(leaders)), "not_a_leader")
        .when(isnull(location_of(col("warehouse"))), "other_warehouse")
        .when(isnull("usage_unit") | ~is_countable_unit(), "other_unit")
        .when(isnull("cartons"), "no_cartons")
    )
    lines = with_cartons(assign_team(orders, roster), rules).withColumn(
        "outcome", outcome
    )
    return _check_listing(
        lines.select(*orders.columns, "cartons", "outcome"), allocations, rules
    )


def classify_grant_cells(
    raw_grants: DataFrame,
    allocations: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return both location cells of every grant with their ``cartons`` and ``outcome``."""
    outcome = (
        when(is_blank(col("raw_value")), "blank")
        .when(isnull("cartons"), "not_a_number")
        .when(isnull("manager") | ~lower("manager").isin(list(leaders)), "not_a_leader")
    )
    cells = unpivot_grants(raw_grants).select(
        "entry_id",
        "week_start",
        "sku",
        "manager",
        "location",
        "raw_value",
        "cartons",
        outcome.alias("outcome"),
    )
    return _check_listing(cells, allocations, rules)


def summarize_outcomes(
    outcomes: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Count rows and sum ``cartons`` by ``keys`` and outcome. The ``count`` argument names the row count column."""
    return outcomes.groupBy(*keys, "outcome").agg(
        F.count("*").alias(count), sum_or_zero("cartons").alias("cartons")
    )


def unlisted_sku_sales(
    weekly_sales: DataFrame, allocations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return SKUs that were sold in a week but are missing from its reports, with the likely ``reason``."""
    keys = ["week_start", "sku"]
    form_skus = (
        filter_sku_cells(allocations, rules).select(*keys, "product_line").distinct()
    )
    listing_status = materialize(
        form_skus.selectExpr(*keys, "false AS listed")
        .unionByName(
            filter_saturday_lines(form_skus, allocations).selectExpr(
                *keys, "true AS listed"
            )
        )
        .groupBy(*keys)
        .agg(expr("bool_or(listed) AS listed"))
    )
    totals = weekly_sales.groupBy(*keys).agg(
        expr("count(DISTINCT leader) AS teams"),
        expr("sum(lines) AS lines"),
        expr("sum(sold) AS sold"),
    )
    unlisted = totals.join(listing_status, keys, "left").filter("listed IS NOT TRUE")
    canonical_skus = listing_status.filter("listed").selectExpr(
        "week_start", "sku AS tidied", "sku AS likely_sku"
    )
    reason = (
        when(isnotnull("likely_sku"), "mistyped")
        .when(~is_sku(col("sku"), rules), "other_prefix")
        .when(isnotnull("listed"), "wednesday_only_line")
        .otherwise("not_on_forms")
    )
    return (
        unlisted.withColumn("tidied", upper(trim("sku")))
        .join(canonical_skus, ["week_start", "tidied"], "left")
        .select(*keys, reason.alias("reason"), "likely_sku", "teams", "lines", "sold")
    )


def _check_listing(df: DataFrame, allocations: DataFrame, rules: Rules) -> DataFrame:
    """Fill null outcomes with ``counted`` if the SKU is listed in that week, or ``unlisted_sku`` otherwise.

    Most SKUs are listed, so joining against the unlisted ones avoids shuffling the remaining rows.
    """
    keys = ["week_start", "sku"]
    unlisted = (
        df.select(*keys)
        .distinct()
        .join(get_listed_skus(allocations, rules), keys, "left_anti")
    )
    joined = join_sparse_lookup(
        df, materialize(unlisted.withColumn("_unlisted", lit(True))), keys
    )
    is_unlisted = "_unlisted OR week_start IS NULL OR sku IS NULL"
    outcome = expr(f"coalesce(outcome, IF({is_unlisted}, 'unlisted_sku', '{COUNTED}'))")
    return joined.withColumn("outcome", outcome).select(*df.columns)
