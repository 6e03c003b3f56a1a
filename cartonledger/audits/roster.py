"""Data quality checks for salespeople who are missing from the roster or credited to the wrong team."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.operators.sales import with_cartons
from cartonledger.operators.teams import (
    find_all_roster_matches,
    dedupe_roster,
    find_first_roster_matches,
    spellings,
)
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize


def find_unknown_salespeople(
    orders: DataFrame,
    roster: DataFrame,
    max_distance: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find spellings that contain no roster name, with their line and carton totals and closest fuzzy match, if any."""
    totals = materialize(_aggregate_sales_by_spelling(orders, [], rules))
    unmatched = materialize(
        totals.join(
            find_all_roster_matches(totals.select("sales_person"), roster),
            "sales_person",
            "left_anti",
        )
    )
    best_matches = (
        find_similar_names(unmatched, roster, max_distance)
        .groupBy("sales_person")
        .agg(expr("min(struct(distance, ord, sales, team)) AS best"))
    )
    return unmatched.join(best_matches, "sales_person", "left").selectExpr(
        *unmatched.columns,
        "best.sales AS suggested_name",
        "lower(best.team) AS suggested_team",
        "best.distance",
    )


def find_similar_names(
    salespeople: DataFrame, roster: DataFrame, max_distance: int
) -> DataFrame:
    """Find roster names within ``max_distance`` edits of each ``sales_person``, ignoring case and surrounding spaces.

    If a name is split into ``max_distance + 1`` segments, at least one is unchanged and shifted by at most
    ``max_distance`` positions. An equi-join on the segments therefore finds every match, but may return duplicates.
    """
    num_segments = max_distance + 1
    segment_idx = f"explode(sequence(0, {max_distance})) AS piece_no"
    start = f"name_length * piece_no DIV {num_segments}"
    width = f"name_length * (piece_no + 1) DIV {num_segments} - {start}"
    roster_segments = (
        dedupe_roster(roster)
        .selectExpr("*", "lower(trim(sales)) AS name")
        .selectExpr("*", "length(name) AS name_length", segment_idx)
        .selectExpr("*", f"substr(name, {start} + 1, {width}) AS piece")
    )
    shifts = f"sequence(-{max_distance}, {max_distance})"
    candidates = f"transform({shifts}, shift -> substr(text, greatest({start} + shift, 0) + 1, {width}))"
    probe_segments = (
        salespeople.selectExpr(
            "sales_person",
            "lower(trim(sales_person)) AS text",
            f"explode({shifts}) AS growth",
        )
        .selectExpr(
            "sales_person", "text", "length(text) + growth AS name_length", segment_idx
        )
        .join(roster_segments, "name_length", "left_semi")
        .selectExpr("*", f"explode(array_distinct({candidates})) AS piece")
    )
    return (
        probe_segments.join(roster_segments, ["name_length", "piece_no", "piece"])
        .selectExpr(
            "sales_person",
            "sales",
            "ord",
            "team",
            f"levenshtein(text, name, {max_distance}) AS distance",
        )
        .filter("distance >= 0")
    )


def ambiguous_salespeople(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """Find spellings that contain multiple roster names, with the first (credited) match and the longest match."""
    return (
        find_all_roster_matches(spellings(orders), roster)
        .groupBy("sales_person", "lines")
        .agg(
            expr("count(*) AS matches"),
            expr("min(struct(ord, matched_name, team)) AS credited"),
            expr(
                "min(struct(-length(matched_name), ord, matched_name, team)) AS longest"
            ),
        )
        .filter("matches > 1")
        .selectExpr(
            "sales_person",
            "matches",
            "lines",
            "credited.matched_name AS first_name",
            "credited.team AS first_team",
            "longest.matched_name AS longest_name",
            "longest.team AS longest_team",
            "credited.team IS DISTINCT FROM longest.team AS team_differs",
        )
    )


def compute_reassignment_impact(
    orders: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly sales credited to another team because a later roster entry overrides the salesperson's first."""
    reassignments = (
        roster.groupBy(col("sales").alias("matched_name"))
        .agg(
            expr("lower(min_by(team, ord)) AS from_team"),
            expr("lower(max_by(team, ord)) AS to_team"),
        )
        .filter("from_team IS DISTINCT FROM to_team")
    )
    reassigned_spellings = (
        find_first_roster_matches(orders, roster)
        .select("sales_person", "matched_name")
        .join(reassignments, "matched_name")
    )
    return (
        _aggregate_sales_by_spelling(orders, ["week_start"], rules)
        .join(reassigned_spellings, "sales_person")
        .groupBy("week_start", "from_team", "to_team")
        .agg(
            expr("count(DISTINCT matched_name) AS names"),
            expr("sum(lines) AS lines"),
            expr("sum(cartons) AS cartons"),
        )
    )


def _aggregate_sales_by_spelling(
    orders: DataFrame, keys: list[str], rules: Rules
) -> DataFrame:
    return (
        with_cartons(orders.filter("sales_person IS NOT NULL"), rules)
        .groupBy(*keys, "sales_person")
        .agg(expr("count(*) AS lines"), sum_or_zero("cartons").alias("cartons"))
    )
