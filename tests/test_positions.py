"""Tests for carry-forward, rebalancing and carton allocation, using small hand-computed cases."""

import pytest
from pyspark.errors import SparkRuntimeException

from cartonledger.analytics.positions import carry_forward_stock, oversold_streaks
from cartonledger.planning.shares import allocate_fair_share, propose_allocation
from cartonledger.planning.transfers import team_rebalancing
from tests.support.tables import settings, collect_sorted, week


def positions(spark, columns, rows):
    """Build a positions DataFrame for one SKU and location from (week number, leader, *amounts) rows."""
    amount_schema = ", ".join(f"{name} DOUBLE" for name in columns)
    values = [
        (week(week_no), leader, "ca", "B1", *map(float, amounts))
        for week_no, leader, *amounts in rows
    ]
    return spark.createDataFrame(
        values,
        f"week_start DATE, leader STRING, location STRING, sku STRING, {amount_schema}",
    )


def test_carries_forward_surplus_but_not_shortfall_of_any_size(spark):
    remaining_by_week = {0: 5, 1: -2, 3: -7, 4: -1e19, 5: 4, 6: 0}
    result = carry_forward_stock(
        positions(
            spark,
            ["remaining"],
            [(n, "ann", qty) for n, qty in remaining_by_week.items()],
        )
    )
    assert [
        row[1:]
        for row in collect_sorted(
            result, "week_start", "carried_in", "carried_out", "uncovered"
        )
    ] == [
        (0, 5, 0),
        (5, 3, 0),
        (3, 0, 4),
        (0, 0, 1e19),
        (0, 4, 0),
        (4, 4, 0),
    ]


def test_carry_forward_spans_arrow_batches_and_resets_per_series(spark):
    rows = [(week_no, leader, 1) for leader in ("ann", "bob") for week_no in range(25)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted(
            carry_forward_stock(positions(spark, ["remaining"], rows)),
            "leader",
            "week_start",
            "carried_in",
        )
    assert actual == [(leader, week(week_no), week_no) for week_no, leader, _ in rows]


def test_oversold_streak_ends_on_missing_or_balanced_week(spark):
    remaining_by_week = {0: -1, 1: -3, 2: -3, 4: -9, 5: 0, 6: -1, 7: -1}
    result = oversold_streaks(
        positions(
            spark,
            ["remaining"],
            [(n, "ann", qty) for n, qty in remaining_by_week.items()],
        )
    )
    streaks = collect_sorted(result, "first_week", "weeks", "shortfall", "worst_week")
    assert streaks == [(week(0), 3, 7, week(1)), (week(6), 2, 2, week(6))]


def test_rebalancing_matches_largest_surplus_to_largest_shortfall_first(spark):
    first_week = {"ann": 5, "bob": 3, "cy": -4, "dee": -1, "eve": -1, "fay": 0}
    second_week = {"ann": 2, "bob": -1, "cy": -1e19, "dee": -1}
    rows = [
        (week_no, *team)
        for week_no, teams in enumerate((first_week, second_week))
        for team in teams.items()
    ]
    transfers_df = team_rebalancing(positions(spark, ["remaining"], rows))
    assert collect_sorted(
        transfers_df, "week_start", "from_leader", "to_leader", "cartons"
    ) == [
        (week(0), "ann", "cy", 4),
        (week(0), "ann", "dee", 1),
        (week(0), "bob", "eve", 1),
        (week(1), "ann", "cy", 2),
    ]


def test_fair_share_satisfies_smallest_demands_first(spark):
    rows = [(0, "ann", 6, 1), (0, "bob", 0, 8), (0, "cy", 0, 20), (0, "dee", 4, -2)]
    shares_df = allocate_fair_share(positions(spark, ["allocated", "sold"], rows))
    assert collect_sorted(shares_df, "leader", "level", "granted") == [
        ("ann", 4.5, 1),
        ("bob", 4.5, 4.5),
        ("cy", 4.5, 4.5),
    ]


def test_proposal_breaks_remainder_ties_by_leader_order(spark):
    saturday_df = positions(
        spark, ["sat"], [(5, "ann", 2.5), (5, "bob", 0), (5, "cy", 0)]
    )
    sold_df = positions(
        spark,
        ["sold"],
        [(0, "ann", 99), (1, "ann", 1), (4, "bob", 4), (4, "cy", 1), (5, "cy", 99)],
    )
    proposal_df = propose_allocation(saturday_df, sold_df, ["bob", "cy", "ann"])
    assert collect_sorted(proposal_df, "leader", "weight", "proposed") == [
        ("ann", 1, 0),
        ("bob", 4, 2),
        ("cy", 1, 0),
    ]


def test_pool_overflow_error_includes_week_and_sku(spark):
    saturday_df = positions(spark, ["sat"], [(0, "ann", 1e19)])
    proposal_df = propose_allocation(
        saturday_df, positions(spark, ["sold"], []), ["ann"]
    )
    with pytest.raises(SparkRuntimeException, match="2024-09-01.*B1"):
        proposal_df.collect()
