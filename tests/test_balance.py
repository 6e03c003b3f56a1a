"""Test each business rule of the allocation balance on a minimal input."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartonledger.operators.allocations import join_batches
from cartonledger.operators.balance import compute_allocation_balance
from cartonledger.operators.report import build_labelled_block
from cartonledger.operators.sales import convert_box_rows
from cartonledger.operators.teams import assign_team
from cartonledger.plans.balance import queries
from cartonledger.rules import MEASURES, DEFAULT_RULES, Rules
from cartonledger.sources.tables import MissingColumnsError, read_table
from tests.support.duck import diff_against_sql
from tests.support.tables import (
    make_allocation,
    make_dataframe,
    make_grant,
    leaders,
    order,
    roster,
    collect_sorted,
    write_tables,
)

ROSTER = roster(("Al", "Ann"))


def balance(spark, allocations, grants=(), orders=(), rules=DEFAULT_RULES):
    inputs = {
        "allocations": allocations,
        "additional": grants,
        "sales_orders": orders,
        "roster": ROSTER,
    }
    return compute_allocation_balance(
        *(make_dataframe(spark, name, rows) for name, rows in inputs.items()),
        ["ann", "bob"],
        rules,
    )


def test_sums_duplicate_keys_without_fanout_and_fills_all_leader_locations(spark):
    allocations = [
        make_allocation(qty=1),
        make_allocation(qty=2),
        make_allocation(batch="wed", qty=10),
        make_allocation(batch="wed", qty=20),
    ]
    result = balance(
        spark,
        allocations,
        [make_grant(ca_allo="4", tx_allo="tbd")],
        [order(quantity=40)],
    )
    assert collect_sorted(result, "leader", "location", *MEASURES) == [
        ("ann", "ca", 3, 30, 4, 40, -3),
        ("ann", "tx", 0, 0, 0, 0, 0),
        ("bob", "ca", 0, 0, 0, 0, 0),
        ("bob", "tx", 0, 0, 0, 0, 0),
    ]


def test_lists_only_allocated_skus_of_saturday_product_lines(spark):
    allocations = [
        make_allocation(),
        make_allocation(product_line="M", leader="gone", qty=None),
        make_allocation(product_line="captions only on Saturday", sku="Subtotal"),
        make_allocation(
            product_line="captions only on Saturday", batch="wed", sku="C2"
        ),
        make_allocation(product_line="Wednesday only", batch="wed", sku="C3"),
    ]
    result = balance(
        spark,
        allocations,
        orders=[order(quantity=5), order(sku="C3"), order(sku="B404")],
    )
    assert collect_sorted(
        result.filter("leader = 'ann' AND location = 'ca'"),
        "product_line",
        "sku",
        "flavor",
        "sold",
    ) == [
        ("L", "B1", "Mint", 5),
        ("M", "B1", "Mint", 5),
        ("captions only on Saturday", "C2", None, 0),
    ]


def test_custom_rules_change_sku_filter_and_carton_conversion(spark):
    rules = Rules(sku_prefixes=("X",), bars_per_carton=10)
    orders = [order(sku="X1", usage_unit="box", quantity=7)]
    result = balance(
        spark,
        [make_allocation(), make_allocation(sku="X1")],
        orders=orders,
        rules=rules,
    )
    assert collect_sorted(result.filter("total <> 0"), "sku", "sold") == [("X1", 7)]


def test_report_block_has_labels_and_optional_sku_columns(spark):
    result = balance(
        spark, [make_allocation(sku="B2", location="tx", qty=2), make_allocation()]
    )
    labels = [
        "tx ann Sat/周六",
        "tx ann Wed/周三",
        "tx ann Additional/额外分配",
        "quantity",
        "tx ann Total/总数",
    ]
    assert build_labelled_block(result, "ann", "tx").columns == [
        "sku",
        "flavor/口味",
        *labels,
    ]
    without_skus_df = build_labelled_block(result, "ann", "tx", show_skus=False)
    assert (without_skus_df.columns, without_skus_df.collect()) == (
        labels,
        [(0, 0, 0, 0, 0), (2, 0, 0, 0, 2)],
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("allocations", "qty"),
        ("additional", "tx_allo"),
        ("sales_orders", "week_start"),
        ("roster", "ord"),
    ],
)
def test_missing_column_error_names_table_and_column(spark, table, column):
    inputs = {
        name: make_dataframe(spark, name)
        for name in ("allocations", "additional", "sales_orders", "roster")
    }
    inputs[table] = inputs[table].drop(column)
    with pytest.raises(MissingColumnsError, match=f"{table} lacks .*{column}"):
        compute_allocation_balance(*inputs.values(), ["ann"])


def test_balance_scales_to_thousands_of_leaders(spark, tmp_path):
    names = [*(f"leader {n}" for n in range(2_500)), "ann"]
    tables = {
        "allocations": [make_allocation(qty=5)],
        "sales_orders": [order(quantity=2)],
        "roster": ROSTER,
    }
    rows = queries.allocation_balance(
        spark, write_tables(tmp_path, leaders=leaders(*names), **tables)
    ).collect()
    assert len(rows) == 2 * len(names)
    assert [(row.leader, row.location, row.total) for row in rows if row.total] == [
        ("ann", "ca", 3)
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    entries=st.lists(
        st.tuples(
            st.none() | st.text("aB.😀\n", max_size=6),
            st.sampled_from(["Ann", "BÖB", None]),
        ),
        min_size=8,
    ),
    people=st.lists(st.none() | st.text("aB.😀\n", max_size=14), min_size=40),
)
def test_team_assignment_matches_naive_substring_search(spark, entries, people):
    teams = {name: team and team.lower() for name, team in entries if name is not None}
    matched_names = [
        next((name for name in teams if person is not None and name in person), None)
        for person in people
    ]
    orders_df = make_dataframe(
        spark,
        "sales_orders",
        [order(line_id=n, sales_person=person) for n, person in enumerate(people)],
    )
    assigned_df = assign_team(
        orders_df, make_dataframe(spark, "roster", roster(*entries))
    )
    expected = [
        (line_id, name, teams.get(name, "unknown"))
        for line_id, name in enumerate(matched_names)
    ]
    assert collect_sorted(assigned_df, "line_id", "matched_name", "team") == expected


def test_empty_roster_name_matches_any_non_null_salesperson(spark):
    orders_df = make_dataframe(
        spark,
        "sales_orders",
        [order(sales_person=person) for person in (None, "", "Al", "Cy")],
    )
    assigned_df = assign_team(
        orders_df,
        make_dataframe(
            spark, "roster", roster(("Al", "Ann"), ("", "Bob"), ("Cy", "Ann"))
        ),
    )
    assert collect_sorted(assigned_df, "sales_person", "team") == [
        (None, "unknown"),
        ("", "bob"),
        ("Al", "ann"),
        ("Cy", "bob"),
    ]


def test_box_conversion_is_idempotent(spark, awkward_dir):
    converted_df = convert_box_rows(read_table(spark, awkward_dir, "sales_orders"))
    assert collect_sorted(convert_box_rows(converted_df)) == collect_sorted(
        converted_df
    )


def test_salted_join_on_skewed_keys_matches_reference_sql(spark, tmp_path):
    allocations = [
        make_allocation(batch=batch, qty=n // 3)
        for batch, row_count in (("sat", 20), ("wed", 15))
        for n in range(row_count)
    ]
    allocations += [
        make_allocation(sku="B2"),
        make_allocation(sku="B3", batch="wed"),
        make_allocation(sku="B3", batch="wed"),
    ]
    data_dir = write_tables(tmp_path, allocations=allocations)
    joined_df = join_batches(
        read_table(spark, data_dir, "allocations"), pairs_per_task=10
    )
    assert diff_against_sql(joined_df, data_dir, "join_batches") == []
