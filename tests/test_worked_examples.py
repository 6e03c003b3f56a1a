"""Test queries on small inputs against hand-computed results, covering ties, nulls and boundary conditions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartonledger.plans.catalog import get_all_queries
from tests.support.tables import (
    make_allocation,
    make_timestamp,
    make_form_tables,
    make_grant,
    leaders,
    order,
    roster,
    collect_sorted,
    week,
    write_tables,
)
from tests.support.workbooks import FRONT_SHEETS

TEAM_TABLES = {
    "leaders": leaders("ann", "bob"),
    "roster": roster(("Al", "Ann"), ("Cy", "Ann"), ("Di", "Ann"), ("Bo", "Bob")),
}
CASES = {}


def register_case(query, columns, expected, **tables):
    CASES[query] = (columns.split(), expected, TEAM_TABLES | tables)


def build_saturday_form(*grids, **overrides):
    """Build a Saturday form with one product sheet (L0, L1, ...) per grid. Each grid starts with its header row."""
    sheets = {f"L{n}": [[], *grid] for n, grid in enumerate(grids)}
    return {"batch": "sat", "sheets": FRONT_SHEETS | sheets} | overrides


TWO_PRODUCT_LINE_TABLES = {
    "allocations": [
        make_allocation(qty=5),
        make_allocation(product_line="M", qty=1),
        make_allocation(batch="wed", qty=2),
    ],
    "additional": [make_grant(ca_allo="3")],
    "sales_orders": [order(quantity=7)],
    "leaders": leaders("ann"),
}
register_case(
    "net_positions",
    "location sheets sat wed additional allocated sold remaining reported_total",
    [("ca", 2, 6, 2, 3, 11, 7, 4, 0), ("tx", 2, 0, 0, 0, 0, 0, 0, 0)],
    **TWO_PRODUCT_LINE_TABLES,
)
register_case(
    "balance_rollup",
    "level location product_line allocated sold oversold_rows sell_through",
    [
        *((level, None, None, 14, 14, 1, 1) for level in (0, 1, 2)),
        *[(3, "ca", None, 14, 14, 1, 1), (3, "tx", None, 0, 0, 0, None)],
        *[(4, "ca", "L", 10, 7, 0, 0.7), (4, "ca", "M", 4, 7, 1, 1.75)],
        *[(4, "tx", "L", 0, 0, 0, None), (4, "tx", "M", 0, 0, 0, None)],
    ],
    **TWO_PRODUCT_LINE_TABLES,
)

DUPLICATE_CELL_ALLOCATIONS = [
    *(make_allocation(qty=qty) for qty in (1, 1)),
    *(make_allocation(batch="wed", qty=qty) for qty in (4, None)),
    make_allocation(sku="B1 ", qty=None),
    make_allocation(sku="C1", batch="wed", qty=6),
    make_allocation(sku="b1", product_line="M"),
]
register_case(
    "join_batches",
    "sku found_in qty_sat qty_wed",
    [
        *[("B1", "both", 1, None)] * 2,
        *[("B1", "both", 1, 4)] * 2,
        ("B1 ", "sat", None, None),
        ("C1", "wed", None, 6),
    ],
    allocations=DUPLICATE_CELL_ALLOCATIONS,
)
register_case(
    "sku_window_sum",
    "sku qty sku_qty sku_rows",
    [
        ("B1", None, 4, 2),
        ("B1", 1, 2, 2),
        ("B1", 1, 2, 2),
        ("B1", 4, 4, 2),
        ("B1 ", None, 0, 1),
        ("C1", 6, 6, 1),
    ],
    allocations=DUPLICATE_CELL_ALLOCATIONS,
)
register_case(
    "count_skus",
    "product_line skus sat_only wed_only in_both",
    [("L", 3, 1, 1, 1), ("M", 0, 0, 0, 0)],
    allocations=DUPLICATE_CELL_ALLOCATIONS,
)
register_case(
    "order_report",
    "row_no sku",
    [(1, "B10"), (2, "B2"), (3, "BZ"), (4, "Ba"), (5, "C1")],
    allocations=[
        make_allocation(sku=sku)
        for sku in ("C1", "Ba", "B2", "B2", "Subtotal", "BZ", "B10")
    ],
)
register_case(
    "sku_listing_history",
    "first_week last_week weeks is_current",
    [(week(0), week(1), 2, False), (week(3), week(3), 1, True)],
    allocations=[
        *(make_allocation(week_start=week(n)) for n in (0, 1, 1, 3)),
        make_allocation(week_start=week(2), batch="wed"),
    ],
)
register_case(
    "top_oversold_positions",
    "rank sku shortfall share",
    [(1, "B20", 10, 0.5), *((rank, f"B{rank + 8}", 1, 0.05) for rank in range(2, 11))],
    allocations=[make_allocation(sku=f"B{n}", qty=0) for n in range(10, 21)],
    sales_orders=[
        order(sku=f"B{n}", quantity=10 if n == 20 else 1) for n in range(10, 21)
    ],
)
register_case(
    "midweek_shortfalls",
    "first_short_day short_days lowest_stock remaining",
    [(0, 3, -4, 4)],
    allocations=[make_allocation(qty=2), make_allocation(batch="wed", qty=6)],
    additional=[make_grant(ca_allo="3", granted_at=None)],
    sales_orders=[
        order(quantity=qty, ordered_at=ordered_at)
        for qty, ordered_at in (
            (3, make_timestamp(-5)),
            (3, make_timestamp(2, 23)),
            (1, make_timestamp(40)),
        )
    ],
)
register_case(
    "idle_allocations",
    "last_sold_week last_allocated_week idle_weeks idle_cartons",
    [(week(1), week(6), 3, 9)],
    allocations=[
        make_allocation(week_start=week(n), qty=qty)
        for n, qty in ((0, 9), (2, 2), (3, 0), (4, 3), (6, 4))
    ],
    sales_orders=[order(week_start=week(1)), order(week_start=week(4), quantity=-1)],
)
register_case(
    "location_transfers",
    "sku from_location to_location cartons from_after to_after",
    [("B1", "tx", "ca", 2.5, 0, -0.5)],
    allocations=[
        make_allocation(location="tx", qty=2.5),
        make_allocation(sku="B2", location="tx", qty=0),
    ],
    sales_orders=[order(quantity=3), order(sku="B2")],
)
register_case(
    "salesperson_leaderboard",
    "matched_name lines sold rank team_share",
    [
        ("Al", 2, 4, 1, 0.4),
        ("Bo", 1, 0, 1, None),
        ("Cy", 1, 4, 1, 0.4),
        ("Di", 1, 2, 3, 0.2),
    ],
    sales_orders=[
        order(sales_person=name, quantity=qty)
        for name, qty in (("Al", 1), ("Al K", 3), ("Cy", 4), ("Di", 2), ("Bo", None))
    ],
)
register_case(
    "sku_abc_classes",
    "sku rank cumulative_share abc_class",
    [("B1", 1, 0.4, "A"), ("B2", 2, 0.8, "A"), ("B3", 3, 0.95, "B"), ("B4", 4, 1, "C")],
    sales_orders=[
        order(sku=f"B{n}", quantity=sold)
        for n, sold in enumerate((40, 40, 15, 5, -3), 1)
    ],
)
register_case(
    "weekly_sales_trend",
    "week_start sold change average_4",
    [
        (week(1), 8, None, 8),
        (week(2), 0, -8, 4),
        (week(4), 1, 1, 3),
        (week(5), 3, 2, 3),
        (week(6), 4, 1, 2),
    ],
    sales_orders=[
        *(
            order(week_start=week(n), quantity=sold)
            for n, sold in ((1, 8), (4, 1), (5, 3), (6, 4))
        ),
        *(order(week_start=week(n), sku=None) for n in (0, 2)),
    ],
)
register_case(
    "unlisted_sku_sales",
    "sku reason likely_sku teams lines",
    [
        (" b1", "mistyped", "B1", 1, 1),
        ("B2", "wednesday_only_line", None, 1, 1),
        ("B3", "not_on_forms", None, 2, 3),
        ("X1", "other_prefix", None, 1, 1),
    ],
    allocations=[
        make_allocation(),
        make_allocation(sku="X1"),
        make_allocation(sku="B2", product_line="M", batch="wed"),
    ],
    sales_orders=[
        *(order(sku=sku) for sku in ("B1", " b1", "X1", "B2", "B3", "B3")),
        order(sku="B3", sales_person="Bo"),
    ],
)
register_case(
    "ambiguous_salespeople",
    "sales_person matches lines first_name longest_name longest_team team_differs",
    [
        ("Al/Bo", 2, 1, "Al", "Al", "ann", False),
        ("Alan", 2, 2, "Al", "Alan", None, True),
    ],
    roster=roster(("Al", "Ann"), ("Bo", "Bob"), ("Alan", None)),
    sales_orders=[
        order(sales_person=name) for name in ("Alan", "Alan", "Al/Bo", "Al", None)
    ],
)
register_case(
    "roster_reassignment_impact",
    "from_team to_team names lines cartons",
    [("ann", None, 1, 2, 5)],
    roster=roster(
        ("Al", "Ann"), ("Bo", "Bob"), ("Bo", "Ann"), ("Al", None), ("Bo", "BOB")
    ),
    sales_orders=[
        order(quantity=5, warehouse=None),
        order(usage_unit="pcs"),
        order(sales_person="Bo"),
    ],
)
register_case(
    "rounding_drift",
    "lines bars cartons cartons_rounded_once drift_bars vanished_lines",
    [(4, 700, 2, 4, -300, 2)],
    sales_orders=[
        *(order(usage_unit="box", quantity=qty) for qty in (10, 10, 50, 0, None)),
        order(quantity=9),
    ],
)
register_case(
    "repair_pack_sizes",
    "sku usual_pack_size sizes box_lines odd_lines sizeless_lines recovered_cartons",
    [("B1", 5, 2, 4, 1, 2, 2), ("B2", None, 0, 1, 0, 1, 0)],
    sales_orders=[
        *(
            order(usage_unit="box", item_name=name, quantity=100)
            for name in ("10 bars", "5 bars", "Mint")
        ),
        order(usage_unit="box", item_name=None, quantity=None),
        order(usage_unit="box", sku="B2", item_name="Lime"),
    ],
)
register_case(
    "repeated_line_overcount",
    "sku lines_reported lines_latest sold_reported sold_latest overcount",
    [("B1", 3, 1, 12, 2, 10), ("B2", 1, 0, 1, 0, 1)],
    sales_orders=[
        *(
            order(quantity=qty, received_at=make_timestamp(day))
            for qty, day in ((5, 1), (5, 1), (2, 2))
        ),
        *(
            order(line_id=2, sku=sku, received_at=make_timestamp(day))
            for sku, day in (("B2", 1), ("B3", 2))
        ),
    ],
)
register_case(
    "quantity_outliers",
    "sku quantity median spread score",
    [("B1", 18, 2.5, 1, 15.5)],
    sales_orders=[
        *(order(quantity=qty) for qty in [2] * 10 + [3] * 8 + [17.5, 18, -900]),
        *(order(sku="B2", quantity=qty) for qty in [1] * 18 + [900]),
    ],
)
register_case(
    "misread_warehouses",
    "warehouse location named_location",
    [
        ("Cairnfoot", "ca", None),
        ("Main TX", None, "tx"),
        ("Texas DC", None, "tx"),
        ("ＣＡ Main", None, "ca"),
    ],
    sales_orders=[
        order(warehouse=name)
        for name in (
            "ＣＡ Main",
            "Texas DC",
            "California DC",
            "Cairnfoot",
            "Main TX",
            "ca-2",
            "Local",
            None,
        )
    ],
)
register_case(
    "repeated_grants",
    "location entries first_entry_id overcount",
    [("ca", 3, 1, 8)],
    additional=[
        *(
            make_grant(entry_id=n, ca_allo=raw_value, tx_allo="0")
            for n, raw_value in ((1, "4"), (2, " 4.0"), (3, "+4"))
        ),
        *(make_grant(entry_id=n, ca_allo="4", granted_at=None) for n in (4, 5)),
    ],
)
register_case(
    "ignored_form_uploads",
    "form_id version used_form_id used_version",
    [(1, 1, 0, 2)],
    **make_form_tables(
        build_saturday_form(version=2),
        build_saturday_form(uploaded_at=make_timestamp(1)),
        build_saturday_form(folder="other"),
    ),
)
register_case(
    "missing_sheets",
    "folder sheet missing_in sheet_idx form_absent",
    [
        ("alone", "A", "sat", 0, True),
        ("desk", "B", "wed", 1, False),
        ("desk", "b", "sat", 0, False),
    ],
    **make_form_tables(
        {"batch": "sat", "sheets": {"A": [], "B": []}},
        {"batch": "wed", "sheets": {"b": [], "A": []}},
        {"batch": "wed", "sheets": {"A": []}, "folder": "alone"},
    ),
)
register_case(
    "missing_columns",
    "batch expected_by header",
    [
        ("sat", "leaders", "ann"),
        ("sat", "other_batch", "ann"),
        ("wed", "other_batch", "ann promo"),
    ],
    **make_form_tables(
        build_saturday_form([["Ann Promo", "Bob"]]),
        {"batch": "wed", "sheets": {"L0": [[], ["BOB", "Ann"]]}},
    ),
)
register_case(
    "form_cell_faults",
    "sku fault claimed_by",
    [
        *(
            ("B1", fault, "ann,anna")
            for fault in ("claimed_twice", "fractional", "negative")
        ),
        ("B2", "not_a_number", "ann,anna"),
    ],
    leaders=leaders("anna", "ann"),
    **make_form_tables(
        build_saturday_form(
            [
                ["SKU", "Anna"],
                ["B1", -0.5],
                ["B2", "tbd"],
                ["B3", " "],
                ["B4", 0],
                ["Note", "x"],
            ]
        )
    ),
)
register_case(
    "subtotal_check",
    "header stated computed agrees",
    [("ann", 3, 3, True), ("ann.1", None, 0, False), ("bob", 9, 4, False)],
    **make_form_tables(
        build_saturday_form(
            [
                ["SKU", "Ann", "Bob", "Ann"],
                ["B1", 1, 4],
                ["Subtotal", 1],
                ["B2", 2],
                ["合计", 3, 9],
                ["B3", 50],
            ]
        )
    ),
)
register_case(
    "unclaimed_columns",
    "header sheets cells qty",
    [("total", 2, 2, 7), ("unnamed: 3", 1, 1, -2)],
    **make_form_tables(
        build_saturday_form(
            [["SKU", "Ann", "Total"], ["B1", 1, 3, -2], ["B2", 1, 0]],
            [["SKU", "TOTAL"], ["B1", 4]],
        )
    ),
)
PRODUCT_SHEET_ROWS = [[], ["SKU", "Flavor", "Type"], ["B1"], ["B1"], ["Subtotal"]]
register_case(
    "skipped_product_sheets",
    "sheet sku_rows reason",
    [("16", 2, "too_late"), ("3", 2, "no_saturday_partner"), ("3", 2, "too_early")],
    **make_form_tables(
        {
            "batch": "sat",
            "sheets": {
                str(n): PRODUCT_SHEET_ROWS if n >= 3 else PRODUCT_SHEET_ROWS[:2]
                for n in range(17)
            },
        },
        {"batch": "wed", "sheets": {"3": PRODUCT_SHEET_ROWS, "15": PRODUCT_SHEET_ROWS}},
    ),
)
register_case(
    "header_drift",
    "week_start previous_week header change col_idx",
    [(week(2), week(0), "ann.1", "added", 2), (week(2), week(0), "bob", "removed", 1)],
    **make_form_tables(
        build_saturday_form([["SKU", "Bob", "Ann"]]),
        build_saturday_form([["Ann", "sku", "ANN"]], week_start=week(2)),
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield futures of their result rows, keyed by query name."""

    def run_case(name, data_dir):
        columns, _, tables = CASES[name]
        return collect_sorted(
            get_all_queries()[name](spark, write_tables(data_dir, **tables)), *columns
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
