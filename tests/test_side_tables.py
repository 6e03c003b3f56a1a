"""Tests for the side tables that queries write in addition to their main output."""

import pytest

from cartonledger.plans.audits.queries import (
    additional_reconciliation,
    sales_reconciliation,
)
from cartonledger.plans.sheets.queries import (
    complete_template,
    form_balance,
    unpivot_allocations,
)
from cartonledger.sinks.stored_table import read_published
from tests.support.tables import (
    make_allocation,
    make_form_tables,
    make_grant,
    leaders,
    order,
    roster,
    collect_sorted,
    write_tables,
)
from tests.support.workbooks import FRONT_SHEETS

DROPPED_ROW_OVERRIDES = {
    "no_sku": {"sku": None, "sales_person": None},
    "no_roster_match": {"sales_person": "al"},
    "not_a_leader": {"sales_person": "Cy"},
    "other_warehouse": {"warehouse": None, "usage_unit": "pcs"},
    "other_unit": {"usage_unit": "Box"},
    "no_cartons": {"usage_unit": "box", "item_name": "10bars"},
    "unlisted_sku": {"sku": "B404"},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sheets = {
        "sound": [[], ["SKU", "Type", "Ann", "Total", "Type", "Ann"], ["B1", "x", 1]],
        "renamed": [[], ["Item Code", "Type", "Ann", "Total", "Type"], ["B1", "x", 1]],
        "one block": [[], ["SKU", "Ann"]],
        "empty": [],
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        leaders=leaders("ann", "bob"),
        roster=roster(("Al", "Ann"), ("Cy", None)),
        allocations=[make_allocation()],
        sales_orders=[
            order(line_id=n, **overrides)
            for n, overrides in enumerate([*DROPPED_ROW_OVERRIDES.values(), {}])
        ],
        additional=[
            make_grant(entry_id=1, ca_allo="2", tx_allo="tbd"),
            make_grant(entry_id=2, ca_allo=" ", tx_allo="3", manager="Ann "),
            make_grant(entry_id=3, ca_allo="4", sku=None),
        ],
        **make_form_tables({"batch": "sat", "sheets": FRONT_SHEETS | sheets}),
    )


@pytest.fixture
def recorded(spark, data_dir, tmp_path):
    def run_and_read(query, table_name, *columns):
        query(spark, data_dir, str(tmp_path))
        return collect_sorted(
            read_published(spark, str(tmp_path / table_name)), *columns
        )

    return run_and_read


def test_dropped_lines_record_first_matching_reason(recorded):
    assert recorded(
        sales_reconciliation, "dropped_lines", "line_id", "outcome"
    ) == list(enumerate(DROPPED_ROW_OVERRIDES))


def test_lost_grant_cells_exclude_blank_values(recorded):
    assert recorded(
        additional_reconciliation, "lost_cells", "entry_id", "location", "outcome"
    ) == [
        (1, "tx", "not_a_number"),
        (2, "tx", "not_a_leader"),
        (3, "ca", "unlisted_sku"),
    ]


@pytest.mark.parametrize("query", [unpivot_allocations, form_balance])
def test_sheets_without_sku_header_are_recorded(recorded, query):
    assert recorded(query, "sheets_without_sku", "product_line") == [
        ("empty",),
        ("renamed",),
    ]


def test_complete_template_records_rejected_sheets(recorded):
    assert recorded(complete_template, "refused_sheets", "product_line", "missing") == [
        ("empty", ["ann", "bob"]),
        ("one block", ["bob"]),
    ]
