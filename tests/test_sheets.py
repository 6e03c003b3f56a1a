"""Tests for header normalization, wide-format sheets and recovery of malformed sheets."""

import pytest
from pyspark.sql.functions import col, concat, length, lit, lower, substr, when

from cartonledger.audits.changes import diff_form_versions
from cartonledger.functions.labels import AMOUNT_COLUMNS
from cartonledger.operators import wide
from cartonledger.operators.balance import get_weekly_movements
from cartonledger.operators.recovery import recover_allocations
from cartonledger.operators.sheets import get_latest_sheets, select_sheets
from cartonledger.plans.inputs import read_product_sheets
from cartonledger.plans.sheets.queries import recover_damaged_sheets
from cartonledger.sources.tables import read_inputs
from tests.support import example
from tests.support.duck import run_sql
from tests.support.tables import (
    FIRST_WEEK,
    make_form_tables,
    make_dataframe,
    make_grant,
    order,
    roster,
    collect_sorted,
)
from tests.support.workbooks import FRONT_SHEETS


def sheet(spark, headers, *rows):
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    return spark.createDataFrame(
        string_rows, ", ".join(f"c{n} STRING" for n in range(len(headers)))
    ).toDF(*headers)


def forms(spark, *uploads):
    return [
        make_dataframe(spark, name, rows)
        for name, rows in make_form_tables(*uploads).items()
    ]


def test_forms_with_4_5_and_17_sheets_yield_0_1_and_12_product_lines(spark):
    uploads = (
        {
            "folder": str(n),
            "batch": "sat",
            "sheets": dict.fromkeys(map(str, range(n)), []),
        }
        for n in (4, 5, 17)
    )
    selected_df = select_sheets(get_latest_sheets(*forms(spark, *uploads)[:2]))
    assert collect_sorted(selected_df.groupBy("folder").count()) == [
        ("17", 12),
        ("5", 1),
    ]


def test_normalize_columns_suffixes_duplicates_and_names_blank_headers(spark):
    result = wide.normalize_columns(
        sheet(spark, ["Ann", "ANN", "", "ann", " Ann", "ZOË"], range(6))
    )
    assert result.columns == ["ann", "ann.1", "unnamed: 2", "ann.2", " ann", "zoë"]
    assert result.collect() == [tuple("012345")]


def test_align_sheets_preserves_relative_position_of_added_columns(spark):
    saturday_df, wednesday_df = wide.align_sheets(
        sheet(spark, list("abxc"), "1234"), sheet(spark, list("BCy"), "567")
    )
    assert (saturday_df.columns, saturday_df.collect()) == (
        list("abxcy"),
        [("1", "2", "3", "4", None)],
    )
    assert (wednesday_df.columns, wednesday_df.collect()) == (
        list("abxcy"),
        [(None, "5", None, "6", "7")],
    )


def test_missing_leader_columns_are_added_to_both_location_blocks(spark):
    template_df = sheet(spark, ["SKU", "Type", "Ann", "Total", "Type", "Ann"])
    completed_df, missing_leaders = wide.add_missing_leader_columns(
        template_df, ["cy", "ann", "bob"]
    )
    assert missing_leaders == ["cy", "bob"]
    assert completed_df.columns == [
        "sku",
        "type",
        "ann",
        "cy",
        "bob",
        "total",
        "type.1",
        "ann.1",
        "cy.1",
        "bob.1",
    ]
    with pytest.raises(ValueError, match="CA block"):
        wide.add_missing_leader_columns(sheet(spark, ["SKU", "Ann"]), ["bob"])


def test_wide_sheets_produce_expected_report(spark):
    grants = [
        make_grant(sku=sku, manager=manager, ca_allo=str(ca), tx_allo=tx and str(tx))
        for sku, manager, ca, tx in example.ADDITIONAL[1:]
    ]
    columns = [header.lower().replace(" ", "_") for header in example.SALES[0]]
    orders = [order(**dict(zip(columns, row))) for row in example.SALES[1:]]
    tables = {
        "additional": grants,
        "sales_orders": orders,
        "roster": roster(*example.ROSTER[1:]),
    }
    movements_df = get_weekly_movements(
        *(make_dataframe(spark, name, rows) for name, rows in tables.items()),
        example.LEADERS,
    )
    saturday_df = sheet(spark, *example.SATURDAY[1:])
    wednesday_df = sheet(spark, *example.WEDNESDAY[1:])
    sheets = wide.product_sheets(
        {"A": saturday_df},
        {"A": wednesday_df, "B": wednesday_df},
        FIRST_WEEK,
        example.LEADERS,
    )
    assert (
        collect_sorted(
            sheets.report(movements_df), "leader", "sku", "flavor", *AMOUNT_COLUMNS
        )
        == example.EXPECTED_REPORT
    )


def test_form_diff_ignores_rounding_differences_from_reordered_rows(spark):
    def make_form(version, b1_amounts, b2_amount):
        rows = [["B1", amount] for amount in b1_amounts] + [["B2", b2_amount]]
        return {
            "batch": "sat",
            "version": version,
            "sheets": {"L": [[], ["SKU", "Ann"], *rows]},
        }

    form_dfs = forms(
        spark,
        make_form(1, [0.1, 0.2, 0.3], 10**15),
        make_form(2, [0.3, 0.2, 0.1], 10**15 + 1),
    )
    assert collect_sorted(
        diff_form_versions(*form_dfs, ["ann"]), "sku", "qty_before", "qty_after"
    ) == [("B2", 10**15, 10**15 + 1)]

    form_dfs = forms(
        spark, make_form(1, [10**15, 1, 1], 0), make_form(2, [10**15, 1, 2], 0)
    )
    assert collect_sorted(
        diff_form_versions(*form_dfs, ["ann"]), "sku", "qty_before", "qty_after"
    ) == [("B1", 10**15 + 2, 10**15 + 3)]


def test_recovery_repairs_each_type_of_malformed_sheet(spark):
    valid_headers = [
        "SKU",
        "Flavor",
        "Type",
        "Tam",
        "Bon",
        "Total",
        "Type",
        "Tam",
        "Bon",
    ]
    header_overrides = {
        "sound": {},
        "renamed": {0: "Item Code", 1: "Taste"},
        "padded": {0: "SKU ", 3: " Tam"},
        "extended": {7: "Tam Promo"},
        "one type": {6: None, 8: "Bon "},
        "no boundary": {5: "Bonus", 6: None},
    }

    def make_grid(overrides):
        headers = [
            overrides.get(col_idx, header)
            for col_idx, header in enumerate(valid_headers)
        ]
        return [
            ["Title"],
            headers,
            ["B1-01", "Mint", "std", 1, 2, 3, "std", 4, 5],
            ["Subtotal", None, None, 1],
        ]

    saturday = {
        "batch": "sat",
        "sheets": FRONT_SHEETS
        | {line: make_grid(overrides) for line, overrides in header_overrides.items()},
    }
    wednesday = {
        "batch": "wed",
        "sheets": {
            " SOUND": make_grid({}),
            "Stock": [[], ["SKU", "Cartons"], ["B1-01", 9]],
        },
    }
    cells = recover_allocations(
        *forms(spark, saturday, wednesday), ["tam", "bon"]
    ).collect()
    unresolved = [
        (c.product_line, c.header, c.leader, c.qty)
        for c in cells
        if c.repairs == "unresolved"
    ]
    assert unresolved == [("no boundary", "bonus", None, 3)]
    cells = [cell for cell in cells if cell.leader]

    expected_cells = {
        ("tam", "ca", 1),
        ("bon", "ca", 2),
        ("tam", "tx", 4),
        ("bon", "tx", 5),
    }
    expected_lines = {("sat", line) for line in header_overrides} | {("wed", "sound")}
    assert sorted(
        (c.batch, c.product_line, c.sku, c.flavor, c.leader, c.location, c.qty)
        for c in cells
    ) == sorted(
        (*line, "B1-01", "Mint", *cell)
        for line in expected_lines
        for cell in expected_cells
    )
    assert {
        (c.batch, c.product_line, repair)
        for c in cells
        for repair in c.repairs.split(",")
        if repair
    } == {
        ("wed", "sound", "tab"),
        ("sat", "renamed", "sku_header"),
        ("sat", "padded", "sku_header"),
        ("sat", "padded", "leader_header"),
        ("sat", "padded", "location"),
        ("sat", "extended", "location"),
        ("sat", "one type", "location"),
    }


def test_recovery_matches_renamed_leader_columns_and_tabs(spark):
    def make_grid(sku, *headers):
        return [
            [],
            ["SKU", "Flavor", *headers],
            [sku, "Mint", *range(1, len(headers) + 1)],
        ]

    saturday = {
        "BK100": make_grid("B1", "Fena", "Team Bon", "Bon/Fenna", "TX Fenna", None),
        "CX": make_grid("C1", "Bon"),
    }
    wednesday = {
        "BK-100": make_grid("B1", "Bon"),
        "Sheet2": make_grid("C1", "Bon"),
        "New": make_grid("C9", "Bon"),
    }
    summary_sheets = dict.fromkeys(FRONT_SHEETS, make_grid("B1", "Bon"))
    form_dfs = forms(
        spark,
        {"batch": "sat", "sheets": summary_sheets | saturday},
        {"batch": "wed", "sheets": wednesday},
    )
    cells_df = recover_allocations(*form_dfs, ["fenna", "bon"])
    assert collect_sorted(
        cells_df, "batch", "product_line", "qty", "leader", "location"
    ) == [
        ("sat", "BK100", 1, "fenna", "ca"),
        ("sat", "BK100", 2, "bon", "ca"),
        ("sat", "BK100", 3, None, "ca"),
        ("sat", "BK100", 4, "fenna", "tx"),
        ("sat", "BK100", 5, None, "ca"),
        ("sat", "CX", 1, "bon", "ca"),
        ("wed", "BK100", 1, "bon", "ca"),
        ("wed", "CX", 1, "bon", "ca"),
        ("wed", "New", 1, "bon", "ca"),
    ]


def test_recovers_sample_sheets_with_corrupted_headers_and_tab_names(spark, sample_dir):
    forms_df, sheets_df, cells_df, leaders = read_inputs(
        spark, sample_dir, "forms", "form_sheets", "sheet_cells", "leaders"
    )
    value = col("value")
    is_header = col("row_idx") == 1
    should_misspell = (length(value) >= 5) & (col("sheet_id") % 2 == 0)
    renamed_leader = when(should_misspell, substr(value, lit(2))).otherwise(
        concat(lit("Team "), value)
    )
    header = (
        when(lower(value).isin(leaders), renamed_leader)
        .when(lower(value) == "sku", "Article")
        .otherwise(value)
    )
    wednesday_ids_df = forms_df.filter("batch = 'wed'").select("form_id")
    tab_name = when(
        col("form_id").isin(wednesday_ids_df), concat(lit("Sheet"), "sheet_idx")
    ).otherwise(col("sheet"))
    corrupted_dfs = sheets_df.withColumn("sheet", tab_name), cells_df.withColumn(
        "value", when(is_header, header).otherwise(value)
    )

    columns = [
        "sheet_id",
        "row_idx",
        "col_idx",
        "product_line",
        "sku",
        "leader",
        "location",
        "qty",
    ]
    baseline = set(
        collect_sorted(
            recover_allocations(forms_df, sheets_df, cells_df, leaders).filter(
                "repairs = ''"
            ),
            *columns,
        )
    )
    recovered = set(
        collect_sorted(recover_allocations(forms_df, *corrupted_dfs, leaders), *columns)
    )
    assert len(baseline & recovered) >= 0.99 * len(baseline) > 0


def test_cells_recovered_without_repairs_match_strict_unpivot(spark, sample_dir):
    columns = ["sheet_id", "row_idx", "col_idx", "sku", "leader", "location", "qty"]
    strict_cells = set(
        zip(
            *run_sql("unpivot_allocations", sample_dir)
            .select(columns)
            .to_pydict()
            .values()
        )
    )
    repairs_by_cell = {
        cell[1:]: cell[0]
        for cell in collect_sorted(
            recover_damaged_sheets(spark, sample_dir), "repairs", *columns
        )
    }
    assert all(
        (cell in strict_cells) == (repairs in ("", "shared_prefix"))
        for cell, repairs in repairs_by_cell.items()
    )
    assert 0 < len(repairs_by_cell.keys() - strict_cells) < len(repairs_by_cell) / 2


def test_cells_of_unselected_sheets_are_filtered_before_aggregation(
    spark, awkward_dir, capsys
):
    read_product_sheets(spark, awkward_dir).rows().explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("partial_collect_list")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )
