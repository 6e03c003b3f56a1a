"""Test the workbook queries against a reference implementation that processes one folder at a time."""

from collections import Counter

import pytest

from cartonledger.operators.intake import Intake, get_current_files
from cartonledger.plans.workbooks import queries
from cartonledger.sinks.stored_table import read_published
from cartonledger.sources import workbooks as source
from tests.support import example
from tests.support.tables import (
    make_dataframe,
    sort_nulls_first,
    read_rows,
    collect_sorted,
    upload,
    write_tables,
)
from tests.support.uploads import KINDS, Uploads, number
from tests.support.workbooks import FRONT_SHEETS, build_xlsx_package, workbook


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def uploads(data_dir):
    return Uploads(data_dir)


@pytest.fixture(scope="module")
def report(uploads, tmp_path_factory):
    rows = uploads.report(tmp_path_factory.mktemp("folders"))
    assert rows
    return rows


def test_reads_all_cells_and_quarantines_unreadable_files(
    spark, data_dir, uploads, tmp_path
):
    assert collect_sorted(
        queries.scan_all_sheets(spark, data_dir, str(tmp_path))
    ) == sort_nulls_first(uploads.cells())
    files = read_rows(data_dir, "workbooks")
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    quarantined_files = collect_sorted(
        quarantine_df.filter("reason <> ''"), "file_id", "file_name"
    )
    assert quarantined_files == sorted(
        (f["file_id"], f["file_name"])
        for f in files
        if f["file_id"] not in uploads.books
    )


def test_reads_first_sheet_with_headers(spark, data_dir, uploads):
    cells = {
        (file_id, row, col): value
        for file_id, sheet_idx, row, col, _, value in uploads.cells()
        if sheet_idx == 0
    }

    def get_expected_header(file_id, col):
        *preceding_names, name = (
            cells.get((file_id, 0, n), f"unnamed: {n}").lower() for n in range(col + 1)
        )
        return (
            f"{name}.{preceding_names.count(name)}" if name in preceding_names else name
        )

    assert collect_sorted(
        queries.scan_first_sheet(spark, data_dir)
    ) == sort_nulls_first(
        (file_id, row, col, get_expected_header(file_id, col), value)
        for (file_id, row, col), value in cells.items()
        if row > 0
    )


def test_validates_every_folder(spark, data_dir, uploads):
    expected = (
        (folder, kind, *uploads.status(folder, kind))
        for folder in uploads.folders
        for kind in KINDS
    )
    assert collect_sorted(
        queries.validate_workbooks(spark, data_dir)
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("kind", ["sales", "additional", "roster"])
def test_loads_tables_and_records_rejected_files(
    spark, data_dir, uploads, kind, tmp_path
):
    def cast_numeric_columns(row):
        return [
            number(text) if name in ("quantity", "ca_allo", "tx_allo") else text
            for name, text in row.items()
        ]

    loaded_df = getattr(queries, f"load_{kind}_workbooks")(
        spark, data_dir, str(tmp_path)
    )
    assert collect_sorted(loaded_df) == sort_nulls_first(
        (folder, row_idx, uploads.current[folder, kind], *cast_numeric_columns(row))
        for folder in uploads.folders
        for row_idx, row in uploads.table(folder, kind).items()
    )
    rejected_folders = collect_sorted(
        read_published(spark, f"{tmp_path}/refused").filter("reason <> ''"), "folder"
    )
    assert rejected_folders == [
        (folder,)
        for folder in uploads.folders
        if uploads.status(folder, kind)[1] != "ok"
    ]


def test_weekly_report(spark, data_dir, report):
    assert collect_sorted(queries.weekly_report(spark, data_dir)) == sort_nulls_first(
        report
    )


@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
def test_resumed_report_matches_uninterrupted_run(spark, data_dir, uploads, report):
    totals = {}
    for folder, leader, *values in report:
        totals.setdefault((folder, leader), Counter()).update(
            rows=1, ca=values[-6], tx=values[-1]
        )
    expected = [
        (
            folder,
            leader["leader"],
            *(uploads.current[folder, kind] for kind in KINDS),
            sheet_count,
        )
        for folder in uploads.folders
        if all(uploads.status(folder, kind)[1] == "ok" for kind in KINDS)
        if (sheet_count := len(list(uploads.sheets(folder, "sat"))[4:16]))
        for leader in uploads.leaders
    ]
    assert collect_sorted(
        queries.resume_weekly_report(spark, data_dir)
    ) == sort_nulls_first(
        (*row, *(totals.get(row[:2], Counter())[name] for name in ("rows", "ca", "tx")))
        for row in expected
    )


def test_reports_each_validation_error_without_falling_back_to_older_file(spark):
    # The corrupt files are synthetic test data.
    truncated_workbook = build_xlsx_package(
        {"fine": "<row><c><v>1</v></c></row>", "broken": "<row><c>"}
    )
    saturday = workbook(
        {**FRONT_SHEETS, "b": [[], ["SKU "]], "A": [], "ok": [[], ["x", "Sku"]]}
    )
    wednesday = workbook({"A": [["sku"]], "a": [], "Stock": []})
    roster = workbook({"R": [["Name"]], "S": example.ROSTER})
    files = example.uploads("f", 0, sat=saturday, wed=wednesday, roster=roster)
    files = [file for file in files if file["kind"] != "additional"]
    workbooks_df = make_dataframe(
        spark,
        "workbooks",
        [*files, upload(-1, "f", "sales", truncated_workbook, version=2)],
    )

    intake = Intake.of(workbooks_df, get_current_files(workbooks_df))
    assert collect_sorted(intake.statuses, "kind", "file_id", "status", "lacking") == [
        ("additional", None, "missing", None),
        ("roster", 4, "bad_header", "R!sales; R!team"),
        ("sales", -1, "unreadable", None),
        ("sat", 0, "bad_header", "A!sku; b!sku"),
        ("wed", 1, "bad_header", "A!sku"),
    ]
    assert intake.table("sales").isEmpty()


@pytest.mark.parametrize("held_rows", [1, 100])
def test_truncated_file_yields_no_cells_regardless_of_buffer_size(spark, held_rows):
    # The corrupt file is synthetic test data.
    rows_xml = "<row><c><v>1</v></c></row>" * 3
    files = [
        upload(1, "f", None, build_xlsx_package({"a": rows_xml, "b": "<row><c>"})),
        upload(2, "f", None, build_xlsx_package({"a": rows_xml})),
    ]
    cells_df = source.read_valid_cells(
        make_dataframe(spark, "workbooks", files), held_rows
    )
    assert collect_sorted(cells_df, "file_id", "row_idx") == [(2, 0), (2, 1), (2, 2)]


def test_persists_only_sheets_used_by_report(spark):
    sales = workbook({"Orders": example.SALES, "Pivot": [["x"]]})
    workbooks_df = make_dataframe(
        spark, "workbooks", example.uploads("f", 0, sales=sales)
    )
    persisted_df = Intake.of(
        workbooks_df, get_current_files(workbooks_df)
    ).decoded.all_rows()
    expected = [
        (0, "LINE_A"),
        (1, "LINE_A"),
        (2, "Grants"),
        (3, "Orders"),
        (4, "Staff"),
    ]
    assert (
        collect_sorted(persisted_df.select("file_id", "sheet").distinct()) == expected
    )


def test_validation_does_not_persist_rows(spark, awkward_dir, monkeypatch):
    monkeypatch.delattr(source, "save")
    assert queries.validate_workbooks(spark, awkward_dir).collect()


def test_duplicate_headers_in_first_sheet_get_numeric_suffixes(spark, tmp_path):
    content = workbook({"S": [["Qty", None, "QTY", "qty"], [1, 2, 3, 4]]})
    cells_df = queries.scan_first_sheet(
        spark, write_tables(tmp_path, workbooks=[upload(1, "f", None, content)])
    )
    assert collect_sorted(cells_df, "value", "header") == [
        ("1", "qty"),
        ("2", "unnamed: 1"),
        ("3", "qty.1"),
        ("4", "qty.2"),
    ]
