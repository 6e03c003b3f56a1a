"""End-to-end tests for the weekly report job, including crash recovery and new uploads between runs."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cartonledger.cli import main
from cartonledger.functions.labels import AMOUNT_COLUMNS, get_sheet_labels
from cartonledger.jobs.weekly_report import WeeklyReport
from cartonledger.operators.intake import get_current_files
from cartonledger.plans.catalog import get_all_queries
from cartonledger.plans.workbooks import queries
from cartonledger.sinks import xlsx
from cartonledger.sinks.stored_table import read_published
from cartonledger.sinks.workbooks import WorkbookStore, get_report_folder
from cartonledger.sources.uploads import extract_file_metadata, read_workbooks
from tests.support import example
from tests.support.duck import diff_against_sql
from tests.support.stops import SimulatedCrash, stop_before_commit
from tests.support.tables import (
    make_allocation,
    make_dataframe,
    order,
    roster,
    collect_sorted,
    upload,
    write_tables,
)
from tests.support.workbooks import FRONT_SHEETS, read_workbook, workbook

FILE_NAMES = {
    "sat": "Quota 周六 v2.xlsx",
    "wed": "Top-up Wednesday.XLSX",
    "additional": "Week 1 Additional.xlsx",
    "sales": "Sales_export.xlsx",
    "roster": "List of all sales staff.xlsx",
}


def write_example_files(folder: Path) -> None:
    folder.mkdir(parents=True)
    for kind, name in FILE_NAMES.items():
        (folder / name).write_bytes(example.FILES[kind])


def get_report_mtimes(output_dir: Path) -> dict[str, int]:
    """Return the modification time of each report file, keyed by relative path."""
    files = (file for file in (output_dir / "reports").rglob("*") if file.is_file())
    return {
        str(file.relative_to(output_dir / "reports")): file.stat().st_mtime_ns
        for file in files
    }


def test_example_files_produce_expected_workbooks(spark, tmp_path):
    write_example_files(tmp_path / "in" / "week 1")
    output_dir = tmp_path / "out 周"
    main(
        [
            "weekly-report",
            "--input",
            f"{tmp_path}/in",
            "--output",
            str(output_dir),
            "--leaders",
            "Ann",
            "bob",
        ]
    )

    assert sorted(get_report_mtimes(output_dir)) == [
        "week 1/annSum.xlsx",
        "week 1/bobSum.xlsx",
    ]
    for leader in example.LEADERS:
        rows = [
            get_sheet_labels(leader),
            *(
                [*row[1:8], None, *row[8:]]
                for row in example.EXPECTED_REPORT
                if row[0] == leader
            ),
        ]
        expected_cells = {
            (r, c): value
            for r, row in enumerate(rows)
            for c, value in enumerate(row)
            if value not in ("", None)
        }
        assert read_workbook(
            (output_dir / "reports/week 1" / f"{leader}Sum.xlsx").read_bytes()
        ) == {"LINE_A": expected_cells}


def test_reads_directory_tree_as_workbooks_table(spark, tmp_path):
    root = tmp_path / "a+b %20 周"
    write_example_files(root / "office/week")
    for name in ("~$Quota 周六 v3.xlsx", "notes.txt", "Satellite stock.xlsx"):
        (root / name).write_bytes(b"made up")
    (root / "office/week/Sales_old.xlsx").write_bytes(b"")
    os.utime(root / "office/week/Sales_old.xlsx", (1e9, 1e9))

    workbooks_df = read_workbooks(spark, str(root))
    assert collect_sorted(workbooks_df, "folder", "kind", "version", "file_name") == [
        ("(root)", None, 1, "Satellite stock.xlsx"),
        ("(root)", None, 3, "~$Quota 周六 v3.xlsx"),
        ("office/week", "additional", 1, FILE_NAMES["additional"]),
        ("office/week", "roster", 1, FILE_NAMES["roster"]),
        ("office/week", "sales", 1, FILE_NAMES["sales"]),
        ("office/week", "sales", 1, "Sales_old.xlsx"),
        ("office/week", "sat", 2, FILE_NAMES["sat"]),
        ("office/week", "wed", 1, FILE_NAMES["wed"]),
    ]
    assert (FILE_NAMES["sales"],) in collect_sorted(
        get_current_files(workbooks_df), "file_name"
    )


def test_every_file_under_root_is_read_or_quarantined(spark, tmp_path):
    valid_paths = ["_Sales v9.xlsx", "_east/Sales.xlsx", ".old/deep/a.xlsx", ".b.XLSX"]
    for name, content in {
        **dict.fromkeys(valid_paths, workbook({"S": [["x"]]})),
        "_east/empty.xlsx": b"",
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    cells_df = queries.scan_all_sheets(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert len(set(collect_sorted(cells_df, "file_id"))) == len(valid_paths)
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/quarantine"), "file_name"
    ) == [("empty.xlsx",)]


def test_files_with_same_mtime_get_distinct_ids(spark):
    files_df = spark.range(200_000).selectExpr(
        "concat('office-', id, '/Sales.xlsx') relative", "9L length", "0L saved_ns"
    )
    assert (
        extract_file_metadata(files_df).select("file_id").distinct().count() == 200_000
    )


def test_long_versions_sort_numerically_and_invalid_file_names_are_flagged(spark):
    names = [
        "a/Sales v202410061200",
        "a/Sales v2",
        "b/Sales export Wed",
        "b/Wed v5",
        f"c/Sat v{'9' * 30}",
        "c/Sat",
    ]
    rows = [(f"{name}.xlsx", 9, saved_ns) for saved_ns, name in enumerate(names)]
    files_df = extract_file_metadata(
        spark.createDataFrame(rows, "relative STRING, length BIGINT, saved_ns BIGINT")
    )
    assert collect_sorted(
        get_current_files(files_df).dropna(subset="file_id"),
        "folder",
        "file_name",
        "name_fault",
    ) == [
        ("a", "Sales v202410061200.xlsx", None),
        ("b", "Sales export Wed.xlsx", "its name fits wed and sales"),
        ("c", f"Sat v{'9' * 30}.xlsx", "its version has too many digits"),
    ]


def test_ambiguous_file_name_is_rejected_unless_paths_are_explicit(
    spark, tmp_path, capsys
):
    write_example_files(tmp_path / "in")
    paths = {kind: tmp_path / "in" / name for kind, name in FILE_NAMES.items()}
    paths["sales"] = paths["sales"].rename(tmp_path / "in" / "Sales export Wed.xlsx")
    command = ["weekly-report", "--output", f"{tmp_path}/out", "--leaders", "ann"]
    with pytest.raises(SystemExit, match="faulty or missing"):
        main([*command, "--input", f"{tmp_path}/in"])
    assert "its name fits wed and sales" in capsys.readouterr().out

    main([*command, *(f"--{kind}={path}" for kind, path in paths.items())])
    sheets = read_workbook((tmp_path / "out/reports/(root)/annSum.xlsx").read_bytes())
    assert sheets["LINE_A"][1, 6] == example.EXPECTED_REPORT[0][7]


def test_resume_reprocesses_only_unfinished_or_changed_folders(spark, tmp_path):
    files = [
        *example.uploads("same", 0),
        *example.uploads("revised", 10),
        *example.uploads("spoilt", 20),
    ]
    files += example.uploads("emptied", 30)
    report = WeeklyReport(spark, str(tmp_path), ["ann"])
    assert report.update(make_dataframe(spark, "workbooks", files), resume=True) == 4
    initial_mtimes = get_report_mtimes(tmp_path)

    files += [
        upload(50, "revised", "sales", workbook({"Orders": example.SALES[:1]})),
        upload(
            51,
            "spoilt",
            "roster",
            workbook({"Staff": [["Sales"]]}),
            file_name="staff v2.xlsx",
        ),
        upload(52, "emptied", "sat", workbook(FRONT_SHEETS)),
    ]
    workbooks_df = make_dataframe(spark, "workbooks", files)
    with stop_before_commit(report.ledger, "finished"), pytest.raises(SimulatedCrash):
        report.update(workbooks_df, resume=True)
    assert report.update(workbooks_df, resume=True) == 3

    resumed_mtimes = get_report_mtimes(tmp_path)
    assert resumed_mtimes.keys() == {"same/annSum.xlsx", "revised/annSum.xlsx"}
    assert resumed_mtimes["same/annSum.xlsx"] == initial_mtimes["same/annSum.xlsx"]
    assert collect_sorted(
        report.workbooks(), "folder", "sales_file_id", "ca_total"
    ) == [("revised", 50, 27), ("same", 3, 21)]
    assert collect_sorted(report.refusals(), "file_name", "reason") == [
        ("staff v2.xlsx", "lacks the header(s) Staff!team")
    ]
    archived_folders = {
        file.parent.name for file in tmp_path.glob("withdrawn/*/*/annSum.xlsx")
    }
    assert archived_folders == {"revised", "spoilt", "emptied"}
    assert not list(tmp_path.glob("_staging/*"))

    assert report.update(workbooks_df, resume=True) == 0
    assert get_report_mtimes(tmp_path) == resumed_mtimes

    assert (
        WeeklyReport(spark, str(tmp_path), ["bob"]).update(
            workbooks_df.filter("folder = 'same'"), resume=True
        )
        == 1
    )
    assert get_report_mtimes(tmp_path).keys() == {
        "same/bobSum.xlsx",
        "revised/annSum.xlsx",
    }


def test_failed_write_preserves_previous_workbook_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    store = WorkbookStore(spark, str(tmp_path), ["folder"])
    sheets_df = spark.createDataFrame(
        [("f", "L", 4)], "folder STRING, product_line STRING, sheet_idx INT"
    )
    amount_exprs = (f"1D AS {name}" for name in AMOUNT_COLUMNS)
    report_df = sheets_df.selectExpr(
        "*",
        "'ann' AS leader",
        "explode(array('B1', 'B2')) AS sku",
        "'Mint' AS flavor",
        *amount_exprs,
    )
    monkeypatch.setattr(xlsx, "MAX_ROWS", 2)

    store.publish(sheets_df, report_df.filter("sku = 'B2'"), ["ann"])
    with pytest.raises(PythonException, match="store this report as a table"):
        store.publish(sheets_df, report_df, ["ann"])
    assert collect_sorted(store.read_rows(sheets_df), "sku") == [("B2",)]
    assert not list(tmp_path.glob("_staging/*"))


def test_report_folder_names_are_path_safe_and_unique():
    names = ["a", "a/b", "a%2Fb", "..", ".", "", "%", "_hidden", "周" * 100, "周" * 101]
    folders = [get_report_folder([name]) for name in names]
    assert len(set(folders)) == len(names)
    assert all(
        "/" not in folder and folder[0] not in "._" and len(folder.encode()) < 255
        for folder in folders
    )


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())
    main(
        ["run", "dedupe_roster", "--data", awkward_dir, "--save", f"{tmp_path}/roster"]
    )
    assert (
        diff_against_sql(
            spark.read.parquet(f"{tmp_path}/roster"), awkward_dir, "dedupe_roster"
        )
        == []
    )
    with pytest.raises(SystemExit, match="writes nothing"):
        main(["run", "dedupe_roster", "--data", awkward_dir, "--output", str(tmp_path)])


def test_cli_accepts_leader_and_business_rule_options(spark, tmp_path, capsys):
    sale = order(sku="X1", usage_unit="box", quantity=30)
    tables = {
        "allocations": [make_allocation(sku="X1", qty=5)],
        "sales_orders": [sale],
        "roster": roster(("Al", "Ann")),
    }
    options = [
        "--data",
        write_tables(tmp_path, **tables),
        "--bars-per-carton",
        "100",
        "--sku-prefixes",
        "X",
    ]
    main(
        [
            "run",
            "net_total",
            *options,
            "--leaders",
            "Ann",
            "--save",
            f"{tmp_path}/totals",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/totals"), "location", "total"
    ) == [("ca", 2), ("tx", 0)]

    main(
        [
            "block",
            *options,
            "--leader",
            "ann",
            "--location",
            "CA",
            "--week",
            "2024-09-01",
            "--product-line",
            "L",
        ]
    )
    header, row = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert (header, row) == (
        get_sheet_labels("ann")[:7],
        ["X1", "Mint", "5.0", "0.0", "0.0", "3.0", "2.0"],
    )
