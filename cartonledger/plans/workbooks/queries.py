"""XLSX workbook ingestion and export. ``data_dir`` contains either the ``workbooks`` table or the raw XLSX files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartonledger.functions.text import string_array
from cartonledger.jobs.loading import load_cells, load_table
from cartonledger.jobs.weekly_report import WeeklyReport, run_weekly_report
from cartonledger.operators.intake import (
    validate_files,
    get_current_files,
    extract_first_sheet_fields,
)
from cartonledger.operators.sheets import FORM_SCOPE
from cartonledger.plans.inputs import read_form_report
from cartonledger.runtime import make_unique_path, materialize
from cartonledger.sinks.workbooks import WorkbookStore
from cartonledger.sources.tables import read_leaders, read_table, load_rules
from cartonledger.sources.uploads import read_workbooks
from cartonledger.sources.workbooks import decode, select_no_sheets


def weekly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weekly pipeline: read five workbooks per folder, write one per leader, and return the written rows."""
    workbooks = read_workbooks(spark, data_dir)
    leaders = read_leaders(spark, data_dir)
    output = output or make_unique_path(spark, "weekly-report")
    return run_weekly_report(
        workbooks, leaders, output, rules=load_rules(data_dir)
    ).rows(workbooks)


def resume_weekly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the report from each folder's first uploads, then reprocess only the folders changed by later uploads.

    If ``output`` already contains a report, only the incremental update runs. Returns one row per workbook.
    """
    workbooks = read_workbooks(spark, data_dir)
    leaders = read_leaders(spark, data_dir)
    report = WeeklyReport(
        spark,
        output or make_unique_path(spark, "weekly-report"),
        leaders,
        rules=load_rules(data_dir),
    )
    if not report.ledger.labels():
        first_uploads = workbooks.groupBy("folder", "kind").agg(
            expr("min(struct(uploaded_at, file_id)).file_id AS file_id")
        )
        report.update(workbooks.join(first_uploads, "file_id", "left_semi"))
    report.update(workbooks, resume=True)
    return report.workbooks(workbooks)


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each weekly folder has all five files and that they are readable and have the required headers."""
    workbooks = read_workbooks(spark, data_dir)
    files = materialize(get_current_files(workbooks))
    workbook_metadata = decode(
        workbooks, files.select("file_id", select_no_sheets().alias("wanted"))
    )
    statuses = validate_files(files, workbook_metadata, rules=load_rules(data_dir))
    return statuses.select("folder", "kind", "file_id", "status", "lacking")


def scan_all_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the non-empty cells of every uploaded workbook to ``cells``; unreadable files go to ``quarantine``."""
    return load_cells(
        read_workbooks(spark, data_dir), output or make_unique_path(spark, "cells")
    )


def scan_first_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values on the first sheet of every workbook, each with its column header."""
    return extract_first_sheet_fields(read_workbooks(spark, data_dir))


def load_sales_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current order exports of all folders into one typed table and record invalid files."""
    return load_table(
        read_workbooks(spark, data_dir),
        "sales",
        output or make_unique_path(spark, "sales"),
    )


def load_additional_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current grant lists of all folders into one typed table and record invalid files."""
    return load_table(
        read_workbooks(spark, data_dir),
        "additional",
        output or make_unique_path(spark, "grants"),
    )


def load_roster_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current rosters of all folders into one table, preserving row order, and record invalid files."""
    return load_table(
        read_workbooks(spark, data_dir),
        "roster",
        output or make_unique_path(spark, "rosters"),
    )


def export_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the forms' balance as one workbook per folder, week and leader, then read back and return the sheets."""
    sheets, report = read_form_report(spark, data_dir)
    store = WorkbookStore(
        spark, output or make_unique_path(spark, "exported-workbooks"), FORM_SCOPE
    )
    store.publish(sheets.tabs(), report, sheets.leaders)
    # Remove stale output from earlier runs, for leaders who have left or forms that no longer have product sheets.
    reported_forms = (
        sheets.tabs()
        .select(*FORM_SCOPE, string_array(sheets.leaders).alias("keep"))
        .distinct()
    )
    forms = read_table(spark, data_dir, "forms").select(*FORM_SCOPE).distinct()
    store.withdraw(
        forms.join(reported_forms, list(FORM_SCOPE), "left").withColumn(
            "keep", expr("coalesce(keep, array())")
        )
    )
    return store.read_sheets(sheets.tabs())
