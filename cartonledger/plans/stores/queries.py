"""Queries that write and incrementally update persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartonledger.jobs.allocation_store import allocation_table, merge_revisions
from cartonledger.jobs.balance_store import BalanceSnapshotStore
from cartonledger.jobs.order_store import merge_monthly_deliveries, order_table
from cartonledger.operators.report import SHEET_KEYS, build_allocation_report
from cartonledger.plans.inputs import (
    BALANCE_TABLES,
    read_balance_inputs,
    read_product_sheets,
)
from cartonledger.runtime import run_concurrently, make_unique_path
from cartonledger.sinks.report_table import ReportTable
from cartonledger.sources.tables import (
    read_inputs,
    read_table,
    load_rules,
    collect_distinct_weeks,
)


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report partitioned by leader, overwrite only the first leader's partition, and return the table."""
    inputs = read_balance_inputs(spark, data_dir)
    packed_report = inputs.packed_report()
    table = ReportTable(spark, output or make_unique_path(spark, "report-table"))
    table.replace_leaders(build_allocation_report(packed_report, inputs.leaders))
    table.replace_leaders(build_allocation_report(packed_report, inputs.leaders[:1]))
    return table.read()


def append_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report without its latest week, then append the latest two weeks, rejecting existing sheets.

    Returns every stored sheet with its append status, row count and totals.
    """
    inputs = read_balance_inputs(spark, data_dir)
    packed_report = inputs.packed_report()
    report = build_allocation_report(packed_report, inputs.leaders)
    weeks = collect_distinct_weeks(packed_report)
    week_col = col("week_start")
    table = ReportTable(spark, output or make_unique_path(spark, "report-table"))
    table.initialize(report.filter(~week_col.isin(weeks[-1:])))
    statuses = table.append_sheets(report.filter(week_col.isin(weeks[-2:])))
    sheets = (
        table.sheets()
        .join(statuses, list(SHEET_KEYS), "left")
        .fillna("kept", ["status"])
    )
    return sheets.select(*SHEET_KEYS, "status", "stored_rows", "ca_total", "tx_total")


def merge_revised_forms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the uploaded forms into the stored allocation table, replacing the sheets they revise."""
    table = allocation_table(
        spark, output or make_unique_path(spark, "allocation-table")
    )
    revisions, _ = run_concurrently(
        spark,
        read_product_sheets(spark, data_dir).allocations,
        lambda: table.initialize(read_table(spark, data_dir, "allocations")),
    )
    return merge_revisions(table, revisions)


def merge_sales_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the monthly order exports into a table with the latest state of each order line, and return it."""
    table = order_table(spark, output or make_unique_path(spark, "order-table"))
    merge_monthly_deliveries(table, read_table(spark, data_dir, "sales_orders"))
    return table.read()


def refresh_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot each week's closing balance, apply late-arriving orders and grants, and return the restatements."""
    allocations, additional, orders, roster, leaders = read_inputs(
        spark, data_dir, *BALANCE_TABLES
    )
    output = output or make_unique_path(spark, "closed-balances")
    store = BalanceSnapshotStore(
        spark, output, roster, leaders, rules=load_rules(data_dir)
    )
    store.close(allocations, additional, orders)
    store.refresh(additional, orders)
    return store.restatements()
