"""Derived input tables shared by multiple queries."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartonledger.operators.balance import (
    active_positions,
    apply_movements,
    movements,
    net_positions,
    get_weekly_movements,
)
from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.report import packed_report
from cartonledger.operators.sales import credited_lines, sold_by_leader
from cartonledger.operators.sheets import get_latest_sheets, select_sheets
from cartonledger.operators.unpivot import ProductSheets
from cartonledger.rules import Rules
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.sources.tables import read_inputs, load_rules

SALES_TABLES = ("sales_orders", "roster", "leaders")
BALANCE_TABLES = ("allocations", "additional", *SALES_TABLES)
FORM_TABLES = ("forms", "form_sheets", "sheet_cells")


@dataclass(frozen=True)
class Books:
    """Balance inputs (allocations, plus grants and order lines attributed to teams) and the views derived from them."""

    allocations: DataFrame
    grants: DataFrame
    credited: DataFrame
    leaders: list[str]
    rules: Rules

    @property
    def moved(self) -> DataFrame:
        """Grants and order lines combined into one movements table."""
        return movements(self.grants, self.credited)

    def balance(self) -> DataFrame:
        """Return the remaining cartons per product line."""
        return apply_movements(self.allocations, self.moved, self.leaders, self.rules)

    def packed_report(self) -> DataFrame:
        """Return the numbered report rows, each containing the measures for all leaders."""
        return packed_report(self.allocations, self.moved, self.leaders, self.rules)

    def positions(self) -> DataFrame:
        """Return the remaining cartons per SKU."""
        return net_positions(self.allocations, self.moved, self.leaders, self.rules)

    def active_positions(self) -> DataFrame:
        """Return the positions, excluding those with no activity."""
        return active_positions(self.allocations, self.moved, self.leaders, self.rules)

    def with_weekly_sales(self) -> tuple["Books", DataFrame]:
        """Return a copy backed by materialized weekly sales, and those sales for all SKUs, listed or not.

        The copy reuses the weekly sales to avoid rescanning the orders.
        """
        weekly_sales = materialize(sold_by_leader(self.credited))
        return (
            replace(self, credited=weekly_sales.withColumnRenamed("sold", "cartons")),
            weekly_sales,
        )


def read_balance_inputs(spark: SparkSession, data_dir: str) -> Books:
    """Read the inputs needed to compute the balance."""
    allocations, additional, orders, roster, leaders = read_inputs(
        spark, data_dir, *BALANCE_TABLES
    )
    rules = load_rules(data_dir)
    attributed_sales = credited_lines(orders, roster, leaders, rules)
    return Books(
        allocations,
        get_credited_grants(additional, leaders),
        attributed_sales,
        leaders,
        rules,
    )


def read_attributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines that are attributed to a team."""
    return credited_lines(
        *read_inputs(spark, data_dir, *SALES_TABLES), rules=load_rules(data_dir)
    )


def read_sheet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Saturday product sheets of the latest forms, paired with the matching Wednesday sheets."""
    sheets = get_latest_sheets(*read_inputs(spark, data_dir, "forms", "form_sheets"))
    return select_sheets(sheets, rules=load_rules(data_dir))


def read_product_sheets(spark: SparkSession, data_dir: str) -> ProductSheets:
    """Read the paired product sheets of the latest forms, together with their cells."""
    return ProductSheets.of_forms(
        *read_inputs(spark, data_dir, *FORM_TABLES, "leaders"),
        rules=load_rules(data_dir)
    )


def read_form_report(
    spark: SparkSession, data_dir: str
) -> tuple[ProductSheets, DataFrame]:
    """Return the product sheets and their balance, pivoted by location."""
    forms, form_sheets, cells, *movement_inputs = read_inputs(
        spark, data_dir, *FORM_TABLES, "additional", *SALES_TABLES
    )
    sheets = ProductSheets.of_forms(
        forms,
        form_sheets,
        cells,
        leaders=movement_inputs[-1],
        rules=load_rules(data_dir),
    )
    weekly_movements, _ = run_concurrently(
        spark,
        lambda: get_weekly_movements(*movement_inputs, rules=load_rules(data_dir)),
        lambda: sheets.layouts,
    )
    return sheets, sheets.report(weekly_movements)
