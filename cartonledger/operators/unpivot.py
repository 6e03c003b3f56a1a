"""Unpivot wide allocation sheets with schema drift into long format and compute their balance."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from cartonledger.functions.numbers import sum_or_zero, to_number
from cartonledger.functions.text import is_sku
from cartonledger.operators.balance import (
    nest_allocations,
    pivot_locations,
    with_movements,
)
from cartonledger.operators.headers import (
    align_columns,
    leader_columns,
    normalize_headers,
    assign_column_leaders,
)
from cartonledger.operators.sheets import (
    FORM_SCOPE,
    get_latest_sheets,
    explode_sheet_pairs,
    select_sheets,
)
from cartonledger.rules import HEADER_ROW, DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import broadcast_if_small, splittable_join


def find_header_columns(cells: DataFrame, *headers: str) -> DataFrame:
    """For each sheet with any of ``headers`` (ignoring case), return each one's leftmost index as ``<header>_col``."""
    return (
        cells.filter((col("row_idx") == HEADER_ROW) & lower("value").isin(*headers))
        .groupBy("sheet_id")
        .agg(
            *(
                expr(
                    f"min(IF(lower(value) = '{header}', col_idx, NULL)) AS {header}_col"
                )
                for header in headers
            )
        )
    )


def data_rows(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rows below the header of each sheet in ``layouts``, joined to that sheet's layout.

    ``layouts`` has one row per ``sheet_id``, with its ``sku_col``, and should be materialized. Cells from other
    sheets are filtered out before the shuffle. Adds ``row_idx``, ``sku`` (the text in the SKU column) and ``cells``
    (a map from column index to text).
    """
    rows = (
        cells.filter(f"row_idx > {HEADER_ROW} AND value IS NOT NULL")
        .join(broadcast_if_small(layouts.select("sheet_id")), "sheet_id", "left_semi")
        .groupBy("sheet_id", "row_idx")
        .agg(expr("map_from_entries(collect_list(struct(col_idx, value))) AS cells"))
    )
    return _join_layouts(rows, layouts)


def unpivot_leader_cells(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per allocation column in ``claims``, with the cell's ``raw_value`` and parsed ``qty``."""
    cells = rows.selectExpr("*", "inline(claims)").withColumn(
        "raw_value", expr("cells[col_idx]")
    )
    return cells.withColumn("qty", to_number(col("raw_value")))


@dataclass(frozen=True)
class ProductSheets:
    """The selected Saturday and Wednesday product sheets across multiple forms.

    Attributes:
        pairs: The result of :func:`~cartonledger.operators.sheets.select_sheets`.
        cells: ``sheet_id``, ``row_idx``, ``col_idx`` and ``value``. Cells from unselected sheets are ignored.
        scope: The key columns of ``pairs`` that identify a report.
        whole_rows: The same cells as one map per ``sheet_id`` and ``row_idx``, if the source provides that format.
    """

    pairs: DataFrame
    cells: DataFrame
    leaders: Sequence[str]
    scope: Sequence[str] = FORM_SCOPE
    rules: Rules = DEFAULT_RULES
    whole_rows: DataFrame | None = None

    @classmethod
    def of_forms(
        cls,
        forms: DataFrame,
        form_sheets: DataFrame,
        cells: DataFrame,
        leaders: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> "ProductSheets":
        """Create an instance from the product sheets of the latest forms."""
        return cls(
            select_sheets(get_latest_sheets(forms, form_sheets), rules=rules),
            cells,
            leaders,
            rules=rules,
        )

    def leader_columns(self) -> DataFrame:
        """Return the columns matched to each leader, with locations assigned after aligning each sheet pair."""
        return leader_columns(
            align_columns(self.pairs, normalize_headers(self.cells)), self.leaders
        )

    @cached_property
    def layouts(self) -> DataFrame:
        """One row per sheet, with its identifying columns, ``sku_col``, ``flavor_col`` and ``claims``.

        Each claim describes an allocation column: its ``header`` and ``owners``, the leaders and locations it maps to.
        """
        columns = (
            assign_column_leaders(
                align_columns(self.pairs, normalize_headers(self.cells)), self.leaders
            )
            .groupBy("sheet_id", "col_idx", "header")
            .agg(
                expr(
                    "sort_array(collect_list(IF(leader IS NULL, NULL, struct(leader, location)))) AS owners"
                )
            )
            .groupBy("sheet_id")
            .agg(
                expr("min(col_idx) FILTER (WHERE header = 'sku') AS sku_col"),
                expr("min(col_idx) FILTER (WHERE header = 'flavor') AS flavor_col"),
                expr(
                    "collect_list(struct(col_idx, header, owners)) FILTER (WHERE size(owners) > 0) AS claims"
                ),
            )
        )
        sheets = explode_sheet_pairs(self.pairs).select(
            "sheet_id", *self.scope, "batch", "product_line", "sheet_idx"
        )
        return materialize(sheets.join(columns, "sheet_id", "left"))

    def without_sku_header(self) -> DataFrame:
        """Return the selected sheets that produce no SKU rows because they have no ``sku`` header."""
        return self.layouts.filter("sku_col IS NULL").select(
            "sheet_id", *self.scope, "batch", "product_line"
        )

    def tabs(self) -> DataFrame:
        """Return the sheets of each report: ``scope``, ``product_line`` and the Saturday ``sheet_idx``."""
        return self.layouts.filter("batch = 'sat'").select(
            *self.scope, "product_line", "sheet_idx"
        )

    def rows(self) -> DataFrame:
        """Return the :func:`data_rows` of the selected sheets."""
        if self.whole_rows is None:
            return data_rows(self.cells, self.layouts)
        return _join_layouts(
            self.whole_rows.filter(f"row_idx > {HEADER_ROW}"), self.layouts
        )

    def sku_rows(self) -> DataFrame:
        """Return the rows that have a valid SKU, adding ``flavor``."""
        return (
            self.rows()
            .filter(is_sku(col("sku"), self.rules))
            .withColumn("flavor", expr("cells[flavor_col]"))
        )

    def allocations(self) -> DataFrame:
        """Return one row per SKU row, allocation column and matched leader, including empty cells."""
        id_cols = [
            "sheet_id",
            "row_idx",
            "col_idx",
            "leader",
            *self.scope,
            "batch",
            "product_line",
        ]
        cells = unpivot_leader_cells(self.sku_rows()).selectExpr("*", "inline(owners)")
        return cells.select(*id_cols, "sku", "flavor", "location", "raw_value", "qty")

    def row_totals(self) -> DataFrame:
        """Aggregate allocations by SKU row, leader and location into a column count (``columns``) and total ``qty``."""
        return (
            self.allocations()
            .groupBy("sheet_id", "row_idx", "leader", "location", "batch", "sku")
            .agg(expr("count(*) AS columns"), sum_or_zero("qty").alias("qty"))
        )

    def report(self, movements: DataFrame, period: str = "week_start") -> DataFrame:
        """Return the balance of these sheets after applying ``movements``, with locations pivoted into columns."""
        # Use inline_outer to keep SKUs from sheets that have no leader columns.
        cells = self.sku_rows().selectExpr("*", "inline_outer(claims)")
        cells = cells.withColumn("qty", to_number(expr("cells[col_idx]"))).selectExpr(
            "*", "inline_outer(owners)"
        )
        nested_listing = nest_allocations(
            cells, [*self.scope, "sheet_idx"], self.leaders
        )
        return pivot_locations(
            with_movements(nested_listing, movements, period), self.leaders
        )


def _join_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    return splittable_join(rows, layouts, ["sheet_id"]).withColumn(
        "sku", expr("cells[sku_col]")
    )
