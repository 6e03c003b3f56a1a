"""Validate the five workbooks in each weekly folder and load them into typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lower, when

from cartonledger.functions.numbers import to_number
from cartonledger.functions.text import string_array
from cartonledger.operators.headers import suffix_duplicate_headers
from cartonledger.operators.sheets import select_sheets
from cartonledger.operators.unpivot import ProductSheets
from cartonledger.rules import BATCHES, HEADER_ROW, DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import splittable_join
from cartonledger.sources.workbooks import (
    DecodedWorkbooks,
    build_sheet_selector,
    read_sheet_names,
)

# Required headers by file kind. Checked on the product sheets of batch files and on the first sheet of other files.
REQUIRED_HEADERS = {
    "sat": ("sku",),
    "wed": ("sku",),
    "additional": ("sku", "manager", "ca_allo", "tx_allo"),
    "sales": (
        "sku",
        "item name",
        "sales person",
        "warehouse",
        "usage unit",
        "quantity",
    ),
    "roster": ("sales", "team"),
}
NUMERIC_HEADERS = ("ca_allo", "tx_allo", "quantity")
FILE_KINDS = tuple(REQUIRED_HEADERS)

_SHEET_ID_SQL = "concat(file_id, '/', sheet_idx) AS sheet_id"


def get_current_files(
    workbooks: DataFrame, kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Return the current ``file_id`` and ``file_name`` per ``folder`` and ``kind``, or nulls if there is no file.

    The current file has the highest version, with ties broken by highest id. There is no fallback to older files.
    For files on disk, version ties are broken by latest save time first, and a file with a ``name_fault`` takes
    precedence over all others so that validation rejects it.
    """
    is_on_disk = "name_fault" in workbooks.columns
    rank_sql = (
        "name_fault, version, saved_ns"
        if is_on_disk
        else "string(NULL) AS name_fault, version"
    )
    latest_file_exprs = (
        f"struct('{kind}' AS kind, max(struct({rank_sql}, file_id, file_name)) FILTER (WHERE kind = '{kind}') AS file)"
        for kind in kinds
    )
    return (
        workbooks.groupBy("folder")
        .agg(expr(f"array({', '.join(latest_file_exprs)}) AS files"))
        .selectExpr("folder", "inline(files)")
        .select("folder", "kind", "file.file_id", "file.file_name", "file.name_fault")
    )


def validate_files(
    files: DataFrame, outlines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a validation ``status`` to each file from :func:`get_current_files`.

    The status is ``missing``, ``bad_name``, ``unreadable``, ``bad_header`` or ``ok``. ``lacking`` lists missing headers
    as ``sheet!header``, ``reason`` holds the error message, and ``complete`` is true if every file in the folder is ok.
    """
    folder_window = "OVER (PARTITION BY folder)"
    product_tabs = f"slice(tabs, {rules.first_sheet + 1}, {rules.last_sheet - rules.first_sheet + 1})"
    checked_tabs = f"""CASE kind
        WHEN 'sat' THEN {product_tabs}
        WHEN 'wed' THEN filter(tabs, tab -> array_contains(product_lines, tab.sheet))
        ELSE slice(tabs, 1, 1)
    END"""
    missing = "array_except(needed, transform(map_values(tab.top_rows[header_row]), text -> lower(text)))"
    errors = f"flatten(transform({checked_tabs}, tab -> transform({missing}, header -> tab.sheet || '!' || header)))"
    status = """CASE
        WHEN file_id IS NULL THEN 'missing'
        WHEN name_fault IS NOT NULL THEN 'bad_name'
        WHEN fault IS NOT NULL THEN 'unreadable'
        WHEN lacking IS NOT NULL THEN 'bad_header'
        ELSE 'ok'
    END"""
    error_message = "coalesce(name_fault, fault, 'lacks the header(s) ' || lacking)"
    reason = f"IF(file_id IS NULL, 'no such file was uploaded', {error_message})"
    kind = col("kind")
    required = coalesce(
        *(
            when(kind == name, string_array(headers))
            for name, headers in REQUIRED_HEADERS.items()
        )
    )
    return (
        files.join(outlines, "file_id", "left")
        .selectExpr(
            "*",
            f"max(IF(kind = 'sat', {product_tabs}.sheet, NULL)) {folder_window} AS product_lines",
        )
        .withColumns(
            {
                "needed": required,
                "header_row": when(kind.isin(*BATCHES), HEADER_ROW).otherwise(0),
            }
        )
        .selectExpr(
            "*", f"nullif(array_join(sort_array({errors}), '; '), '') AS lacking"
        )
        .selectExpr(
            *files.columns,
            "tabs",
            f"{status} AS status",
            "lacking",
            f"{reason} AS reason",
        )
        .selectExpr("*", f"every(status = 'ok') {folder_window} AS complete")
    )


@dataclass(frozen=True)
class Intake:
    """Decoded workbook uploads and their validation results.

    Attributes:
        statuses: The result of :func:`validate_files`.
    """

    decoded: DecodedWorkbooks
    statuses: DataFrame
    rules: Rules = DEFAULT_RULES

    @classmethod
    def of(
        cls, workbooks: DataFrame, files: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> "Intake":
        """Decode and validate files from :func:`get_current_files`, keeping rows only for sheets a report needs."""
        decoded = DecodedWorkbooks.of(
            workbooks, materialize(_select_required_sheets(workbooks, files, rules))
        )
        return cls(
            decoded,
            materialize(validate_files(files, decoded.outlines(), rules)),
            rules,
        )

    def refusals(self) -> DataFrame:
        """Return the files that failed validation, each with an actionable ``reason`` for the planner."""
        invalid_files = self.statuses.filter("status <> 'ok'")
        return invalid_files.select(
            "folder", "kind", "file_id", "file_name", "status", "reason"
        )

    def complete_folders(self) -> "Intake":
        """Return an intake filtered to the folders in which every file is valid."""
        return Intake(self.decoded, self.statuses.filter("complete"), self.rules)

    def table(self, kind: str) -> DataFrame:
        """Return the typed data rows of the valid files of one kind, regardless of column order and header case.

        Each row keeps its sheet position as ``row_idx``, or as ``ord`` for a roster.
        """
        aliases = {
            header: header.replace(" ", "_") for header in REQUIRED_HEADERS[kind]
        }
        col_idx_exprs = (
            f"array_min(map_keys(map_filter(tabs[0].top_rows[0], (_, text) -> lower(text) = '{header}'))) AS {name}"
            for header, name in aliases.items()
        )
        layouts = self._sound(kind).selectExpr("folder", "file_id", *col_idx_exprs)
        rows = splittable_join(
            self.decoded.all_rows().filter("sheet_idx = 0 AND row_idx > 0"),
            layouts,
            ["file_id"],
        )
        position = "bigint(row_idx) AS ord" if kind == "roster" else "row_idx"
        raw = rows.selectExpr(
            "folder",
            position,
            "file_id",
            *(f"cells[{name}] AS {name}" for name in aliases.values()),
        )
        return raw.withColumns(
            {name: to_number(col(name)) for name in aliases if name in NUMERIC_HEADERS}
        )

    def product_sheets(self, leaders: Sequence[str]) -> ProductSheets:
        """Return the product sheets of the valid Saturday and Wednesday files, scoped to one report per folder."""
        forms = self._sound(*BATCHES)
        tabs = forms.selectExpr(
            "folder",
            "file_id",
            "kind AS batch",
            "posexplode(tabs.sheet) AS (sheet_idx, sheet)",
        )
        pairs = select_sheets(
            tabs.selectExpr("*", _SHEET_ID_SQL), ["folder"], self.rules
        )
        rows = (
            self.decoded.all_rows()
            .join(forms, "file_id", "left_semi")
            .selectExpr(_SHEET_ID_SQL, "row_idx", "cells")
        )
        cells = rows.selectExpr(
            "sheet_id", "row_idx", "explode(cells) AS (col_idx, value)"
        )
        return ProductSheets(
            pairs, cells, leaders, ["folder"], self.rules, whole_rows=rows
        )

    def _sound(self, *kinds: str) -> DataFrame:
        return self.statuses.filter((col("status") == "ok") & col("kind").isin(*kinds))


def extract_first_sheet_fields(workbooks: DataFrame) -> DataFrame:
    """Return each file's first sheet in long format: one row per cell below row 0, with its column ``header``.

    Headers are lowercased and duplicates are suffixed (``sku``, ``sku.1``), so the result can be pivoted on them.
    """
    decoded = DecodedWorkbooks.of(
        workbooks,
        workbooks.select("file_id", build_sheet_selector(0, 0).alias("wanted")),
    )
    readable = decoded.outlines().filter("fault IS NULL")
    raw_headers = readable.selectExpr(
        "file_id AS sheet_id", "explode_outer(tabs[0].top_rows[0]) AS (col_idx, name)"
    )
    headers = (
        suffix_duplicate_headers(raw_headers.withColumn("name", lower("name")))
        .groupBy(col("sheet_id").alias("file_id"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(col_idx, header)) FILTER (WHERE col_idx >= 0)) AS headers"
            )
        )
    )
    header_sql = "coalesce(headers[col_idx], concat('unnamed: ', col_idx)) AS header"
    return (
        splittable_join(decoded.all_rows().filter("row_idx > 0"), headers, ["file_id"])
        .selectExpr("*", "explode(cells) AS (col_idx, value)")
        .selectExpr("file_id", "row_idx", "col_idx", header_sql, "value")
    )


def _select_required_sheets(
    workbooks: DataFrame, files: DataFrame, rules: Rules
) -> DataFrame:
    """Select Saturday's product sheets by position, Wednesday's by matching name, and the first sheet otherwise."""
    files = files.filter("file_id IS NOT NULL")
    sat_files = files.filter("kind = 'sat'")
    sat_sheet_names = (
        read_sheet_names(workbooks, sat_files)
        .join(sat_files, "file_id")
        .select("folder", "names")
    )
    product_lines = F.slice(
        "names", rules.first_sheet + 1, rules.last_sheet - rules.first_sheet + 1
    )
    sheet_selector = (
        when(
            col("kind") == "sat",
            build_sheet_selector(rules.first_sheet, rules.last_sheet),
        )
        .when(col("kind") == "wed", build_sheet_selector(0, -1, product_lines))
        .otherwise(build_sheet_selector(0, 0))
    )
    return files.join(sat_sheet_names, "folder", "left").select(
        "file_id", sheet_selector.alias("wanted")
    )
