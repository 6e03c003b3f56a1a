"""Parse allocation sheets leniently to recover quantities that the report's strict parsing would drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    count_if,
    exists,
    expr,
    length,
    levenshtein,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartonledger.functions.text import (
    is_sku,
    named_location,
    normalize_text,
    string_array,
)
from cartonledger.operators.sheets import FORM_SCOPE, get_latest_sheets
from cartonledger.operators.unpivot import (
    ProductSheets,
    unpivot_leader_cells,
    data_rows,
)
from cartonledger.rules import HEADER_ROW, DEFAULT_RULES, TX_HEADER_SUFFIX, Rules
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.scaling.joins import splittable_join

# A single token containing a digit. Excludes flavors and captions that only share a SKU prefix.
PRODUCT_CODE_PATTERN = r"^[^\s\d]*+\d\S*+$"

# Minimum name length for fuzzy matching, which allows an edit distance of 1.
MIN_FUZZY_MATCH_LENGTH = 5

# SQL conditions for each way lenient parsing of a column can differ from strict parsing (the strict_* columns).
REPAIR_CONDITIONS = {
    "tab": "strict_batch IS NULL",
    "sku_header": "sku_header <> 'sku'",
    "leader_header": "NOT startswith(claim.header, claim.leader)",
    "shared_prefix": "size(strict_owners) > 1",
    "location": "exists(strict_owners, owner -> owner.leader = claim.leader AND owner.location <> claim.location)",
}
UNRESOLVED = "unresolved"

_SHEET_WINDOW = "OVER (PARTITION BY sheet_id)"
_IS_FLAVOR_HEADER = "tidy RLIKE 'flavou?r|口味'"
_IS_LAYOUT_HEADER = "tidy IN ('type', 'total')"


def recover_allocations(
    forms: DataFrame,
    form_sheets: DataFrame,
    cells: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per quantity on any product sheet of the latest forms, regardless of sheet position or name.

    ``repairs`` lists the :data:`REPAIR_CONDITIONS` that apply to the cell, and is empty if strict parsing agrees.
    Quantities whose ``header`` matches no leader or is ambiguous are returned with a null leader as ``unresolved``.
    """
    name_window = f"OVER (PARTITION BY {', '.join(FORM_SCOPE)}, sheet)"
    is_front_sheet = f"bool_or(batch = 'sat' AND sheet_idx < {rules.first_sheet}) {name_window} AS in_front"
    sheets = (
        get_latest_sheets(forms, form_sheets)
        .drop("form_id")
        .selectExpr("*", is_front_sheet)
    )
    inferred_layouts, strict_layouts = run_concurrently(
        forms.sparkSession,
        lambda: materialize(
            sheets.join(infer_layouts(cells, leaders, rules), "sheet_id")
        ),
        lambda: ProductSheets.of_forms(
            forms, form_sheets, cells, leaders, rules
        ).layouts,
    )
    layouts = materialize(_annotate_repairs(inferred_layouts, strict_layouts))
    rows = data_rows(cells, layouts).filter(is_sku(col("sku"), rules))
    id_cols = ["sheet_id", "row_idx", "col_idx", *FORM_SCOPE, "batch", "product_line"]
    return (
        unpivot_leader_cells(
            splittable_join(rows, _resolve_product_lines(layouts, rows), ["sheet_id"])
        )
        .filter("qty IS NOT NULL")
        .selectExpr(
            *id_cols,
            "sku",
            "cells[flavor_col] AS flavor",
            "header",
            "leader",
            "location",
            "qty",
            "repairs",
        )
    )


def infer_layouts(
    cells: DataFrame, leaders: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer ``sku_col``, ``flavor_col`` and ``claims`` (the allocation columns) for every sheet that has SKUs.

    The SKU column has the normalized header ``sku``, falling back to the column with the most product codes. The
    flavor column has a header like ``flavor``, falling back to the column after the SKU column. Later columns, except
    types and totals, are included in ``claims`` even if their header matches no ``leader``.
    """
    sku_col_sql = "max_by(IF(tidy = 'sku' OR codes > 0, col_idx, NULL), struct(tidy = 'sku', codes, -col_idx))"
    flavor_col_sql = f"""coalesce(
        min(col_idx) FILTER (WHERE {_IS_FLAVOR_HEADER}),
        min(col_idx) FILTER (WHERE col_idx = sku_col + 1 AND leader IS NULL AND NOT {_IS_LAYOUT_HEADER})
    )"""
    claims_sql = f"""collect_list(struct(col_idx, header, leader, location))
        FILTER (WHERE leader IS NOT NULL OR col_idx > sku_col AND NOT {_IS_LAYOUT_HEADER} AND NOT {_IS_FLAVOR_HEADER})"""
    return (
        _infer_locations(_profile_columns(cells, leaders, rules))
        .selectExpr("*", f"{sku_col_sql} {_SHEET_WINDOW} AS sku_col")
        .groupBy("sheet_id", "sku_col")
        .agg(
            expr("max(header) FILTER (WHERE col_idx = sku_col) AS sku_header"),
            expr(f"{flavor_col_sql} AS flavor_col"),
            expr(f"{claims_sql} AS claims"),
            expr("bool_or(tidy = 'type') AS has_type"),
        )
        .filter("sku_col IS NOT NULL")
    )


def _profile_columns(
    cells: DataFrame, leaders: Sequence[str], rules: Rules
) -> DataFrame:
    """Return each column's ``header``, normalized header (``tidy``), product code count (``codes``) and ``leader``."""
    value = col("value")
    is_product_code = (
        (col("row_idx") > HEADER_ROW)
        & is_sku(value, rules)
        & value.rlike(PRODUCT_CODE_PATTERN)
    )
    return (
        cells.filter(col("row_idx") >= HEADER_ROW)
        .groupBy("sheet_id", "col_idx")
        .agg(
            expr(
                f"coalesce(lower(max(value) FILTER (WHERE row_idx = {HEADER_ROW})), '') AS header"
            ),
            count_if(is_product_code).alias("codes"),
        )
        .withColumn("tidy", normalize_text(col("header")))
        .withColumn("named", _match_header_leaders(col("tidy"), leaders))
        .withColumn(
            "leader",
            expr(
                "IF(get(named, 0).doubt <=> get(named, 1).doubt, NULL, named[0].name)"
            ),
        )
    )


def _match_header_leaders(normalized_header: Column, leaders: Sequence[str]) -> Column:
    """Rank matching leaders: whole-word matches first (``bonus`` does not match ``bon``), then fuzzy matches."""
    space = lit(" ")

    def rank_match(name: Column) -> Column:
        norm_name = normalize_text(name)
        is_fuzzy = exists(
            split(normalized_header, " "),
            lambda word: levenshtein(word, norm_name, 1) == 1,
        )
        is_exact = (norm_name != "") & contains(
            concat(space, normalized_header, space), concat(space, norm_name, space)
        )
        # Prefer the name with more words, e.g. "mary jo" over "mary". Lower ranks sort first.
        exact_rank = when(is_exact, -size(split(norm_name, " ")))
        return exact_rank.when(
            (length(norm_name) >= MIN_FUZZY_MATCH_LENGTH) & is_fuzzy, 1
        )

    ranked = transform(
        string_array(leaders),
        lambda x: struct(rank_match(x).alias("doubt"), x.alias("name")),
    )
    return sort_array(F.filter(ranked, lambda leader: leader["doubt"].isNotNull()))


def _infer_locations(columns: DataFrame) -> DataFrame:
    """Add ``location``, taken from the header if it names one and otherwise from position. The TX block starts at the
    second ``type`` column, falling back to a ``total`` between leader columns, then to the first repeated leader.
    """
    is_repeated_leader = f"leader IS NOT NULL AND (occurrence = 2 OR trim(header) = leader || '{TX_HEADER_SUFFIX}')"
    first_tx_col = f"""coalesce(
        min(IF(tidy = 'type' AND occurrence = 2, col_idx, NULL)) {_SHEET_WINDOW},
        min(IF(tidy = 'total' AND col_idx BETWEEN first_claim AND last_claim, col_idx, NULL)) {_SHEET_WINDOW},
        min(IF({is_repeated_leader}, col_idx, NULL)) {_SHEET_WINDOW}
    )"""
    with_bounds = columns.repartition("sheet_id").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY sheet_id, tidy ORDER BY col_idx) AS occurrence",
        f"min(IF(leader IS NULL, NULL, col_idx)) {_SHEET_WINDOW} AS first_claim",
        f"max(IF(leader IS NULL, NULL, col_idx)) {_SHEET_WINDOW} AS last_claim",
    )
    location_by_position = expr(f"IF(col_idx >= {first_tx_col}, 'tx', 'ca')")
    return with_bounds.withColumn(
        "location", coalesce(named_location(col("header")), location_by_position)
    )


def _annotate_repairs(
    inferred_layouts: DataFrame, strict_layouts: DataFrame
) -> DataFrame:
    """Filter to product sheets and add ``repairs`` to each claim, listing how it differs from the strict layout.

    A sheet that the report does not select counts as a product sheet if it has a leader column. A sheet named like
    one that precedes Saturday's product sheets must also have a type column, or it is treated as a summary sheet.
    """
    strict_layouts = strict_layouts.selectExpr(
        "sheet_id", "batch AS strict_batch", "claims AS strict_claims"
    )
    strict_claim_sql = (
        "get(filter(strict_claims, other -> other.col_idx = claim.col_idx), 0)"
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{repair}', NULL)"
        for repair, condition in REPAIR_CONDITIONS.items()
    )
    repairs_sql = f"IF(claim.leader IS NULL, '{UNRESOLVED}', concat_ws(',', {checks_sql})) AS repairs"
    return (
        inferred_layouts.join(strict_layouts, "sheet_id", "left")
        .filter(
            "strict_batch IS NOT NULL OR exists(claims, claim -> claim.leader IS NOT NULL)"
        )
        .filter("has_type OR NOT in_front")
        .selectExpr("*", "explode(claims) AS claim")
        .selectExpr("*", f"{strict_claim_sql}.owners AS strict_owners")
        .groupBy(*(name for name in inferred_layouts.columns if name != "claims"))
        .agg(expr(f"collect_list(struct(claim.*, {repairs_sql})) AS claims"))
    )


def _resolve_product_lines(layouts: DataFrame, rows: DataFrame) -> DataFrame:
    """Map each ``sheet_id`` to a canonical ``product_line``, preferring the Saturday spelling.

    Sheet names that differ only in case, spacing or punctuation map to the same line. An unmatched Wednesday sheet maps
    to the unmatched Saturday sheet with the largest SKU overlap, if that covers at least half of the smaller SKU set.
    """
    name_window = f"PARTITION BY {', '.join(FORM_SCOPE)}, bare"
    sheets = layouts.withColumn(
        "bare", replace(normalize_text(col("sheet")), lit(" "))
    ).selectExpr(
        "sheet_id",
        f"first(trim(sheet)) OVER ({name_window} ORDER BY batch, sheet_idx) AS product_line",
        f"min(batch) OVER ({name_window}) = max(batch) OVER ({name_window}) AS left_over",
    )
    skus = rows.selectExpr(
        "sheet_id", *FORM_SCOPE, "batch", "trim(sku) AS sku"
    ).distinct()
    skus = skus.join(sheets.filter("left_over"), "sheet_id")
    sku_counts = skus.groupBy("sheet_id").count()
    sat_skus = skus.filter("batch = 'sat'").selectExpr(
        *FORM_SCOPE, "sku", "sheet_id AS home_id", "product_line AS home"
    )
    matches = (
        splittable_join(skus.filter("batch = 'wed'"), sat_skus, [*FORM_SCOPE, "sku"])
        .groupBy("sheet_id", "home_id", "home")
        .agg(expr("count(*) AS shared"))
        .join(sku_counts, "sheet_id")
        .join(sku_counts.toDF("home_id", "home_count"), "home_id")
        .filter("2 * shared >= least(count, home_count)")
        .groupBy("sheet_id")
        .agg(expr("max_by(home, struct(shared, -home_count, -home_id)) AS home"))
    )
    return sheets.join(matches, "sheet_id", "left").selectExpr(
        "sheet_id", "coalesce(home, product_line) product_line"
    )
