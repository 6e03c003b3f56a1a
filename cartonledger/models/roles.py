"""Infer the role of a sheet column from its cell values, so that renamed or blank headers can be repaired."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    lit,
    lower,
    size,
    when,
)

from cartonledger.functions.numbers import to_number
from cartonledger.functions.text import match_header_leaders, string_array
from cartonledger.models.common import ModelResult, clip_amount_sql
from cartonledger.rules import HEADER_ROW
from cartonledger.runtime import materialize, spread
from cartonledger.sources.tables import collect_distinct_weeks

# Roles whose header is the role name itself. The fifth role, "leader", applies to headers starting with a leader's name.
NAMED_ROLES = ("sku", "flavor", "type", "total")

# Per-cell expressions that are averaged to profile a column.
_PROFILE_FEATURES = {
    "numeric": "int(number IS NOT NULL)",
    "coded": "int(number IS NULL AND value RLIKE '[0-9]')",
    "worded": "int(contains(value, ' '))",
    "width": "length(value)",
    "size": clip_amount_sql("abs(number)"),
    "adds_up": "int((number = to_the_left AND numbers_to_the_left > 1) IS TRUE)",
    "covers": "int((number >= to_the_left AND numbers_to_the_left > 0) IS TRUE)",
}
_SHEET_WINDOW = "OVER (PARTITION BY sheet_id)"
_ORDERED_SHEET_WINDOW = "OVER (PARTITION BY sheet_id ORDER BY col_idx)"
_FEATURES = (
    *_PROFILE_FEATURES,
    "col_idx",
    f"max(col_idx) {_SHEET_WINDOW} - col_idx",
    f"filled / max(filled) {_SHEET_WINDOW}",
    f"size / (1 + max(size) {_SHEET_WINDOW})",
    f"lag(numeric, 1, -1D) {_ORDERED_SHEET_WINDOW}",
    f"lead(numeric, 1, -1D) {_ORDERED_SHEET_WINDOW}",
    f"lag(coded, 1, -1D) {_ORDERED_SHEET_WINDOW}",
)


def infer_column_roles(
    forms: DataFrame, form_sheets: DataFrame, cells: DataFrame, leaders: Sequence[str]
) -> ModelResult:
    """Predict the role of every column in the latest week with a decision tree trained on earlier weeks.

    Headers are used only as labels, never as features. The summary reports the accuracy per role.
    """
    sheet_weeks = form_sheets.join(forms, "form_id").select("sheet_id", "week_start")
    examples = materialize(
        _build_column_features(cells)
        .join(sheet_weeks, "sheet_id")
        .join(_label_column_roles(cells, leaders), ["sheet_id", "col_idx"], "left")
    )
    is_latest_week = col("week_start") == max(
        collect_distinct_weeks(forms), default=date.max
    )
    predictions = _fit_predict(
        examples.filter(~is_latest_week & isnotnull("known_role")),
        examples.filter(is_latest_week),
    )
    predictions = predictions.select(
        "sheet_id", "col_idx", "known_role", "predicted_role"
    )
    accuracy_by_role = (
        predictions.filter("known_role IS NOT NULL")
        .groupBy("known_role")
        .agg(
            F.expr("count(*) AS columns"),
            F.expr("avg(int(predicted_role = known_role)) AS share_correct"),
        )
    )
    return ModelResult(predictions, accuracy_by_role)


def _label_column_roles(cells: DataFrame, leaders: Sequence[str]) -> DataFrame:
    header = lower("value")
    role = when(header.isin(*NAMED_ROLES), header).when(
        size(match_header_leaders(header, leaders)) > 0, "leader"
    )
    return cells.filter(col("row_idx") == HEADER_ROW).select(
        "sheet_id", "col_idx", role.alias("known_role")
    )


def _build_column_features(cells: DataFrame) -> DataFrame:
    """Build the ``features`` array for each non-empty column.

    Totals are detected by comparing each number with the sum of the numbers to its left, back to the last text cell.
    """
    row_window = "OVER (PARTITION BY sheet_id, row_idx ORDER BY col_idx)"
    block_window = "OVER (PARTITION BY sheet_id, row_idx, block ORDER BY col_idx)"
    return (
        cells.filter(f"row_idx > {HEADER_ROW} AND value IS NOT NULL")
        .withColumn("number", to_number(col("value")))
        .selectExpr("*", f"count_if(number IS NULL) {row_window} AS block")
        .selectExpr(
            "*",
            f"sum(number) {block_window} - number AS to_the_left",
            f"count(number) {block_window} - 1 AS numbers_to_the_left",
        )
        .groupBy("sheet_id", "col_idx")
        .agg(
            F.expr("count(*) AS filled"),
            *(
                F.expr(f"avg({expr}) AS {name}")
                for name, expr in _PROFILE_FEATURES.items()
            ),
        )
        .selectExpr("sheet_id", "col_idx", f"array({', '.join(_FEATURES)}) AS features")
    )


def _fit_predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    class_counts = dict(train_df.groupBy("known_role").count().collect())
    if len(class_counts) < 2:
        return inference_df.withColumn(
            "predicted_role", lit(next(iter(class_counts), None)).cast("string")
        )
    roles = sorted(class_counts)
    feature_vector = array_to_vector("features")
    label = array_position(string_array(roles), col("known_role")).cast("int") - 1
    # Balance the class weights, since most columns have the "leader" role.
    weight = get(
        lit([max(class_counts.values()) / class_counts[role] for role in roles]), label
    )
    tree = DecisionTreeClassifier(maxDepth=7, weightCol="weight", seed=0)
    # The tree samples its candidate splits, so training is only deterministic with a fixed row order.
    sorted_df = spread(train_df, "sheet_id").sortWithinPartitions("sheet_id", "col_idx")
    model = tree.fit(
        sorted_df.withColumns(
            {"features": feature_vector, "label": label, "weight": weight}
        )
    )
    predictions = model.transform(inference_df.withColumn("features", feature_vector))
    return predictions.withColumn(
        "predicted_role", get(string_array(roles), col("prediction").cast("int"))
    )
