"""Suggest a team for salespeople missing from the roster, based on the products and warehouses in their orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from cartonledger.models.common import ModelResult
from cartonledger.operators.teams import find_first_roster_matches, spellings
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.scaling.joins import splittable_join

# Name spellings that match every fifth roster entry are held out to evaluate the model.
HOLDOUT_MODULUS = 5

# Features extracted from each order line. The salesperson's name is not used.
_FEATURES = (
    "'sku', sku",
    "'line', substring_index(sku, '-', 1)",
    "'warehouse', warehouse",
    "'size', usage_unit, floor(log2(1 + abs(quantity)))",
)
# A constant feature counted once per salesperson, so that every salesperson is scored for every team.
_PRIOR_FEATURE = 0

# Pseudo-count, in order lines, that smooths each feature's team distribution towards the prior.
_SMOOTHING = 20.0


def infer_teams(
    orders: DataFrame, roster: DataFrame, leaders: Sequence[str]
) -> ModelResult:
    """Predict the team for each unmatched or held-out name spelling. The summary reports the holdout accuracy.

    The model is multinomial naive Bayes. It has a weight per SKU and team, so it grows with the product range and
    is kept as a DataFrame to join against rather than as an in-memory matrix.
    """
    salespeople, features_df = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_assign_dataset_splits(orders, roster, leaders)),
        lambda: materialize(_count_features(orders)),
    )
    labelled_df = splittable_join(
        features_df,
        salespeople.select("sales_person", "role", "known_team"),
        ["sales_person"],
    )
    train_df = labelled_df.filter("role = 'train'").withColumnRenamed(
        "known_team", "team"
    )
    feature_counts = materialize(
        train_df.groupBy("trait", "team").agg(expr("sum(seen) AS seen"))
    )
    inference_df = labelled_df.filter("role <> 'train'").select(
        "sales_person", "trait", "seen"
    )
    predictions = materialize(
        salespeople.filter("role <> 'train'").join(
            _predict_teams(inference_df, feature_counts), "sales_person", "left"
        )
    )
    accuracy = predictions.filter("role = 'test'").selectExpr(
        "count(*) AS held_out",
        "avg(int(predicted_team = known_team)) AS accuracy",
        "sum(int(predicted_team = known_team) * lines) / sum(lines) AS accuracy_by_lines",
    )
    return ModelResult(predictions, accuracy)


def _assign_dataset_splits(
    orders: DataFrame, roster: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    split_sql = f"CASE WHEN ord IS NULL THEN 'unknown' WHEN pmod(ord, {HOLDOUT_MODULUS}) = 0 THEN 'test' ELSE 'train' END"
    return (
        spellings(orders)
        .join(
            find_first_roster_matches(orders, roster).drop("lines"),
            "sales_person",
            "left",
        )
        .filter(isnull("ord") | col("team").isin(list(leaders)))
        .selectExpr(
            "sales_person", f"{split_sql} AS role", "team AS known_team", "lines"
        )
    )


def _count_features(orders: DataFrame) -> DataFrame:
    feature_hashes = ", ".join(f"xxhash64({feature})" for feature in _FEATURES)
    return (
        orders.filter("sales_person IS NOT NULL")
        .selectExpr(
            "sales_person",
            f"explode(array({_PRIOR_FEATURE}L, {feature_hashes})) AS trait",
        )
        .groupBy("sales_person", "trait")
        .agg(expr(f"IF(trait = {_PRIOR_FEATURE}, 1, count(*)) AS seen"))
    )


def _predict_teams(inference_df: DataFrame, feature_counts: DataFrame) -> DataFrame:
    """Return the most likely team and its confidence for each salesperson.

    With this smoothing, unseen feature-team pairs have zero weight, so only observed pairs need to be joined.
    """
    team_totals = feature_counts.groupBy("team").agg(expr("sum(seen) AS lines"))
    priors = team_totals.select(
        "team",
        (col("lines") / feature_counts.select(F.sum("seen")).scalar()).alias("prior"),
    )
    weights = feature_counts.join(priors, "team").selectExpr(
        "trait",
        "team",
        f"IF(trait = {_PRIOR_FEATURE}, ln(prior), log1p(seen / ({_SMOOTHING}D * prior))) AS weight",
    )
    # The features are highly correlated, so the raw odds would be overconfident. Apply temperature scaling.
    max_score, max_evidence = (
        f"max({name}) OVER (PARTITION BY sales_person)"
        for name in ("score", "evidence")
    )
    return (
        splittable_join(inference_df, weights, ["trait"])
        .groupBy("sales_person", "team")
        .agg(expr("sum(seen * weight) AS score"), expr("sum(seen) AS evidence"))
        .selectExpr("*", f"exp((score - {max_score}) / sqrt({max_evidence})) AS odds")
        .groupBy("sales_person")
        .agg(
            expr("min(struct(-score, team)).team AS predicted_team"),
            expr("1 / sum(odds) AS confidence"),
        )
    )
