"""Test that each model returns the expected rows, beats its baseline on held-out data and avoids data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cartonledger.models.demand import forecast_demand
from cartonledger.models.risk import oversell_risk
from cartonledger.models.segments import demand_segments
from cartonledger.plans.models import queries
from cartonledger.sinks.stored_table import read_published
from cartonledger.sources.tables import collect_distinct_weeks
from tests.support.duck import run_sql
from tests.support.tables import make_dataframe, order, read_rows, collect_sorted, week

POSITION_KEYS = ["week_start", "leader", "location", "sku"]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(data_dir, sample_dir):
    """Return whether model quality checks apply. The edge-case tables are random and have no signal to learn."""
    return data_dir == sample_dir


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_model_query(query):
        predictions_df = query(spark, data_dir, str(tmp_path))
        return (
            predictions_df.toArrow().to_pandas(),
            read_published(spark, f"{tmp_path}/summary").toArrow().to_pandas(),
        )

    return run_model_query


def index_by_key(df, key_cols, *value_cols):
    values_by_key = {
        tuple(row[: len(key_cols)]): tuple(row[len(key_cols) :])
        for row in df[[*key_cols, *value_cols]].to_numpy()
    }
    assert len(values_by_key) == len(df)
    return values_by_key


def test_demand_forecast(run, data_dir, is_realistic):
    forecasts, metrics = run(queries.forecast_team_demand)
    sold = (
        run_sql("sold_by_leader", data_dir)
        .to_pandas()
        .set_index(POSITION_KEYS)
        .sold.to_dict()
    )
    test_weeks = sorted(
        {line["week_start"] for line in read_rows(data_dir, "sales_orders")}
    )[-4:]
    assert index_by_key(forecasts, POSITION_KEYS, "actual", "previous") == {
        (test_week, *series_key): (
            sold.get((test_week, *series_key), 0),
            sold.get((test_week - timedelta(7), *series_key), 0),
        )
        for sale_week, *series_key in sold
        for test_week in test_weeks
        if sale_week < test_week
    }
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()

    rmse = [
        np.mean((prediction - forecasts.actual) ** 2) ** 0.5
        for prediction in (forecasts.forecast, forecasts.previous, 0)
    ]
    assert list(
        metrics.loc[0, ["rmse_model", "rmse_previous_week", "rmse_zero"]]
    ) == pytest.approx(rmse)
    assert not is_realistic or rmse[0] < min(rmse[1:])


def test_outlier_quantity_does_not_inflate_later_forecasts(spark):
    weeks = [week(offset) for offset in range(12)]
    rows = [
        (week_start, "ann", "ca", f"B{sku}", 4.0 + sku)
        for week_start in weeks
        for sku in range(5)
    ]
    rows[-11] = (*rows[-11][:4], 5_000.0)
    sold_df = spark.createDataFrame(
        rows, "week_start DATE, leader STRING, location STRING, sku STRING, sold DOUBLE"
    )
    assert all(
        3 < forecast < 25
        for (forecast,) in collect_sorted(
            forecast_demand(sold_df, weeks).predictions, "forecast"
        )
    )


def test_oversell_risk(run, data_dir, is_realistic):
    risks, metrics = run(queries.oversell_risk)
    positions = (
        run_sql("net_positions", data_dir)
        .to_pandas()
        .assign(oversold=lambda df: df.remaining < 0)
    )
    test_mask = positions.week_start.isin(sorted(set(positions.week_start))[-4:])
    assert index_by_key(risks, POSITION_KEYS, "sat", "oversold") == index_by_key(
        positions[test_mask], POSITION_KEYS, "sat", "oversold"
    )
    assert risks.risk.between(0, 1).all()

    positives = risks.oversold.sum()
    auc = (
        risks.risk.rank()[risks.oversold].sum() - positives * (positives + 1) / 2
    ) / (positives * (len(risks) - positives))
    brier_scores = [
        np.mean((prediction - risks.oversold) ** 2)
        for prediction in (risks.risk, positions[~test_mask].oversold.mean())
    ]
    *reported_scores, iterations, converged = metrics.loc[0]
    assert (
        reported_scores == pytest.approx([auc, *brier_scores], abs=1e-9)
        and iterations > 0
        and converged
    )
    assert not is_realistic or (auc >= 0.7 and brier_scores[0] < brier_scores[1])


def test_forecast_and_risk_have_no_target_week_leakage(spark, awkward_dir):
    sold_df = spark.createDataFrame(run_sql("sold_by_leader", awkward_dir))
    positions_df = spark.createDataFrame(run_sql("net_positions", awkward_dir))
    weeks = collect_distinct_weeks(sold_df)
    is_first_test_week = col("week_start") == weeks[-4]

    def perturb_test_weeks(df, *columns):
        shift = when(col("week_start") >= weeks[-4], -77).otherwise(0)
        return df.withColumns({name: col(name) + shift for name in columns})

    def collect_first_test_week(result, column):
        return [
            row[-1]
            for row in collect_sorted(
                result.predictions.where(is_first_test_week), *POSITION_KEYS, column
            )
        ]

    forecasts = [
        collect_first_test_week(forecast_demand(df, weeks), "forecast")
        for df in (sold_df, perturb_test_weeks(sold_df, "sold"))
    ]
    perturbed_df = perturb_test_weeks(
        positions_df,
        "wed",
        "additional",
        "allocated",
        "sold",
        "remaining",
        "reported_total",
    )
    risks = [
        collect_first_test_week(oversell_risk(df), "risk")
        for df in (positions_df, perturbed_df)
    ]
    assert forecasts[0] and forecasts[0] == pytest.approx(forecasts[1])
    assert risks[0] and risks[0] == pytest.approx(risks[1])


def test_team_inference(run, data_dir, is_realistic):
    teams, metrics = run(queries.infer_unknown_teams)
    leaders = {row["leader"] for row in read_rows(data_dir, "leaders")}
    ordinal_by_name = {
        row["sales"]: row["ord"]
        for row in run_sql("dedupe_roster", data_dir).to_pylist()
    }
    grouped_orders = run_sql("assign_team", data_dir).group_by(
        ["sales_person", "matched_name", "team"]
    )
    expected = {}
    for person, name, team, line_count in zip(
        *grouped_orders.aggregate([([], "count_all")]).to_pydict().values()
    ):
        if person is not None and name is None:
            expected[person,] = ("unknown", None, line_count)
        elif team in leaders and ordinal_by_name[name] % 5 == 0:
            expected[person,] = ("test", team, line_count)
    assert (
        index_by_key(teams, ["sales_person"], "role", "known_team", "lines") == expected
    )
    assert set(teams.predicted_team) <= leaders and teams.confidence.between(0, 1).all()

    held_out = teams[teams.role == "test"]
    is_correct = held_out.predicted_team == held_out.known_team
    assert metrics.accuracy[0] == pytest.approx(is_correct.mean())
    assert not is_realistic or is_correct[held_out.lines >= 50].mean() >= 0.5


def test_column_role_inference(run, data_dir, is_realistic):
    roles, metrics = run(queries.infer_column_roles)
    leaders = tuple(row["leader"] for row in read_rows(data_dir, "leaders"))
    forms, sheets, cells = (
        pd.DataFrame(read_rows(data_dir, name))
        for name in ("forms", "form_sheets", "sheet_cells")
    )
    cells = (
        forms[forms.week_start == forms.week_start.max()]
        .merge(sheets)
        .merge(cells)
        .dropna(subset="value")
    )
    headers = (
        cells[cells.row_idx == 1]
        .set_index(["sheet_id", "col_idx"])
        .value.str.lower()
        .to_dict()
    )

    def get_expected_role(header):
        is_role_name = header in ("sku", "flavor", "type", "total")
        return (
            header if is_role_name else "leader" if header.startswith(leaders) else None
        )

    non_empty_columns = set(
        zip(cells[cells.row_idx > 1].sheet_id, cells[cells.row_idx > 1].col_idx)
    )
    assert index_by_key(roles, ["sheet_id", "col_idx"], "known_role") == {
        key: (get_expected_role(headers.get(key, "")),) for key in non_empty_columns
    }
    assert set(roles.predicted_role) <= {"sku", "flavor", "type", "total", "leader"}

    recall_by_role = (
        (roles.predicted_role == roles.known_role).groupby(roles.known_role).mean()
    )
    assert dict(zip(metrics.known_role, metrics.share_correct)) == pytest.approx(
        recall_by_role.to_dict()
    )
    assert not is_realistic or (
        len(recall_by_role) == 5 and recall_by_role.mean() >= 0.8
    )


def test_demand_segments(run, data_dir, is_realistic):
    segments, means = run(queries.sku_demand_segments)
    orders = pd.DataFrame(read_rows(data_dir, "sales_orders"))
    counts = pd.crosstab(orders.sku, orders.week_start).loc[
        lambda df: df.sum(axis=1) >= 50
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = segments.set_index("sku").sort_index()
    assert segments.lines.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) == {0, 1, 2, 3}

    centroids = profiles.groupby(segments.segment).mean()
    np.testing.assert_allclose(
        means.pivot(index="segment", columns="week_start", values="mean_share"),
        centroids,
    )
    residuals = profiles.to_numpy() - centroids.loc[segments.segment].to_numpy()
    np.testing.assert_allclose(
        segments.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )
    assert (
        not is_realistic
        or (residuals**2).sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("shapes", [2, 5])
def test_identical_profiles_share_segment_and_no_segment_is_empty(spark, shapes):
    week_offsets = [0] * 300 + list(range(shapes))
    orders_df = make_dataframe(
        spark,
        "sales_orders",
        [
            order(sku=f"{n}-{sku}", week_start=week(n))
            for sku, n in enumerate(week_offsets)
        ],
    )
    assignments = {
        (sku[0], segment)
        for sku, segment in collect_sorted(
            demand_segments(orders_df, min_lines=1)[0], "sku", "segment"
        )
    }
    assert len(assignments) == shapes
    assert {segment for _, segment in assignments} == set(range(min(shapes, 4)))
