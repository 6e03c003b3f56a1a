"""Test that the fitted plan rescales the expected preferences to match the supply and quota marginals."""

import numpy as np
import pytest

from cartonledger.planning import fitting
from cartonledger.plans.planning.queries import fit_allocation_plan
from tests.support.duck import run_sql
from tests.support.tables import week

PLAN_KEYS = ["week_start", "location"]


def assert_plan_fits(planned, positions):
    """Validate the plan against ``positions``, which holds each leader's ``allocated`` cartons and ``recent`` sales."""
    plans = dict(iter(planned.groupby(PLAN_KEYS)))
    assert (
        plans.keys()
        == positions[positions.allocated > 0].groupby(PLAN_KEYS).groups.keys()
    )
    for key, plan in plans.items():
        inputs = (
            positions.groupby(PLAN_KEYS)
            .get_group(key)
            .pivot(index="sku", columns="leader")
        )
        allocated = inputs["allocated"].clip(lower=0)
        supply, quota = (
            sums[sums > 0] for sums in (allocated.sum(axis=1), allocated.sum(axis=0))
        )
        fitted = plan.pivot(index="sku", columns="leader")
        assert (list(fitted.index), list(fitted["planned"].columns)) == (
            list(supply.index),
            list(quota.index),
        )
        np.testing.assert_allclose(plan.supply, supply[plan.sku])
        np.testing.assert_allclose(plan.quota, quota[plan.leader])
        np.testing.assert_allclose(
            fitted["preference"], 1 + inputs["recent"].loc[supply.index, quota.index]
        )
        np.testing.assert_allclose(fitted["planned"].sum(axis=1), supply, rtol=1e-6)
        np.testing.assert_allclose(fitted["planned"].sum(axis=0), quota, rtol=1e-6)
        factors = (fitted["planned"] / fitted["preference"]).to_numpy()
        assert (factors > 0).all()
        np.testing.assert_allclose(
            factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], rtol=1e-9
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_plan_satisfies_supply_and_quota_constraints(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    planned = fit_allocation_plan(spark, data_dir).toArrow().to_pandas()
    assert_plan_fits(planned, run_sql("recent_sales", data_dir).to_pandas())


def test_converges_with_opposing_preferences_and_one_plan_per_pass(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_SUMS_PER_PASS", 1)
    base_rows = [
        ("ann", "B1", 0.001, 1e9),
        ("bob", "B1", 100.0, 0.0),
        ("ann", "B2", 100.01, 0.0),
        ("bob", "B2", 0.0, 1e9),
    ]
    rows = [(week(1), location, *row) for location in ("ca", "tx") for row in base_rows]
    schema = "week_start DATE, location STRING, leader STRING, sku STRING, allocated DOUBLE, recent DOUBLE"
    positions_df = spark.createDataFrame(rows, schema)
    sold_df = positions_df.selectExpr(
        "date_sub(week_start, 7) AS week_start",
        "location",
        "leader",
        "sku",
        "recent AS sold",
    )
    planned_df = fitting.fit_allocation_plan(positions_df, sold_df, ["ann", "bob"])
    assert_plan_fits(
        planned_df.toArrow().to_pandas(), positions_df.toArrow().to_pandas()
    )


def test_raises_when_convergence_stalls(spark):
    schema = "week_start DATE, location STRING, leader STRING, sku STRING, allocated DOUBLE, sold DOUBLE"
    positions_df = spark.createDataFrame(
        [(week(0), "ca", "ann", "B1", 1.0, 0.0)], schema
    )
    with pytest.raises(ArithmeticError, match="ca in the week of 2024-09-01 stalls"):
        fitting.fit_allocation_plan(
            positions_df.drop("sold"), positions_df, ["ann"], tolerance=-1
        )
