"""Fit an allocation to recent sales while preserving each SKU's supply and each team's quota.

This is matrix scaling: ``planned = SKU factor * preference * leader factor``. Given the leader factors, each SKU's
factor is determined by its own row, so only the leader factors are unknown. Their logarithms minimize the convex
objective ``sum(supply * log(preference . factors)) - quota . log(factors)``.

As in distributed model fitting, each iteration aggregates the objective and its derivatives over the SKUs on the
executors. Only these aggregates, whose size depends solely on the number of weeks and leaders, are collected to the
driver. Newton's method converges in a few iterations, whereas alternating row and column scaling can take thousands.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr

from cartonledger.functions.text import string_array
from cartonledger.planning.shares import with_recent_sales
from cartonledger.planning.transfers import POOL_KEYS
from cartonledger.runtime import materialize

# Each week and location is planned independently.
PLAN_KEYS = ["week_start", "location"]

# Maximum number of values collected to the driver per pass. Plans are fitted in batches to stay within this limit.
MAX_SUMS_PER_PASS = 5_000_000

# A solver has stalled after this many consecutive iterations improve neither its objective nor its maximum error.
MAX_STALLED_ITERATIONS = 6

_MIN_LOG_STEP, _MAX_LOG_STEP = 0.05, 3.0
_PLANNED_SCHEMA = (
    "week_start DATE, location STRING, sku STRING, leader STRING, supply DOUBLE, quota DOUBLE, preference DOUBLE, "
    "planned DOUBLE"
)


@dataclass
class _FactorSolver:
    """Newton solver for one plan's leader factors. The factor of a leader with no quota stays at 0."""

    quota: np.ndarray
    factors: np.ndarray
    best: float = np.inf
    fallback: np.ndarray | None = None
    reach: float = _MAX_LOG_STEP
    least_miss: float = np.inf
    idle_passes: int = 0

    def advance(self, aggregates: np.ndarray, tolerance: float) -> bool:
        """Return whether the aggregates at the current factors meet the quotas; if not, update the factors."""
        num_leaders = len(self.quota)
        active = self.quota > 0
        quota = self.quota[active]
        factors = self.factors[active]
        allocated = aggregates[1 : num_leaders + 1][active]
        max_rel_error = np.max(np.abs(allocated - quota) / quota)
        if max_rel_error <= tolerance:
            return True

        objective = aggregates[0] - quota @ np.log(factors)
        self.idle_passes = (
            0
            if objective < self.best or max_rel_error < self.least_miss
            else self.idle_passes + 1
        )
        self.least_miss = min(self.least_miss, max_rel_error)
        if self.fallback is not None and not objective <= self.best + 1e-12 * abs(
            self.best
        ):
            # The Newton step overshot. Fall back to column scaling, which always improves, and reduce the step limit.
            self.factors[active], self.fallback = self.fallback, None
            self.reach = max(self.reach / 4, _MIN_LOG_STEP)
            return False

        step = _compute_newton_step(
            aggregates[num_leaders + 1 :].reshape(num_leaders, num_leaders)[
                np.ix_(active, active)
            ],
            allocated,
            quota,
        )
        step *= self.reach / max(self.reach, np.abs(step).max())
        self.best, self.fallback = objective, factors * quota / allocated
        self.factors[active], self.reach = factors * np.exp(step), min(
            2 * self.reach, _MAX_LOG_STEP
        )
        return False


def _compute_newton_step(
    gram_matrix: np.ndarray, allocated: np.ndarray, quota: np.ndarray
) -> np.ndarray:
    """Compute the log-factor update that moves ``allocated`` to ``quota`` under a linear approximation.

    Scaling all factors uniformly has no effect, so the factor of the leader with the largest quota is held fixed.
    """
    off_diagonal = gram_matrix - np.diag(gram_matrix.diagonal())
    jacobian = (np.diag(off_diagonal.sum(axis=1)) - off_diagonal) / allocated[:, None]
    free = np.arange(len(quota)) != quota.argmax()
    damped_jacobian = jacobian[np.ix_(free, free)] + 1e-14 * np.eye(free.sum())
    step = np.zeros(len(quota))
    step[free] = np.linalg.solve(damped_jacobian, (quota / allocated - 1)[free])
    return step


def fit_allocation_plan(
    positions: DataFrame,
    sold: DataFrame,
    leaders: Sequence[str],
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute ``planned`` cartons per week and location for each SKU with supply and each leader with a quota.

    A team's ``preference`` for a SKU is its recent sales plus one. Supplies are met exactly, and quotas are met within
    the relative ``tolerance``.

    Raises:
        ArithmeticError: If a plan fails to converge, for example when rounding errors exceed the tolerance.
    """
    skus_df = materialize(
        with_recent_sales(
            positions.selectExpr(
                *POOL_KEYS, "leader", "greatest(allocated, 0D) AS allocated"
            ),
            sold,
        )
        .withColumn("place", array_position(string_array(leaders), col("leader")))
        .groupBy(*POOL_KEYS)
        .agg(
            expr("sum(allocated) AS supply"),
            expr(
                "sort_array(collect_list(struct(place, allocated, 1 + recent AS preference))) AS teams"
            ),
        )
        .where("supply > 0")
        .select(*POOL_KEYS, "supply", "teams.allocated", "teams.preference")
    )
    quotas = _sum_vectors_by_plan(skus_df, "allocated")
    solvers = {
        plan: _FactorSolver(quota, quota / quota.sum())
        for plan, quota in quotas.items()
    }

    pending_plans = list(solvers)
    plans_per_pass = max(1, MAX_SUMS_PER_PASS // (len(leaders) + 1) ** 2)
    while pending_plans:
        factors = {
            plan: solvers[plan].factors for plan in pending_plans[:plans_per_pass]
        }
        partial_sums_df = skus_df.select(
            *PLAN_KEYS, "supply", "preference"
        ).mapInPandas(
            partial(_compute_derivatives, factors),
            "week_start DATE, location STRING, sums ARRAY<DOUBLE>",
        )
        aggregates = _sum_vectors_by_plan(partial_sums_df, "sums")
        converged_plans = {
            plan
            for plan in factors
            if solvers[plan].advance(aggregates[plan], tolerance)
        }
        pending_plans = [plan for plan in pending_plans if plan not in converged_plans]
        for plan in pending_plans:
            if solvers[plan].idle_passes >= MAX_STALLED_ITERATIONS:
                week, location = plan
                best_error = solvers[plan].least_miss
                raise ArithmeticError(
                    f"The plan for {location} in the week of {week} stalls {best_error:.1e} off its quotas"
                )

    fitted = {plan: (solver.quota, solver.factors) for plan, solver in solvers.items()}
    return skus_df.drop("allocated").mapInPandas(
        partial(_apply_factors, fitted, list(leaders)), _PLANNED_SCHEMA
    )


def _sum_vectors_by_plan(df: DataFrame, vector_col: str) -> dict[tuple, np.ndarray]:
    sums_pdf = (
        df.selectExpr(*PLAN_KEYS, f"posexplode({vector_col}) AS (place, value)")
        .groupBy(*PLAN_KEYS, "place")
        .agg(expr("sum(value) AS value"))
        .toArrow()
        .to_pandas()
    )
    if not np.isfinite(sums_pdf["value"]).all():
        raise ArithmeticError(
            "The allocations are too large to be planned in double precision"
        )
    return {
        plan: plan_pdf["value"].to_numpy()
        for plan, plan_pdf in sums_pdf.sort_values("place").groupby(PLAN_KEYS)
    }


def _compute_derivatives(
    factors: dict[tuple, np.ndarray], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield partial sums per batch and plan: objective term, cartons per leader and weighted Gram matrix of shares."""
    for batch in batches:
        partial_sums = []
        for plan, plan_pdf in batch.groupby(PLAN_KEYS):
            if plan in factors:
                supply = plan_pdf["supply"].to_numpy()
                weights = np.stack(plan_pdf["preference"]) * factors[plan]
                totals = weights.sum(axis=1)
                shares = weights / totals[:, None]
                gram_matrix = (shares.T * supply) @ shares
                partial_sums.append(
                    (
                        *plan,
                        np.concatenate(
                            [
                                [supply @ np.log(totals)],
                                supply @ shares,
                                gram_matrix.ravel(),
                            ]
                        ),
                    )
                )
        if partial_sums:
            yield pd.DataFrame(partial_sums, columns=[*PLAN_KEYS, "sums"])


def _apply_factors(
    fitted: dict[tuple, tuple], leaders: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for plan, plan_pdf in batch.groupby(PLAN_KEYS):
            quota, factors = fitted[plan]
            active = quota > 0
            preference = np.stack(plan_pdf["preference"])[:, active]
            weights = preference * factors[active]
            planned = (
                plan_pdf[["supply"]].to_numpy()
                * weights
                / weights.sum(axis=1, keepdims=True)
            )
            yield plan_pdf.loc[
                plan_pdf.index.repeat(active.sum()), [*POOL_KEYS, "supply"]
            ].assign(
                leader=np.tile(np.array(leaders, dtype=object)[active], len(plan_pdf)),
                quota=np.tile(quota[active], len(plan_pdf)),
                preference=preference.ravel(),
                planned=planned.ravel(),
            )
