"""Shared model utilities: the result type, the holdout period and input clipping."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

TEST_WEEKS = 4

# Default cap on amounts used as model inputs, so that their sums stay finite.
MAX_AMOUNT = 1e15

# Training runs until convergence, but Spark still requires a maximum iteration count.
UNLIMITED_ITERATIONS = 2**31 - 1


class ModelResult(NamedTuple):
    """A model's ``predictions`` and a small ``summary`` table of evaluation metrics or fitted parameters."""

    predictions: DataFrame
    summary: DataFrame


def get_first_test_week(calendar: Sequence[date]) -> date:
    """Return the first week of the holdout period, which covers the last ``TEST_WEEKS`` weeks of a sorted calendar."""
    return min(calendar[-TEST_WEEKS:], default=date.max)


def clip_amount_sql(amount_sql: str, max_amount: float = MAX_AMOUNT) -> str:
    """Return a SQL expression that clips an amount to [0, ``max_amount``] for use as a model input."""
    return f"least(greatest({amount_sql}, 0D), {float(max_amount)}D)"
