"""Parse, sum and round numeric values from spreadsheet cells."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

# ASCII digits with an optional sign, decimal point and exponent, optionally padded with ASCII whitespace.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def to_number(text: Column) -> Column:
    """Parse a cell as a finite double, or return null if it is not a valid number.

    A plain cast is too permissive: it accepts ``5d`` and ``NaN`` and turns ``1e999`` into infinity.
    """
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0.0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 instead of null if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def round_half_even(amount: Column) -> Column:
    """Round to the nearest whole number, with ties to even. Adding zero normalizes -0.0 to 0.0."""
    return rint(amount) + 0.0
