"""Window helpers for weekly time series. Each series has one row per week, so the calendar bounds partition size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import explode, expr, pmod, row_number, unix_date

from cartonledger.scaling.task_size import repartition_for_sort


def date_array(dates: Sequence[date]) -> Column:
    """Return an array literal of ``dates``, typed as ``ARRAY<DATE>`` even when empty."""
    return expr(
        f"CAST(array({', '.join(repr(day.isoformat()) for day in dates)}) AS ARRAY<DATE>)"
    )


def fill_missing_weeks(
    weekly_sales: DataFrame, series_keys: Sequence[str], calendar: Sequence[date]
) -> DataFrame:
    """Return a row per series and ``calendar`` week from the series' first week, filling missing ``sold`` with 0."""
    return (
        weekly_sales.groupBy(*series_keys)
        .agg(
            expr("min(week_start) AS first_week"),
            expr("map_from_entries(collect_list(struct(week_start, sold))) AS by_week"),
        )
        .withColumn("week_start", explode(date_array(calendar)))
        .filter("week_start >= first_week")
        .selectExpr(
            *series_keys, "week_start", "coalesce(by_week[week_start], 0D) AS sold"
        )
    )


def lookback_window(
    series_keys: Sequence[str], from_days: int, to_days: int
) -> WindowSpec:
    """Return a per-series range window from ``from_days`` to ``to_days`` before the current row's ``week_start``."""
    return (
        Window.partitionBy(*series_keys)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-from_days, -to_days)
    )


def with_streak_id(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``run``, a gaps-and-islands ID shared by consecutive weeks (exactly seven days apart) within a series."""
    epoch_day = unix_date("week_start")
    window = Window.partitionBy(*series_keys, pmod(epoch_day, 7)).orderBy("week_start")
    return repartition_for_sort(df, *series_keys).withColumn(
        "run", epoch_day - 7 * row_number().over(window)
    )
