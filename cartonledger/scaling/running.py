"""Running aggregates over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned about evenly, each partition
is scanned independently, and the few groups that span partitions are combined with the other partitions' aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartonledger.runtime import materialize


def running_sums(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *values: str
) -> DataFrame:
    """Add ``<value>_before``, the sum over a group's preceding rows, and ``<value>_overall``, the group total.

    ``keys`` must not be null. Ties in ``order`` are broken nondeterministically.
    """
    return _scan(
        frame,
        keys,
        order,
        values,
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def running_maxima(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *values: str
) -> DataFrame:
    """Like :func:`running_sums`, but compute maxima. ``<value>_before`` is null on a group's first row."""
    return _scan(frame, keys, order, values, F.max, greatest)


def add_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    running_counts = running_sums(frame.withColumn("_row", lit(1)), keys, order, "_row")
    return running_counts.select(
        *frame.columns, (col("_row_before") + 1).alias(output_col)
    )


def compute_weighted_medians(
    frame: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's total ``weight_col`` and the ``median`` of ``value_col``, weighted by ``weight_col``."""
    before_col = f"{weight_col}_before"
    overall_col = f"{weight_col}_overall"
    return (
        running_sums(frame, keys, [value_col], weight_col)
        .filter(
            f"2 * {before_col} <= {overall_col} AND {overall_col} <= 2 * ({before_col} + {weight_col})"
        )
        .groupBy(*keys)
        .agg(
            expr(f"max({overall_col}) AS {weight_col}"),
            expr(f"min({value_col}) / 2 + max({value_col}) / 2 AS median"),
        )
    )


def _scan(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both branches below see the same partitioning.
    partitioned = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_keys = [*keys, "_range"]

    group_window = Window.partitionBy(*keys)
    preceding_segments = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_segments = group_window.orderBy(desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per shuffle partition.
    boundary_aggregates = (
        partitioned.groupBy(*segment_keys)
        .agg(*(aggregate(value).alias(value) for value in values))
        .select(
            *segment_keys,
            count("*").over(group_window).alias("_pieces"),
            struct(
                *(
                    aggregate(value).over(preceding_segments).alias(value)
                    for value in values
                )
            ).alias("_earlier"),
            struct(
                *(
                    aggregate(value).over(following_segments).alias(value)
                    for value in values
                )
            ).alias("_later"),
        )
        .filter("_pieces > 1")
    )

    segment_window = Window.partitionBy(*segment_keys)
    preceding_rows = segment_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    result_cols = []
    for value in values:
        preceding_agg = col(f"_earlier.{value}")
        following_agg = col(f"_later.{value}")
        before = combine(aggregate(value).over(preceding_rows), preceding_agg)
        overall = combine(
            aggregate(value).over(segment_window), combine(preceding_agg, following_agg)
        )
        result_cols += [
            before.alias(f"{value}_before"),
            overall.alias(f"{value}_overall"),
        ]
    return partitioned.join(
        broadcast(boundary_aggregates), segment_keys, "left"
    ).select(*frame.columns, *result_cols)
