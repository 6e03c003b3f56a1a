"""Upsert revised allocation forms into the stored allocation table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.operators.allocations import ALLOCATION_COLUMNS
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import splittable_join
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.sources.tables import SCHEMAS

# Merge key. A slice is the set of rows that one sheet of a revised form replaces.
SLICE_KEY = ("week_start", "batch", "product_line")


def allocation_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the allocation table at ``path``, partitioned by week."""
    return StoredTable(spark, path, SCHEMAS["allocations"], "week_start")


def merge_revisions(table: StoredTable, revisions: DataFrame) -> DataFrame:
    """Insert or fully replace every slice present in ``revisions``, in a single commit.

    Only week partitions with a revised slice are rewritten. The merge is idempotent.

    Returns:
        One row per stored slice, with the ``action`` taken, row and SKU counts, and carton totals before and after.
    """
    revisions = materialize(revisions.select(*ALLOCATION_COLUMNS))
    revised_keys = revisions.selectExpr(*SLICE_KEY, "true AS revised").distinct()
    previous_totals = (
        table.read().groupBy(*SLICE_KEY).agg(sum_or_zero("qty").alias("qty_before"))
    )

    unchanged_rows = splittable_join(
        table.read(table.partitions_of(revisions)), revised_keys, SLICE_KEY, "left_anti"
    )
    table.replace(unchanged_rows.unionByName(revisions), "revised-forms")

    action_expr = "CASE WHEN revised IS NULL THEN 'kept' WHEN qty_before IS NULL THEN 'inserted' ELSE 'replaced' END"
    return (
        table.read()
        .groupBy(*SLICE_KEY)
        .agg(
            expr("count(*) AS stored_rows"),
            expr("count(DISTINCT sku) AS skus"),
            sum_or_zero("qty").alias("qty"),
        )
        .join(previous_totals, list(SLICE_KEY), "left")
        .join(revised_keys, list(SLICE_KEY), "left")
        .selectExpr(
            *SLICE_KEY,
            f"{action_expr} AS action",
            "stored_rows",
            "skus",
            "qty",
            "qty_before",
        )
        .fillna(0.0, ["qty_before"])
    )
