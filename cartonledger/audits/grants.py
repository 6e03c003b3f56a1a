"""Duplicate detection for grants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartonledger.operators.sales import POSITION_KEYS


def repeated_grants(grants: DataFrame) -> DataFrame:
    """Find credited grants with the same position, timestamp and cartons, and compute the resulting overcount.

    Equal-sized grants in the same week are common, so grants without a timestamp are never treated as duplicates.
    """
    return (
        grants.filter("cartons <> 0 AND granted_at IS NOT NULL")
        .groupBy(*POSITION_KEYS, "granted_at", "cartons")
        .agg(expr("count(*) AS entries"), expr("min(entry_id) AS first_entry_id"))
        .filter("entries > 1")
        .withColumn("overcount", expr("(entries - 1) * cartons"))
    )
