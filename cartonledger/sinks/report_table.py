"""Report table partitioned by leader. Unlike a workbook, it has no row limit."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartonledger.functions.labels import AMOUNT_COLUMNS
from cartonledger.operators.report import SHEET_KEYS
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import join_lookup
from cartonledger.sinks.stored_table import StoredTable

SCHEMA = (
    "leader STRING, week_start DATE, product_line STRING, sku STRING, row_no INT, flavor STRING, "
    + ", ".join(f"{name} DOUBLE" for name in AMOUNT_COLUMNS)
)


class ReportTable(StoredTable):
    """Stores the output of :func:`~cartonledger.operators.report.build_allocation_report`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SCHEMA, partition="leader")

    def sheets(self) -> DataFrame:
        """Return the row count and totals of each stored sheet."""
        totals = (F.sum(name).alias(name) for name in ("ca_total", "tx_total"))
        return (
            self.read()
            .groupBy(*SHEET_KEYS)
            .agg(expr("count(*) AS stored_rows"), *totals)
        )

    def replace_leaders(self, report: DataFrame) -> None:
        """Overwrite the partitions of the leaders in ``report``, leaving other partitions untouched."""
        self.replace(report, "leaders")

    def append_sheets(self, report: DataFrame) -> DataFrame:
        """Append the new sheets in ``report`` and reject all rows of sheets that already exist.

        Returns:
            One row per incoming sheet, with a ``status`` of ``appended`` or ``refused``.
        """
        existing_sheets = (
            self.read().selectExpr(*SHEET_KEYS, "'refused' AS status").distinct()
        )
        incoming_sheets = report.select(*SHEET_KEYS).distinct()
        statuses = materialize(
            incoming_sheets.join(existing_sheets, list(SHEET_KEYS), "left").fillna(
                "appended", ["status"]
            )
        )
        new_rows = (
            join_lookup(report, statuses, SHEET_KEYS)
            .filter("status = 'appended'")
            .drop("status")
        )
        self.append(new_rows, f"sheets-{uuid.uuid4().hex}")
        return statuses
