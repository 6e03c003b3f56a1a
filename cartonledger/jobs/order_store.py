"""Upsert overlapping exports into a stored table that holds the latest version of each order line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, xxhash64

from cartonledger.operators.sales import get_latest_lines
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.sources.tables import SCHEMAS
from cartonledger.storage import find, make_folder

_COLUMNS = [field.split()[0] for field in SCHEMAS["sales_orders"].split(", ")]
_DELIVERIES_DIR = "_deliveries"


def order_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the order table at ``path``. Lines are deduplicated to their latest version on read and on compaction."""
    return StoredTable(
        spark,
        path,
        SCHEMAS["sales_orders"],
        fold=lambda df: get_latest_lines(df.select(*_COLUMNS)),
    )


def list_merged_deliveries(table: StoredTable) -> list[str]:
    """Return the names of the deliveries already merged into the table."""
    return [name for _, name in find(table.spark, table.path, f"{_DELIVERIES_DIR}/*")]


def merge_delivery(table: StoredTable, delivery: DataFrame, delivery_name: str) -> None:
    """Upsert a delivery's order lines, at a cost proportional to the size of the delivery."""
    table.append(get_latest_lines(delivery.select(*_COLUMNS)), delivery_name)
    make_folder(table.spark, f"{table.path}/{_DELIVERIES_DIR}/{delivery_name}")


def merge_monthly_deliveries(table: StoredTable, exports: DataFrame) -> list[str]:
    """Merge each calendar month of ``received_at`` that is not yet in the table, and return the new delivery names.

    A delivery name consists of the month and an order-independent checksum of its rows, so any change to a month's
    data triggers another merge, but reordering its rows does not.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*_COLUMNS, *map(isnull, _COLUMNS)).cast("decimal(38, 0)")
    monthly_checksums = exports.groupBy(expr("trunc(date(received_at), 'month')")).agg(
        F.sum(row_hash)
    )
    month_by_delivery = {
        f"{month:%Y-%m}-{int(checksum) % 2**64:016x}": month
        for month, checksum in sorted(monthly_checksums.collect())
    }
    merged_names = set(list_merged_deliveries(table))
    pending_names = [name for name in month_by_delivery if name not in merged_names]
    for name in pending_names:
        merge_delivery(
            table, _filter_received_month(exports, month_by_delivery[name]), name
        )
    return pending_names


def _filter_received_month(exports: DataFrame, month: date) -> DataFrame:
    """Filter to one month of ``received_at``, using a range predicate that is pushed down to the Parquet scan."""
    start = f"TIMESTAMP_NTZ '{month.isoformat()}'"
    return exports.filter(
        f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
    )
