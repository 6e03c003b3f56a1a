"""Entry points that run the streaming jobs over all available input.

When rerun with the same ``output``, each job resumes with the files added to its input tables since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cartonledger.runtime import make_unique_path
from cartonledger.sources.tables import read_inputs, load_rules, stream_table
from cartonledger.streaming.alerts import OversellAlerts
from cartonledger.streaming.balance import IncrementalBalance
from cartonledger.streaming.daily import DailyCartons
from cartonledger.streaming.dedupe import OrderEvents
from cartonledger.streaming.readiness import FolderReadinessTracker
from cartonledger.streaming.runner import run_available_now
from cartonledger.streaming.uptake import GrantUptake


def stream_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update every team's balance as orders and grants arrive."""
    allocations, roster, leaders = read_inputs(
        spark, data_dir, "allocations", "roster", "leaders"
    )
    job = IncrementalBalance(
        spark,
        output or make_unique_path(spark, "live-balance"),
        roster,
        leaders,
        load_rules(data_dir),
    )
    job.open(allocations)
    run_available_now(
        job.follow(
            stream_table(spark, data_dir, "additional"),
            stream_table(spark, data_dir, "sales_orders"),
        )
    )
    return job.read()


def stream_dedupe_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the order lines and corrections that are repeated in the exports."""
    job = OrderEvents(spark, output or make_unique_path(spark, "order-events"))
    run_available_now(job.follow(stream_table(spark, data_dir, "sales_orders")))
    return job.events.read()


def stream_oversell_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert each time incoming orders push a team over its allocation of a SKU."""
    *limits, roster, leaders = read_inputs(
        spark, data_dir, "allocations", "additional", "roster", "leaders"
    )
    job = OversellAlerts(
        spark,
        output or make_unique_path(spark, "oversell-alerts"),
        roster,
        leaders,
        load_rules(data_dir),
    )
    job.open(*limits)
    run_available_now(job.follow(stream_table(spark, data_dir, "sales_orders")))
    return job.finish()


def stream_daily_cartons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum each team's daily cartons from lines that arrive within two days; late lines go to ``set_aside``."""
    roster, leaders = read_inputs(spark, data_dir, "roster", "leaders")
    job = DailyCartons(
        spark,
        output or make_unique_path(spark, "daily-cartons"),
        roster,
        leaders,
        load_rules(data_dir),
    )
    run_available_now(job.follow(stream_table(spark, data_dir, "sales_orders")))
    return job.figures()


def stream_additional_uptake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute how much of each additional grant its team sold within three days."""
    roster, leaders = read_inputs(spark, data_dir, "roster", "leaders")
    job = GrantUptake(
        spark,
        output or make_unique_path(spark, "grant-uptake"),
        roster,
        leaders,
        load_rules(data_dir),
    )
    run_available_now(
        job.follow(
            stream_table(spark, data_dir, "additional"),
            stream_table(spark, data_dir, "sales_orders"),
        )
    )
    return job.read()


def stream_folder_readiness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each folder received all five inputs and how many later uploads made its report stale."""
    job = FolderReadinessTracker(
        spark, output or make_unique_path(spark, "folder-watch")
    )
    run_available_now(job.follow(stream_table(spark, data_dir, "workbooks")))
    return job.status.read()
