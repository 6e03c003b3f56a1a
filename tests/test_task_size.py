"""Test that partition count grows with table size while partition size stays bounded.

The target task size is lowered so that small test tables behave like large ones.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from cartonledger.analytics.positions import carry_forward_stock
from cartonledger.jobs.order_store import merge_delivery, order_table
from cartonledger.plans.catalog import get_all_queries, sql_files
from cartonledger.runtime import save
from cartonledger.scaling import task_size
from cartonledger.sources.tables import read_table, stream_table
from cartonledger.streaming.dedupe import OrderEvents
from cartonledger.streaming.runner import run_available_now
from tests.support.duck import diff_against_sql
from tests.support.tables import (
    append_parquet_file,
    make_allocation,
    make_dataframe,
    leaders,
    order,
    roster,
    settings,
    week,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
QUERIES = [
    "propose_allocation",
    "oversell_risk",
    "stream_dedupe_sales",
    "merge_sales_exports",
    "midweek_shortfalls",
    "net_positions",
    "carry_forward_balance",
    "fit_allocation_plan",
    "oversold_streaks",
    "team_rebalancing",
    "top_oversold_positions",
]


@pytest.fixture(autouse=True)
def default_task_size(spark):
    yield
    for key in (
        MAX_PARTITION_BYTES_KEY,
        ADVISORY_PARTITION_SIZE_KEY,
        INITIAL_PARTITION_NUM_KEY,
        MIN_PARTITION_NUM_KEY,
    ):
        spark.conf.unset(key)


@pytest.fixture
def large_dir(spark, tmp_path):
    """Write 400 SKUs that one team oversells for two weeks, and tune the session for much larger tables."""
    task_size.tune_partition_sizes(
        spark, max(10, spark.sparkContext.defaultParallelism) * task_size.TASK_BYTES
    )
    sku_weeks = [
        {"week_start": week(n), "sku": f"B{sku}"}
        for n in range(2)
        for sku in range(400)
    ]
    return write_tables(
        tmp_path,
        leaders=leaders("ann", "bob"),
        roster=roster(("Al", "Ann")),
        allocations=[
            make_allocation(leader=leader, **row)
            for row in sku_weeks
            for leader in ("ann", "bob")
        ],
        sales_orders=[
            order(line_id=n, quantity=3.0, **row) for n, row in enumerate(sku_weeks)
        ],
    )


def get_largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_max_partition_size_does_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**16)
    max_partition_sizes = []
    # Without these overrides, AQE partitions the smaller table by core count instead of target task size.
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    with settings(
        spark,
        {
            f"{coalesce_prefix}.minPartitionSize": "1k",
            f"{coalesce_prefix}.parallelismFirst": False,
        },
    ):
        for line_ids in (range(20_000), range(20_000, 100_000)):
            append_parquet_file(
                tmp_path, "sales_orders", [order(line_id=n) for n in line_ids]
            )
            distinct_df = read_table(spark, str(tmp_path), "sales_orders").distinct()
            max_partition_sizes.append(
                max(
                    row_count
                    for _, row_count in distinct_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
            )
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_tuning_skips_small_tables_and_preserves_finer_partition_settings(spark):
    with settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: "1G",
            ADVISORY_PARTITION_SIZE_KEY: "64k",
            "spark.sql.shuffle.partitions": 5_000,
        },
    ):
        task_size.tune_partition_sizes(spark, task_size.TASK_BYTES)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1G"
        task_size.tune_partition_sizes(spark, 2**30)
        assert [
            spark.conf.get(key, None)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITION_NUM_KEY,
            )
        ] == [str(2**24), "64k", None]


@pytest.mark.parametrize("name", QUERIES)
def test_query_tunes_partition_sizes_without_changing_result(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 1_000)
    data_dir = write_tables(
        tmp_path,
        leaders=leaders("ann", "bob"),
        roster=roster(("Al", "Ann")),
        allocations=[
            make_allocation(week_start=week(n), leader=leader)
            for n in range(3)
            for leader in ("ann", "bob")
        ],
        sales_orders=[order(line_id=n, week_start=week(n % 3)) for n in range(30)],
    )
    result_df = get_all_queries()[name](spark, data_dir)
    assert (
        diff_against_sql(result_df, data_dir, name) == []
        if name in sql_files()
        else result_df.count() > 0
    )
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY)
        == spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
        == "1000"
    )
    assert int(spark.conf.get(INITIAL_PARTITION_NUM_KEY)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_oversell_risk_histories_are_not_over_coalesced(spark, large_dir):
    assert (
        get_largest_partition_fraction(
            get_all_queries()["oversell_risk"](spark, large_dir)
        )
        < 0.2
    )


def test_partition_count_scales_with_backlog_arriving_after_stream_creation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**15)
    append_parquet_file(tmp_path, "sales_orders", [order()])
    orders_stream = stream_table(spark, str(tmp_path), "sales_orders")
    job = OrderEvents(spark, str(tmp_path / "events"))
    max_partition_sizes = []
    original_append = job.events.append

    def measure_and_append(df, label):
        max_partition_sizes.append(get_largest_partition_fraction(df) * df.count())
        original_append(df, label)

    monkeypatch.setattr(job.events, "append", measure_and_append)
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    with settings(
        spark,
        {
            f"{coalesce_prefix}.minPartitionSize": "1k",
            f"{coalesce_prefix}.parallelismFirst": False,
        },
    ):
        for line_ids in (range(20_000), range(20_000, 100_000)):
            append_parquet_file(
                tmp_path, "sales_orders", [order(line_id=n) for n in line_ids]
            )
            run_available_now(job.follow(orders_stream))
    assert job.events.read().count() == 100_000
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_upserted_table_is_read_with_partitions_tuned_to_its_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**15)
    table = order_table(spark, str(tmp_path))
    for batch_name, line_ids in {
        "first": range(30_000),
        "second": range(20_000, 50_000),
    }.items():
        merge_delivery(
            table,
            make_dataframe(spark, "sales_orders", [order(line_id=n) for n in line_ids]),
            batch_name,
        )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        assert table.read().count() == 50_000
        assert get_largest_partition_fraction(table.read()) < 0.1


def test_carry_forward_is_not_over_coalesced_for_computed_or_saved_positions(
    spark, large_dir
):
    saved_positions_df = save(
        get_all_queries()["net_positions"](spark, large_dir), f"{large_dir}/positions"
    )
    for result_df in (
        get_all_queries()["carry_forward_balance"](spark, large_dir),
        carry_forward_stock(saved_positions_df),
    ):
        assert get_largest_partition_fraction(result_df) < 0.2
        assert diff_against_sql(result_df, large_dir, "carry_forward_balance") == []


def test_allocation_plan_recent_sales_are_not_over_coalesced(spark, large_dir):
    plan_df = get_all_queries()["fit_allocation_plan"](spark, large_dir)
    assert get_largest_partition_fraction(plan_df) < 0.2
    assert [row.planned for row in plan_df.collect()] == pytest.approx([1.0] * 1_600)


@pytest.mark.parametrize("name", ["oversold_streaks", "team_rebalancing"])
def test_windows_over_active_positions_are_not_over_coalesced(spark, large_dir, name):
    result_df = get_all_queries()[name](spark, large_dir)
    assert get_largest_partition_fraction(result_df) < 0.2
    assert diff_against_sql(result_df, large_dir, name) == []
