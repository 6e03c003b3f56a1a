"""Test that each streaming query matches its reference SQL across multiple batches and a mid-batch failure."""

import os
from datetime import timedelta
from operator import itemgetter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cartonledger.plans.streams import queries
from cartonledger.scaling.running import running_sums
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.sources.tables import stream_table
from cartonledger.streaming.alerts import OversellAlerts
from cartonledger.streaming.daily import DailyCartons
from cartonledger.streaming.runner import run_available_now
from cartonledger.streaming.uptake import GRANTS_SCHEMA, SALES_SCHEMA, grant_uptake
from tests.support.awkward import generate_edge_case_tables
from tests.support.duck import diff_against_sql
from tests.support.stops import stop_after_commit, stop_before_commit
from tests.support.tables import (
    append_parquet_file,
    make_allocation,
    make_timestamp,
    make_dataframe,
    leaders,
    order,
    roster,
    count_rows_on_disk,
    collect_sorted,
    upload,
    write_tables,
)


def write_tables_in_two_batches(tmp_path, streamed_tables, in_arrival_order=False):
    """Write the edge-case tables, holding back half the rows of each streamed table.

    Return the data directory and a callback that appends the remaining rows.
    """
    tables = generate_edge_case_tables()
    if in_arrival_order:
        orders = sorted(tables["sales_orders"], key=itemgetter("received_at"))
        batches = {
            "sales_orders": (orders[: len(orders) // 2], orders[len(orders) // 2 :])
        }
    else:
        batches = {
            name: (tables[name][1::2], tables[name][::2]) for name in streamed_tables
        }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {name: first_batch for name, (first_batch, _) in batches.items()},
    )

    def append_second_batch():
        for name, (_, second_batch) in batches.items():
            append_parquet_file(data_dir, name, second_batch)

    return data_dir, append_second_batch


@pytest.mark.parametrize(
    ("name", "streamed", "stop", "table"),
    [
        (
            "stream_balance",
            ["sales_orders", "additional"],
            stop_after_commit,
            "movements",
        ),
        ("stream_oversell_alerts", ["sales_orders"], stop_before_commit, "limits"),
        ("stream_daily_cartons", ["sales_orders"], stop_before_commit, "days"),
        (
            "stream_additional_uptake",
            ["sales_orders", "additional"],
            stop_after_commit,
            "sales",
        ),
        ("stream_folder_readiness", ["workbooks"], stop_after_commit, "uploads"),
    ],
)
def test_restart_processes_rows_exactly_once(
    spark, tmp_path, name, streamed, stop, table
):
    data_dir, append_second_batch = write_tables_in_two_batches(
        tmp_path, streamed, in_arrival_order=name == "stream_oversell_alerts"
    )
    query = getattr(queries, name)
    output_dir = f"{tmp_path}/out"
    query(spark, data_dir, output_dir)
    append_second_batch()
    with stop(StoredTable(spark, f"{output_dir}/{table}", ""), "batch-1"):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(spark, data_dir, output_dir)
    assert diff_against_sql(query(spark, data_dir, output_dir), data_dir, name) == []


def test_dedupe_state_survives_restart_and_files_with_old_mtime_are_read(
    spark, tmp_path
):
    data_dir, append_second_batch = write_tables_in_two_batches(
        tmp_path, ["sales_orders"]
    )
    append_parquet_file(data_dir, "sales_orders", [order(quantity=0.0)])
    queries.stream_dedupe_sales(spark, data_dir, f"{tmp_path}/out")
    append_second_batch()
    append_parquet_file(
        data_dir,
        "sales_orders",
        [order(quantity=-0.0, received_at=make_timestamp(5000))],
    )
    os.utime(f"{data_dir}/sales_orders.parquet/part-2.parquet", (1e9, 1e9))
    events_df = queries.stream_dedupe_sales(spark, data_dir, f"{tmp_path}/out")
    assert diff_against_sql(events_df, data_dir, "stream_dedupe_sales") == []


def test_timestamp_split_across_batches_raises_no_false_alert_and_returns_rearm_alert(
    spark, tmp_path
):
    for batch in ([(1, 9)], [(1, -6), (2, 3), (3, 1), (4, -4), (5, 8)]):
        append_parquet_file(
            tmp_path,
            "sales_orders",
            [
                order(received_at=make_timestamp(day), quantity=qty)
                for day, qty in batch
            ],
        )
        job = OversellAlerts(
            spark,
            f"{tmp_path}/out",
            make_dataframe(spark, "roster", roster(("Al", "Ann"))),
            ["ann"],
        )
        job.open(
            make_dataframe(spark, "allocations", [make_allocation(qty=5)]),
            make_dataframe(spark, "additional"),
        )
        run_available_now(
            job.follow(stream_table(spark, str(tmp_path), "sales_orders"))
        )
    for alerts_df in (job.finish(), job.finish(), job.alerts.read()):
        assert collect_sorted(alerts_df, "received_at", "sold_so_far") == [
            (make_timestamp(2), 6),
            (make_timestamp(5), 11),
        ]

    job.alerts.compact()
    job.limits.compact()
    later_orders = [
        order(received_at=make_timestamp(day), quantity=qty)
        for day, qty in [(6, -7), (7, 2)]
    ]
    append_parquet_file(tmp_path, "sales_orders", later_orders)
    run_available_now(job.follow(stream_table(spark, str(tmp_path), "sales_orders")))
    assert collect_sorted(job.finish(), "received_at", "sold_so_far") == [
        (make_timestamp(2), 6),
        (make_timestamp(5), 11),
        (make_timestamp(7), 6),
    ]

    append_parquet_file(
        tmp_path, "sales_orders", [order(received_at=make_timestamp(6))]
    )
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        run_available_now(
            job.follow(stream_table(spark, str(tmp_path), "sales_orders"))
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_balance",
        "stream_oversell_alerts",
        "stream_dedupe_sales",
        "stream_folder_readiness",
    ],
)
def test_single_row_batch_writes_incrementally(spark, tmp_path, name):
    ids = range(50)
    data_dir = write_tables(
        tmp_path / "in",
        leaders=leaders("ann", "bob"),
        roster=roster(("Al", "Ann")),
        allocations=[make_allocation(sku=f"B{n}") for n in ids],
        sales_orders=[
            order(line_id=n, sku=f"B{n}", received_at=make_timestamp(0, n)) for n in ids
        ],
        workbooks=[upload(n, f"folder {n}", "sat") for n in ids],
    )
    getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")
    initial_row_count = count_rows_on_disk(tmp_path / "out")
    append_parquet_file(
        data_dir, "sales_orders", [order(received_at=make_timestamp(4), quantity=9)]
    )
    append_parquet_file(data_dir, "workbooks", [upload(99, "folder 1", "wed")])
    getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")
    assert 1 <= count_rows_on_disk(tmp_path / "out") - initial_row_count <= 4


def test_unskewed_positions_skip_range_partitioning(spark, awkward_dir):
    with patch(
        "cartonledger.streaming.alerts.running_sums", wraps=running_sums
    ) as running_sums_spy:
        alerts_df = queries.stream_oversell_alerts(spark, awkward_dir)
    assert (
        diff_against_sql(alerts_df, awkward_dir, "stream_oversell_alerts") == []
        and not running_sums_spy.called
    )


def test_skewed_positions_produce_same_alerts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartonledger.streaming.alerts.LINES_PER_TASK", 2)
    data_dir, append_second_batch = write_tables_in_two_batches(
        tmp_path, ["sales_orders"], in_arrival_order=True
    )
    with patch(
        "cartonledger.streaming.alerts.running_sums", wraps=running_sums
    ) as running_sums_spy:
        queries.stream_oversell_alerts(spark, data_dir, f"{tmp_path}/out")
        append_second_batch()
        alerts_df = queries.stream_oversell_alerts(spark, data_dir, f"{tmp_path}/out")
    assert (
        diff_against_sql(alerts_df, data_dir, "stream_oversell_alerts") == []
        and running_sums_spy.called
    )


def test_uptake_window_is_microsecond_exact_despite_large_adjacent_sales(spark):
    window_start = make_timestamp(1, 5)
    window_end = make_timestamp(4, 5)
    microsecond = timedelta(microseconds=1)
    amounts = {
        window_start - microsecond: 1e18,
        window_start: 1.0,
        window_end - microsecond: 2.0,
        window_end: 1e18,
    }
    sales_df = spark.createDataFrame(
        [
            ("ann", "ca", "B1", timestamp, 1, amount)
            for timestamp, amount in amounts.items()
        ],
        SALES_SCHEMA,
    )
    grants = [
        (entry_id, location, "ann", "B1", 3.0, window_start, None, None, None)
        for entry_id, location in ((1, "ca"), (2, "tx"))
    ]
    uptake_df = grant_uptake(spark.createDataFrame(grants, GRANTS_SCHEMA), sales_df)
    assert collect_sorted(uptake_df, "entry_id", "lines", "sold", "used_up") == [
        (1, 2, 3, True),
        (2, 0, 0, False),
    ]


def test_late_and_undated_lines_are_quarantined(spark, tmp_path):
    timestamps = [
        (make_timestamp(0, 23), make_timestamp(2, 23)),
        (make_timestamp(0, 23), make_timestamp(3)),
        (None, make_timestamp(3)),
        (make_timestamp(2), make_timestamp(3)),
    ]
    order_lines = [
        order(line_id=n, ordered_at=ordered_at, received_at=received_at)
        for n, (ordered_at, received_at) in enumerate(timestamps)
    ]
    append_parquet_file(tmp_path, "sales_orders", order_lines[:2])
    append_parquet_file(tmp_path, "sales_orders", order_lines[2:])
    job = DailyCartons(
        spark,
        f"{tmp_path}/out",
        make_dataframe(spark, "roster", roster(("Al", "Ann"))),
        ["ann"],
    )
    run_available_now(
        job.follow(
            stream_table(spark, str(tmp_path), "sales_orders", files_per_batch=1)
        )
    )

    assert job.days.labels() == ["batch-0", "batch-1"]
    assert collect_sorted(job.set_aside.read(), "line_id", "reason") == [
        (1, "late"),
        (2, "undated"),
    ]
    assert collect_sorted(job.figures(), "sale_day", "lines") == [
        (make_timestamp(0).date(), 1),
        (make_timestamp(2).date(), 1),
    ]
    assert collect_sorted(job.figures(closed_only=True), "sale_day") == [
        (make_timestamp(0).date(),)
    ]
