"""Tests for idempotency and crash recovery of stored tables."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from cartonledger.functions.labels import AMOUNT_COLUMNS
from cartonledger.jobs.allocation_store import allocation_table, merge_revisions
from cartonledger.jobs.balance_store import BalanceSnapshotStore
from cartonledger.jobs.order_store import (
    merge_delivery,
    merge_monthly_deliveries,
    order_table,
)
from cartonledger.sinks import stored_table
from cartonledger.sinks.report_table import SCHEMA, ReportTable
from cartonledger.sinks.stored_table import StoredTable, keep_latest_by_key
from tests.support.stops import SimulatedCrash, stop_before_commit
from tests.support.tables import (
    FIRST_WEEK,
    make_allocation,
    make_timestamp,
    make_dataframe,
    make_grant,
    order,
    roster,
    count_rows_on_disk,
    collect_sorted,
    week,
)


def report(spark, *sheets, total=1.0):
    rows = [
        (leader, FIRST_WEEK, line, "B1", 1, None, *[total] * len(AMOUNT_COLUMNS))
        for leader, line in sheets
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_commits_overwrite_append_and_truncate_partitions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table", "key INT, value STRING", "key")

    def make_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    assert collect_sorted(table.read()) == []
    table.replace(make_df((1, "a"), (2, "b")), "first")
    snapshot_df = table.read()
    for _ in range(2):
        table.append(make_df((1, "c"), (-3, "d")), "second")
    assert collect_sorted(table.read({"1"})) == [(1, "a"), (1, "c")]

    with stop_before_commit(table, "third"), pytest.raises(SimulatedCrash):
        table.replace(make_df((1, "lost")), "third")
    table.replace(make_df((1, "e")), "fourth", {"1", "2"})
    assert collect_sorted(table.read()) == [(-3, "d"), (1, "e")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]
    assert table.labels() == ["first", "second", "fourth"]
    assert [
        Path(commit_dir).name.split(".")[1] for commit_dir in table.unused_commits()
    ] == ["first", "third"]

    table.compact()
    assert (collect_sorted(table.read()), table.labels()[-1]) == (
        [(-3, "d"), (1, "e")],
        "fourth",
    )
    assert len(table.unused_commits()) == 4


def test_appends_trigger_compaction_and_reads_skip_older_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FEW_COMMITS", 3)
    table = StoredTable(
        spark, str(tmp_path), "key INT, value INT", fold=keep_latest_by_key("key")
    )
    for batch in range(5):
        table.append(
            spark.sql(f"SELECT {batch % 3} AS key, {batch} AS value"), f"batch-{batch}"
        )
    assert table.labels() == ["batch-2", "batch-3", "batch-4"]

    with patch.object(stored_table, "find", wraps=stored_table.find) as find_spy:
        assert collect_sorted(table.read()) == [(0, 3), (1, 4), (2, 2)]
    listed_dirs = {
        Path(folder).name
        for (_, folder, pattern), _ in find_spy.call_args_list
        if "commit" in pattern
    }
    assert listed_dirs == {"generation=0000000004"}

    with stop_before_commit(table, "batch-4"), pytest.raises(SimulatedCrash):
        table.compact()
    assert collect_sorted(table.read(only=spark.sql("SELECT 1 AS key"))) == [(1, 4)]


def test_replacing_one_leader_does_not_rewrite_other_partitions(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.replace_leaders(
        report(spark, ("007", "0102"), ("zoë/*", "0102"), ("zoë/*", "L"))
    )
    files_before = table.read({"007"}).inputFiles()
    table.replace_leaders(report(spark, ("zoë/*", "L"), total=2.0))
    assert collect_sorted(table.read(), "leader", "product_line", "ca_total") == [
        ("007", "0102", 1),
        ("zoë/*", "L", 2),
    ]
    assert files_before and table.read({"007"}).inputFiles() == files_before


def test_append_rejects_existing_sheet_without_rewriting_it(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.append_sheets(report(spark, ("ann", "L")))
    files_before = set(table.read().inputFiles())
    incoming_df = report(spark, ("ann", "L"), ("ann", "l"), total=2.0)
    assert collect_sorted(
        table.append_sheets(incoming_df), "product_line", "status"
    ) == [("L", "refused"), ("l", "appended")]
    assert collect_sorted(table.append_sheets(incoming_df), "status") == [
        ("refused",),
        ("refused",),
    ]
    assert collect_sorted(table.read(), "product_line", "ca_total") == [
        ("L", 1),
        ("l", 2),
    ]
    assert files_before < set(table.read().inputFiles())


def test_merge_revisions_is_atomic_and_idempotent(spark, tmp_path):
    table = allocation_table(spark, str(tmp_path))
    initial_rows = [
        make_allocation(sku="B0", qty=5),
        make_allocation(product_line="M", sku=None),
        make_allocation(week_start=week(1)),
    ]
    table.append(make_dataframe(spark, "allocations", initial_rows), "opening")
    rows_before = collect_sorted(table.read())
    revisions_df = make_dataframe(
        spark,
        "allocations",
        [
            make_allocation(qty=2),
            make_allocation(qty=2),
            make_allocation(batch="wed", qty=None),
        ],
    )

    with stop_before_commit(table, "revised"), pytest.raises(SimulatedCrash):
        merge_revisions(table, revisions_df)
    assert collect_sorted(table.read()) == rows_before

    assert collect_sorted(merge_revisions(table, revisions_df)) == [
        (FIRST_WEEK, "sat", "L", "replaced", 2, 1, 4, 5),
        (FIRST_WEEK, "sat", "M", "kept", 1, 0, 1, 1),
        (FIRST_WEEK, "wed", "L", "inserted", 1, 1, 0, 0),
        (week(1), "sat", "L", "kept", 1, 1, 1, 1),
    ]
    merged_rows = collect_sorted(table.read())
    merge_revisions(table, revisions_df)
    assert collect_sorted(table.read()) == merged_rows


def test_delivery_merge_resumes_after_crash_and_handles_out_of_order_data(
    spark, tmp_path
):
    original_line = order(line_id=1, received_at=make_timestamp(1))
    updated_line = order(
        line_id=1, received_at=make_timestamp(35), week_start=week(5), sku=None
    )
    other_line = order(line_id=2, received_at=make_timestamp(65), week_start=week(9))
    exports_df = make_dataframe(
        spark, "sales_orders", [original_line, updated_line, other_line]
    )
    table = order_table(spark, str(tmp_path))

    with stop_before_commit(table, "2024-10"), pytest.raises(SimulatedCrash):
        merge_monthly_deliveries(table, exports_df)
    assert [name[:7] for name in merge_monthly_deliveries(table, exports_df)] == [
        "2024-10",
        "2024-11",
    ]
    assert merge_monthly_deliveries(table, exports_df) == []

    merge_delivery(
        table,
        make_dataframe(spark, "sales_orders", [original_line, other_line]),
        "sent-again",
    )
    assert collect_sorted(table.read()) == [
        tuple(updated_line.values()),
        tuple(other_line.values()),
    ]


def test_correction_with_same_month_and_row_count_is_upserted_without_full_rewrite(
    spark, tmp_path
):
    table = order_table(spark, str(tmp_path))
    merge_monthly_deliveries(
        table,
        make_dataframe(spark, "sales_orders", [order(line_id=1), order(line_id=2)]),
    )
    corrected_lines = [
        order(line_id=1, quantity=7, received_at=make_timestamp(2)),
        order(line_id=3),
    ]
    assert merge_monthly_deliveries(
        table, make_dataframe(spark, "sales_orders", corrected_lines)
    )
    assert not merge_monthly_deliveries(
        table, make_dataframe(spark, "sales_orders", corrected_lines[::-1])
    )
    assert collect_sorted(table.read(), "line_id", "quantity") == [
        (1, 7),
        (2, 1),
        (3, 1),
    ]
    assert count_rows_on_disk(tmp_path) == 4


def test_repeated_refresh_does_not_double_count(spark, tmp_path):
    grants_df = make_dataframe(
        spark,
        "additional",
        [
            make_grant(ca_allo="1", granted_at=None),
            make_grant(ca_allo="2", granted_at=make_timestamp(7)),
        ],
    )
    order_lines = [
        order(quantity=cartons, received_at=make_timestamp(day))
        for cartons, day in ((3, 6), (4, 7), (9, 30))
    ]
    orders_df = make_dataframe(spark, "sales_orders", order_lines)
    store = BalanceSnapshotStore(
        spark,
        str(tmp_path),
        make_dataframe(spark, "roster", roster(("Al", "Ann"))),
        ["ann"],
    )
    store.close(
        make_dataframe(spark, "allocations", [make_allocation(qty=10)]),
        grants_df,
        orders_df,
    )

    store.refresh(grants_df, orders_df.filter(col("quantity") < 9))
    store.refresh(grants_df, orders_df)
    assert collect_sorted(store.restatements()) == [
        (FIRST_WEEK, "ann", "L", "B1", "ca", 8, 2, 13, -3, True)
    ]
    assert collect_sorted(store.table.read(), "location", "additional", "sold") == [
        ("ca", 3, 16),
        ("tx", 0, 0),
    ]
