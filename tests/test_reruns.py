"""Tests for rerunning a query against the output directory of a previous run."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartonledger.jobs.weekly_report import WeeklyReport
from cartonledger.plans.catalog import get_all_queries
from cartonledger.plans.workbooks.queries import export_workbooks, weekly_report
from cartonledger.sources.tables import DataFolder
from tests.support import example
from tests.support.tables import make_form_tables, leaders, collect_sorted, write_tables
from tests.support.workbooks import FRONT_SHEETS

WRITER_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if "output" in inspect.signature(query).parameters
}


@pytest.fixture(scope="module")
def two_runs(request, spark, awkward_dir, tmp_path_factory):
    """Yield a future per selected query with the rows from two consecutive runs. Different queries run concurrently."""

    def run_twice(name, output_dir):
        return [
            collect_sorted(WRITER_QUERIES[name](spark, awkward_dir, output_dir))
            for _ in range(2)
        ]

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "two_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WRITER_QUERIES)
def test_rerun_is_idempotent(two_runs, name):
    first_run, second_run = two_runs[name].result()
    if name in ("append_report", "merge_revised_forms"):
        # These queries also report the action taken, which differs between runs. Compare only keys and stored rows.
        first_run, second_run = (
            [(*row[:3], row[4]) for row in rows] for rows in (first_run, second_run)
        )
    assert len(first_run) == len(second_run)
    for row, rerun_row in zip(first_run, second_run):
        assert rerun_row == tuple(
            pytest.approx(value, nan_ok=True) if type(value) is float else value
            for value in row
        )


def test_weekly_report_returns_only_input_folders_and_records_their_paths(
    spark, tmp_path
):
    for run_idx, folder in enumerate(["old", "周" * 100]):
        data_dir = write_tables(
            tmp_path / str(run_idx),
            workbooks=example.uploads(folder, 0),
            leaders=leaders("ann"),
        )
        assert set(
            collect_sorted(weekly_report(spark, data_dir, f"{tmp_path}/out"), "folder")
        ) == {(folder,)}
    paths = set(
        collect_sorted(
            WeeklyReport(spark, f"{tmp_path}/out", ["ann"]).ledger.read(), "path"
        )
    )
    assert [
        (tmp_path / "out" / path / "annSum.xlsx").is_file() for (path,) in paths
    ] == [True, True]


def test_export_removes_stale_workbooks_of_former_leader(spark, tmp_path):
    form = {"batch": "sat", "sheets": FRONT_SHEETS | {"L": example.SATURDAY}}
    data_dir = write_tables(tmp_path / "in", **make_form_tables(form))
    for leader_names in (["ann", "bob"], ["bob"]):
        sheets_df = export_workbooks(
            spark, DataFolder(data_dir, leader_names), f"{tmp_path}/out"
        )
        assert [
            leader for (leader,) in collect_sorted(sheets_df, "leader")
        ] == leader_names
    assert [file.name for file in tmp_path.glob("out/reports/*/*/*")] == ["bobSum.xlsx"]
