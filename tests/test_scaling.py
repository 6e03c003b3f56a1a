"""Tests for the large-data and skew code paths (triggered with low thresholds) and the main queries' physical plans."""

import re
import statistics
import subprocess
import sys
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import length, lit, sequence

from cartonledger.operators.allocations import get_listed_cells
from cartonledger.plans.analytics.queries import carry_forward_balance
from cartonledger.plans.audits.queries import sales_reconciliation
from cartonledger.plans.balance.queries import allocation_balance
from cartonledger.plans.catalog import get_all_queries
from cartonledger.plans.inputs import read_balance_inputs
from cartonledger.plans.sales.queries import assign_team
from cartonledger.plans.stores.queries import refresh_balance
from cartonledger.plans.streams.queries import stream_balance
from cartonledger.runtime import _to_python_values, get_checkpoint_dir
from cartonledger.scaling import components, joins
from cartonledger.scaling.components import connected_components
from cartonledger.scaling.joins import (
    broadcast_if_small,
    join_lookup,
    join_sparse_lookup,
    splittable_join,
)
from cartonledger.scaling.running import (
    compute_weighted_medians,
    running_maxima,
    running_sums,
)
from cartonledger.sinks import workbooks as sink
from cartonledger.sources import workbooks as source
from tests.support.duck import diff_against_sql
from tests.support.tables import (
    make_allocation,
    make_timestamp,
    make_dataframe,
    leaders,
    order,
    roster,
    settings,
    collect_sorted,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_executed_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_skewed_groups():
    rng = Random(1)
    sizes = {"a": 1, "b": 40, "hot": 600, "x": 2, "y": 90}
    return {
        key: [rng.randint(-9, 99) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.mark.parametrize(
    ("scan", "combine", "start"), [(running_sums, sum, 0), (running_maxima, max, None)]
)
def test_running_aggregates_span_range_partitions(spark, scan, combine, start):
    groups = make_skewed_groups()
    rows = [
        (key, idx, value)
        for key, values in groups.items()
        for idx, value in enumerate(values)
    ]
    expected = [
        (
            key,
            idx,
            value,
            combine(groups[key][:idx]) if idx else start,
            combine(groups[key]),
        )
        for key, idx, value in rows
    ]
    with settings(spark, NO_COALESCE_CONF):
        result = scan(
            spark.createDataFrame(rows, "key STRING, place INT, n INT"),
            ["key"],
            ["place"],
            "n",
        )
        assert collect_sorted(result) == expected


def test_weighted_medians_are_exact(spark):
    groups = make_skewed_groups()
    rows = [
        (key, float(value), 1 + value % 3)
        for key, values in groups.items()
        for value in values
    ]
    expanded_groups = {
        key: [value for value in values for _ in range(1 + value % 3)]
        for key, values in groups.items()
    }
    with settings(spark, NO_COALESCE_CONF):
        medians_df = compute_weighted_medians(
            spark.createDataFrame(rows, "key STRING, value DOUBLE, n INT"),
            ["key"],
            "value",
            "n",
        )
        assert collect_sorted(medians_df) == [
            (key, len(values), statistics.median(values))
            for key, values in expanded_groups.items()
        ]


def test_lookup_join_is_correct_when_broadcast_budget_is_exceeded(spark):
    keys = (
        ["hot"] * 50 + [None, "absent", "long" * 100] + [f"rare {n}" for n in range(40)]
    )
    facts_df = spark.createDataFrame(enumerate(keys), "id INT, key STRING")
    lookup_df = (
        facts_df.where("key <> 'absent'")
        .groupBy("key")
        .count()
        .withColumn("value", length("key"))
    )
    expected = [
        (n, None if key in (None, "absent") else len(key)) for n, key in enumerate(keys)
    ]
    assert (
        collect_sorted(
            join_lookup(facts_df, lookup_df, ["key"], uses="count", budget=600),
            "id",
            "value",
        )
        == expected
    )


@pytest.mark.parametrize("budget", [1, 600, 10_000])
def test_sparse_lookup_join_is_exact_at_any_filter_saturation(spark, budget):
    facts_df = spark.range(2_000).selectExpr("id", "nullif(int(id % 500), 7) AS key")
    lookup_df = spark.range(0, 700, 7).selectExpr(
        "nullif(id, 7) AS key", "-id AS value"
    )
    expected = [
        (n, -(n % 500) if n % 500 % 7 == 0 and n % 500 != 7 else None)
        for n in range(2_000)
    ]
    assert (
        collect_sorted(
            join_sparse_lookup(facts_df, lookup_df, ["key"], budget), "id", "value"
        )
        == expected
    )


@pytest.fixture
def shuffled_facts(monkeypatch):
    """Lower the broadcast budget and record how many fact rows each lookup join shuffles."""
    counts, original_fits = [], joins._fits
    monkeypatch.setattr(joins, "_fits", lambda df, _: original_fits(df, 200))
    monkeypatch.setattr(
        joins,
        "splittable_join",
        lambda facts_df, *args: counts.append(facts_df.count())
        or splittable_join(facts_df, *args),
    )
    return counts


def write_tables_with_ninety_skus(data_dir, orders):
    allocations = [make_allocation(sku=f"B{n}") for n in range(90)]
    team_tables = {"leaders": leaders("ann", "bob"), "roster": roster(("Al", "Ann"))}
    return write_tables(
        data_dir, allocations=allocations, sales_orders=orders, **team_tables
    )


def test_reconciliation_shuffles_only_lines_with_unlisted_skus(
    spark, tmp_path, shuffled_facts
):
    data_dir = write_tables_with_ninety_skus(
        tmp_path, [order(sku=f"B{n}") for n in range(100)]
    )
    assert (
        diff_against_sql(
            sales_reconciliation(spark, data_dir), data_dir, "sales_reconciliation"
        )
        == []
    )
    assert shuffled_facts == [10]


def test_refresh_joins_only_stored_rows_with_late_orders(
    spark, tmp_path, shuffled_facts
):
    data_dir = write_tables_with_ninety_skus(
        tmp_path,
        [
            order(sku=f"B{n}", received_at=make_timestamp(8 if n < 10 else 1))
            for n in range(90)
        ],
    )
    assert (
        diff_against_sql(refresh_balance(spark, data_dir), data_dir, "refresh_balance")
        == []
    )
    assert shuffled_facts == [10]


@pytest.mark.parametrize(
    ("budget", "join"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_budget(spark, capsys, budget, join):
    right_df = spark.range(10).withColumn("values", sequence(lit(1), lit(50)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert join in get_executed_plan(
            spark.range(100).join(broadcast_if_small(right_df, budget), "id"), capsys
        )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(2).sample(range(1000), 300)
    chain, star = nodes[:200], nodes[200:]
    edges = [("g", *pair) for pair in zip(chain, chain[1:])] + [
        ("g", leaf, star[0]) for leaf in star
    ]
    edges += [("h", chain[0], star[0]), ("h", star[0], chain[0]), ("h", 5000, 5000)]
    edges_df = spark.createDataFrame(edges, "graph STRING, node INT, neighbour INT")
    nodes_by_component = {}
    for graph_name, node, component in connected_components(
        edges_df, ["graph"]
    ).collect():
        nodes_by_component.setdefault((graph_name, component), []).append(node)
    expected = [chain, star, [chain[0], star[0]]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    ("neighbour", "most_passes"),
    [("0L", 1), ("id - 1", 20)],
    ids=["star", "ordered chain"],
)
def test_connected_components_converges_in_few_iterations(
    spark, monkeypatch, neighbour, most_passes
):
    calls = []
    original_choose = components._choose_representatives
    monkeypatch.setattr(
        components,
        "_choose_representatives",
        lambda *args: calls.append(args) or original_choose(*args),
    )
    edges_df = spark.range(1, 100).selectExpr("id AS node", f"{neighbour} AS neighbour")
    labels = dict(connected_components(edges_df).collect())
    assert sorted(labels) == list(range(100)) and len(set(labels.values())) == 1
    assert len(calls) <= most_passes


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            splittable_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]),
            capsys,
        )


def test_balance_avoids_python_udfs_and_shuffles_only_aggregates(
    spark, sample_dir, capsys
):
    plan = get_executed_plan(allocation_balance(spark, sample_dir), capsys)
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*item_name", plan)) == 1
    assert "line_id" not in plan and "received_at" not in plan
    assert "StringStartsWith(sku,B)" in plan
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_carry_forward_window_does_not_shuffle_zero_filled_positions(
    spark, awkward_dir, capsys
):
    plan = get_executed_plan(carry_forward_balance(spark, awkward_dir), capsys)
    assert (
        plan.index("Window") < plan.index("Generate explode") < plan.index("Exchange")
    )


def test_streaming_balance_generates_zero_filled_rows_after_last_shuffle(
    spark, awkward_dir, capsys
):
    plan = get_executed_plan(stream_balance(spark, awkward_dir), capsys)
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_assign_team_does_not_shuffle(spark, awkward_dir, capsys):
    assert "hashpartitioning" not in get_executed_plan(
        assign_team(spark, awkward_dir), capsys
    )


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    executor_funcs = [
        source._decode_workbook,
        sink._write_files,
        sink._archive_stale_files,
        sink._read_file,
    ]
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_funcs), cwd=tmp_path, check=True
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


@pytest.mark.parametrize(
    "values",
    [
        ["a", None, "é\0"],
        [1, 2**62 + 1],
        [1, None],
        [None, float("nan"), -0.0],
        [["a"], [], [None, "b"]],
        [[1], None],
    ],
)
def test_arrow_to_python_conversion_is_lossless(values):
    for column in (pa.array(values), pa.array(values)[1:]):
        assert repr(_to_python_values(column)) == repr(column.to_pylist())


@pytest.mark.parametrize("name", ["midweek_shortfalls", "net_positions"])
def test_allocation_cells_are_aggregated_before_any_shuffle(
    spark, awkward_dir, capsys, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = get_all_queries()[name](spark, awkward_dir)
        result.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        assert exchange_inputs and not any(
            "qty#" in columns for columns in exchange_inputs
        )
        assert diff_against_sql(result, awkward_dir, name) == []


@pytest.mark.parametrize("fits", [True, False])
def test_listed_cells_include_only_saturday_product_lines(spark, monkeypatch, fits):
    monkeypatch.setattr(joins, "_fits", lambda *_: fits)
    cells = [
        make_allocation(sku="B1"),
        make_allocation(sku="B1"),
        make_allocation(sku="B2", batch="wed"),
        make_allocation(sku="Total", product_line="caption only"),
        make_allocation(sku="B3", batch="wed", product_line="caption only"),
        make_allocation(sku="B4", batch="wed", product_line="late"),
        make_allocation(sku="B5", batch=None, product_line="no batch"),
        make_allocation(sku="B6", product_line=None),
        make_allocation(sku="B7", week_start=None),
    ]
    assert collect_sorted(
        get_listed_cells(make_dataframe(spark, "allocations", cells)), "sku"
    ) == [("B1",), ("B1",), ("B2",), ("B3",)]


def test_midweek_shortfalls_do_not_broadcast_listed_skus(spark, awkward_dir, capsys):
    plan = get_executed_plan(
        get_all_queries()["midweek_shortfalls"](spark, awkward_dir), capsys
    )
    assert re.findall(r"(\w+Join) \[week_start#\d+, sku#", plan) == ["SortMergeJoin"]


def test_active_positions_avoid_loading_all_lines_or_skus_into_one_task(
    spark, awkward_dir, capsys
):
    read_balance_inputs(spark, awkward_dir).active_positions().explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" not in plan
    assert re.findall(r"(\w+Join) \[week_start#\d+, sku#", plan) == ["SortMergeJoin"]
    top_oversold_df = get_all_queries()["top_oversold_positions"](spark, awkward_dir)
    assert (
        diff_against_sql(top_oversold_df, awkward_dir, "top_oversold_positions") == []
    )
