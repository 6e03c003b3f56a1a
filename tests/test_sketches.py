"""Tests that compare sketch estimates and samples against exact results."""

from datetime import timedelta

import numpy as np
import pytest

from cartonledger.analytics import sketches
from cartonledger.plans.analytics import queries
from cartonledger.plans.inputs import read_attributed_sales
from tests.support.duck import run_sql
from tests.support.tables import collect_sorted


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(data_dir):
    return run_sql("credited_lines", data_dir).to_pandas()


def test_distinct_sku_estimates_are_within_three_percent(spark, data_dir, lines):
    skus = lines.groupby(["leader", "week_start"])["sku"].agg(list).to_dict()
    estimates = queries.approx_distinct_skus(spark, data_dir).collect()
    assert {(row.leader, row.week_start): row.lines for row in estimates} == {
        key: len(s) for key, s in skus.items()
    }
    for row in estimates:
        for estimate, lookback_days in (
            (row.skus_week, 0),
            (row.skus_4_weeks, 21),
            (row.skus_to_date, 700),
        ):
            weeks = (
                row.week_start - timedelta(offset)
                for offset in range(lookback_days + 1)
            )
            exact = len(
                {sku for week in weeks for sku in skus.get((row.leader, week), ())}
            )
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir, lines
):
    positive_lines = lines[lines.cartons > 0]
    groups = dict(
        iter(positive_lines.groupby(["leader", "location", "week_start"]).cartons)
    )
    groups |= {
        (*key, None): cartons
        for key, cartons in positive_lines.groupby(["leader", "location"]).cartons
    }
    estimates = queries.approx_carton_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.lines for row in estimates} == {
        key: len(cartons) for key, cartons in groups.items()
    }
    for row in estimates:
        cartons = groups[row[:3]].to_numpy()
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in cartons
            assert np.sum(cartons < estimate) <= (quantile + 0.005) * len(cartons) + 1
            assert np.sum(cartons <= estimate) >= (quantile - 0.005) * len(cartons) - 1


def test_finds_all_heavy_hitter_skus(spark, data_dir, lines):
    counts = lines.value_counts(["leader", "sku"]).to_dict()
    team_line_counts = lines.value_counts("leader").to_dict()
    heavy_hitters = {
        row[:2]: row for row in queries.approx_heavy_skus(spark, data_dir).collect()
    }
    frequencies = {
        key: count / team_line_counts[key[0]] for key, count in counts.items()
    }
    assert {
        key for key, frequency in frequencies.items() if frequency >= 0.005
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert (
            frequencies[key] >= 0.004 and row.team_lines == team_line_counts[row.leader]
        )
        assert abs(row.estimated_lines - counts[key]) <= 0.001 * row.team_lines


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    sku_expr = """CASE
        WHEN id % 3 = 0 THEN 'third' WHEN id % 198 = 1 THEN 'heavy' WHEN id % 261 = 2 THEN 'light' ELSE string(id)
    END"""
    sales_df = spark.range(300_000).selectExpr(
        "'ann' AS leader", "DATE '2024-09-01' AS week_start", f"{sku_expr} AS sku"
    )
    heavy_hitters = dict(
        collect_sorted(sketches.find_frequent_skus(sales_df), "sku", "estimated_lines")
    )
    assert heavy_hitters == pytest.approx({"third": 100_000, "heavy": 1_516}, abs=300)
    input_variants = sales_df.coalesce(1), sales_df.union(sales_df)
    (estimate,) = {
        sketches.estimate_distinct_skus(df).first().skus_week for df in input_variants
    }
    assert estimate == pytest.approx(200_003 - 1_516 - 1_150, rel=0.03)


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, data_dir, lines
):
    strata = (
        lines.groupby(["week_start", "leader"])
        .line_id.agg(lambda ids: sorted(set(ids)))
        .to_dict()
    )
    sample = collect_sorted(queries.audit_sample(spark, data_dir))
    assert [
        (week, leader, draw_no, population, weight)
        for week, leader, draw_no, _, population, weight in sample
    ] == [
        (*stratum, draw_no, len(ids), len(ids) / len(ids[:25]))
        for stratum, ids in sorted(strata.items())
        for draw_no in range(1, len(ids[:25]) + 1)
    ]
    sampled_keys = {(row[:2], row[3]) for row in sample}
    relative_ranks = [
        (strata[stratum].index(line_id) + 0.5) / len(strata[stratum])
        for stratum, line_id in sampled_keys
    ]
    assert len(sampled_keys) == len(sample)
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / len(relative_ranks) ** 0.5
    )

    sales_df = read_attributed_sales(spark, data_dir)
    assert (
        collect_sorted(
            sketches.draw_audit_sample(sales_df.union(sales_df).repartition(3))
        )
        == sample
    )
