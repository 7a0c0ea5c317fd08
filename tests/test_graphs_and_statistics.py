"""Check connected components, PageRank, quantiles and bootstrap intervals against reference results."""

import math
from itertools import pairwise, product

import numpy as np
import pytest

from hooptrace import settings
from hooptrace.operators.graphs import connected_components, page_rank
from hooptrace.operators.statistics import bootstrap_mean, exact_quantiles
from hooptrace.plans import possession, reports, workload
from hooptrace.plans.statements import build_statement
from tests.support import run_sql, session_settings, collect_sorted

QUANTILE_LEVELS = {"low": 0.05, "high": 0.95}


@pytest.mark.parametrize("crowded_rows", [10, 10_000])
def test_connected_components_handles_chains_of_any_length(spark, crowded_rows):
    chains = np.split(np.random.default_rng(1).permutation(150), [2, 5, 30])
    edges = [(1, int(a), int(b)) for chain in chains for a, b in pairwise(chain)]
    edges += [(2, 8, 3), (2, 3, 8), (2, 5, 5)]
    with session_settings(spark, {settings.SKEW_THRESHOLD_ROWS.key: crowded_rows}):
        actual_df = connected_components(
            spark.createDataFrame(edges, "key int, source long, target long"), ["key"]
        )
    expected = [(1, node, min(chain)) for chain in chains for node in chain]
    assert collect_sorted(actual_df) == sorted([*expected, (2, 3, 3), (2, 8, 3)])


def test_pass_network_pagerank_matches_exact_solution(spark, seasons):
    season_dir = f"{seasons}/sf0.01"
    network_pdf = run_sql(season_dir, build_statement("pass_network")).to_pandas()
    ranks_pdf = possession.pass_network_rank(spark, season_dir).toPandas()
    assert set(ranks_pdf["team_id"]) == set(network_pdf["team_id"])
    for team_id, edges_pdf in network_pdf.groupby("team_id"):
        team_pdf = ranks_pdf[ranks_pdf["team_id"] == team_id].set_index("player_id")
        assert set(team_pdf.index) == {
            *edges_pdf["passer_id"],
            *edges_pdf["receiver_id"],
        }
        pass_matrix = edges_pdf.pivot(
            index="passer_id", columns="receiver_id", values="passes"
        )
        pass_matrix = (
            pass_matrix.reindex(index=team_pdf.index, columns=team_pdf.index)
            .fillna(0)
            .to_numpy()
        )
        num_players = len(team_pdf)
        passes_made = pass_matrix.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            passes_made > 0, pass_matrix / np.maximum(passes_made, 1), 1 / num_players
        )
        expected = np.linalg.solve(
            np.eye(num_players) - 0.85 * transition_matrix.T,
            np.full(num_players, 0.15 / num_players),
        )
        np.testing.assert_allclose(team_pdf["score"], expected, rtol=1e-9)
        np.testing.assert_array_equal(team_pdf["passes_made"], passes_made.ravel())
        np.testing.assert_array_equal(
            team_pdf["passes_received"], pass_matrix.sum(axis=0)
        )


def test_pagerank_above_skew_threshold_matches_single_task_result(spark):
    edges = [
        (1, 1, 2, 3),
        (1, 1, 3, 1),
        (1, 2, 1, 1),
        (1, 2, 1, 1),
        (1, 4, 3, 2),
        (2, 7, 8, 1),
    ]
    edges_df = spark.createDataFrame(
        edges, "key int, source long, target long, weight long"
    )
    expected = collect_sorted(page_rank(edges_df, ["key"], damping=0.3))
    with session_settings(spark, {settings.SKEW_THRESHOLD_ROWS.key: 2}):
        actual = collect_sorted(
            page_rank(edges_df, ["key"], damping=0.3, tolerance=1e-5)
        )
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_exact_quantiles(spark, tiny_tasks):
    rng = np.random.default_rng(2)
    groups = {
        1: rng.integers(0, 50, 301).astype(float).tolist(),
        2: [4.0],
        3: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    levels = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", levels
    )
    expected = [
        (key, *np.quantile(values, list(levels.values())))
        for key, values in groups.items()
    ]
    np.testing.assert_allclose(collect_sorted(actual_df), expected)


def test_speed_percentile_rank_error_is_within_half_a_percent(spark, seasons):
    season_dir = f"{seasons}/sf0.01"
    speeds_by_player = (
        run_sql(season_dir, build_statement("live_moves"))
        .to_pandas()
        .groupby("player_id")["speed"]
    )
    estimates = workload.approx_speed_percentiles(spark, season_dir).collect()
    assert len(estimates) == speeds_by_player.ngroups
    for player_id, count, *percentiles in estimates:
        speeds = np.sort(speeds_by_player.get_group(player_id))
        assert count == len(speeds)
        for level, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((level - 0.005) * count)
            max_rank = math.ceil((level + 0.005) * count)
            assert (
                speeds[max(min_rank - 1, 0)]
                <= estimate
                <= speeds[min(max_rank, count - 1)]
            )


def compute_bootstrap_intervals(spark, groups, partitions=4, **options):
    rows = [(key, value, value) for key, values in groups.items() for value in values]
    sample_df = spark.createDataFrame(
        rows, "key int, name double, rate double"
    ).repartition(partitions)
    return collect_sorted(
        bootstrap_mean(sample_df, ["key"], "rate", ["name"], QUANTILE_LEVELS, **options)
    )


def assert_near_quantiles(low, high, means):
    p2, p8, p92, p98 = np.quantile(
        means, [0.02, 0.08, 0.92, 0.98], method="inverted_cdf"
    )
    assert p2 - 1e-9 <= low <= p8 + 1e-9
    assert p92 - 1e-9 <= high <= p98 + 1e-9


def test_bootstrap_matches_exhaustive_resampling_regardless_of_row_order(spark):
    groups = {
        1: [5.0],
        2: [1.0, 9.0],
        3: [1.0, 2.0, 70.0],
        4: [3.0, 3.0, 3.0, 8.0, 20.0, 900.0],
    }
    intervals = compute_bootstrap_intervals(spark, groups)
    assert intervals == compute_bootstrap_intervals(
        spark, {key: values[::-1] for key, values in groups.items()}, partitions=1
    )
    for (key, size, mean, low, high), values in zip(
        intervals, groups.values(), strict=True
    ):
        assert (size, mean) == (len(values), pytest.approx(np.mean(values)))
        assert_near_quantiles(
            low, high, np.mean(list(product(values, repeat=size)), axis=1)
        )


def test_large_group_is_resampled_in_chunks(spark):
    rng = np.random.default_rng(3)
    values = rng.lognormal(size=600)
    ((_, size, _, low, high),) = compute_bootstrap_intervals(
        spark, {1: values.tolist()}, chunk_size=100
    )
    assert size == 600
    assert_near_quantiles(low, high, rng.choice(values, (20_000, size)).mean(axis=1))


def test_distance_intervals_include_every_player_with_non_null_rate(
    spark, messy_season
):
    rates_by_player = (
        run_sql(messy_season, build_statement("normalize_per_period"))
        .to_pandas()
        .dropna()
        .groupby("player_id")["rate"]
    )
    intervals = reports.distance_confidence_intervals(spark, messy_season).collect()
    assert len(intervals) == rates_by_player.ngroups
    rng = np.random.default_rng(4)
    for player_id, count, mean, low, high in intervals:
        values = rates_by_player.get_group(player_id).to_numpy()
        assert (count, mean) == (len(values), pytest.approx(values.mean()))
        assert_near_quantiles(
            low, high, rng.choice(values, (100_000, count)).mean(axis=1)
        )
