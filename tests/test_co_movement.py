"""Test market factors, similar pairs and groups against dense linear algebra over all series."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from quoteloom.operators.co_movement import HashPlan, SimilarityIndex
from quoteloom.operators.components import connected_components
from quoteloom.operators.factors import market_factors
from quoteloom.queries import sql
from quoteloom.schemas import LONG, record
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.tables import local_frame
from tests.helpers import make_bar, fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def herded_market(tmp_path_factory):
    """Write bars where a third of series are near-duplicates and a third are near the similarity threshold."""
    rng = np.random.default_rng(11)
    dominant_factor, sector_factor = rng.normal(size=(2, 120))
    factor_returns = (
        [dominant_factor * 20] * 40
        + [sector_factor * 1.8] * 40
        + [sector_factor * 0] * 40
    )
    rows = [
        make_bar(day, close, symbol=f"S{index // 2}", exchange=[None, "X"][index % 2])
        for index, common_returns in enumerate(factor_returns)
        for day, close in enumerate(
            np.exp((common_returns + rng.normal(size=120)).cumsum() / 1000)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("herded"), bar_history=rows)


@pytest.fixture(params=["sample_market", "awkward_market", "herded_market"])
def market(request):
    return request.getfixturevalue(request.param)


def compute_unit_vectors(market):
    """Compute a dense, L2-normalized return vector per (symbol, exchange, asset_class) with enough returns."""
    query = f"FROM ({sql.load_statement('log_returns')}) WHERE log_return IS NOT NULL"
    returns = defaultdict(dict)
    for *series, time, _, log_return, _ in fetch_sql_rows(query, market):
        returns[tuple(series)][time] = log_return
    times = sorted({time for series in returns.values() for time in series})
    vectors = {
        series: np.array([values.get(time, 0) for time in times])
        for series, values in returns.items()
        if len(values) >= 100 and any(values.values())
    }
    return {
        key: vectors[key] / np.linalg.norm(vectors[key]) for key in sort_series(vectors)
    }


def sort_series(series_keys):
    return sorted(series_keys, key=lambda key: (key[0], key[1] or ""))


def compute_expected_edges(vectors):
    similarities = {
        (a, b): vectors[a] @ vectors[b]
        for a, b in combinations(vectors, 2)
        if a[2] == b[2]
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def assert_factors(factors_df, vectors):
    rows = {row[:3]: row for row in factors_df.collect()}
    assert set(rows) == set(vectors)
    for asset_class in {series[2] for series in vectors}:
        series_keys = [series for series in vectors if series[2] == asset_class]
        matrix = np.array([vectors[series] for series in series_keys])
        expected_loadings = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[0]
        actual_loadings = np.array([rows[series].loading for series in series_keys])
        # The sum resolves the sign ambiguity, except for two anticorrelated series whose loadings cancel.
        assert actual_loadings.sum() >= -1e-9
        np.testing.assert_allclose(
            actual_loadings,
            expected_loadings * np.sign(expected_loadings @ actual_loadings),
            atol=1e-6,
        )
        assert rows[series_keys[0]].explained == pytest.approx(
            (expected_loadings**2).mean()
        )


def test_market_factor_matches_svd(spark, market):
    assert_factors(
        market_factors(MarketData(spark, market).bars()), compute_unit_vectors(market)
    )


def test_market_factor_converges_when_day_count_exceeds_max_directions(
    spark, herded_market
):
    factors_df = market_factors(
        MarketData(spark, herded_market).bars(), max_directions=16
    )
    assert_factors(factors_df, compute_unit_vectors(herded_market))


def test_market_factor_on_long_history_without_dominant_factor(spark, tmp_path):
    closes = np.exp(np.random.default_rng(5).normal(0, 0.01, (300, 640)).cumsum(axis=1))
    rows = [
        make_bar(day, close, symbol=f"S{index}")
        for (index, day), close in np.ndenumerate(closes)
    ]
    market = write_tables(tmp_path, bar_history=rows)
    assert_factors(
        market_factors(MarketData(spark, market).bars()), compute_unit_vectors(market)
    )


def test_pairs_have_no_false_positives_and_high_recall(spark, market):
    expected = compute_expected_edges(compute_unit_vectors(market))
    rows = (
        SimilarityIndex(MarketData(spark, market).bars(), crowded_bucket=8)
        .pairs()
        .collect()
    )
    actual = {
        ((*row[1:3], row[0]), (*row[3:5], row[0])): row.similarity for row in rows
    }
    assert len(actual) == len(rows) >= int(0.95 * len(expected))
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_groups_match_connected_components(spark, market):
    vectors = compute_unit_vectors(market)
    rows = (
        SimilarityIndex(MarketData(spark, market).bars(), crowded_bucket=8)
        .groups()
        .collect()
    )
    expected = {
        series: (*sort_series(group)[0][:2], len(group))
        for group in reference_connected_components(
            vectors, compute_expected_edges(vectors)
        )
        for series in group
    }
    assert len(rows) == len(expected)
    assert {row[:3]: row[3:] for row in rows} == expected


def test_collision_rate_of_unrelated_pairs_decreases_with_series_count():
    plans = [HashPlan(series_count, 0.8) for series_count in (10**4, 10**6, 10**8)]
    collision_rates = [plan.bands / 2**plan.band_bits for plan in plans]
    assert (
        collision_rates[0] < 0.03
        and collision_rates[1] < collision_rates[0] / 10
        and collision_rates[2] < collision_rates[1] / 10
    )


@pytest.mark.parametrize("max_task_edges", [10**6, 20])
def test_connected_components_on_chain_star_and_random_edges(spark, max_task_edges):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, node) for node in range(200, 300)
    ]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(90)]
    rows = [{"id_a": a, "id_b": b} for a, b in edges]
    edges_df = local_frame(spark, rows, record(id_a=LONG, id_b=LONG))
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, max_task_edges).collect():
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(nodes, edges)


def test_hash_plan_adds_bits_to_reduce_common_factor_collisions():
    default_plan = HashPlan(10**6, 0.8)
    calibrated_plan = HashPlan(10**6, 0.8, (0.2, 0.3, 0.4))
    collisions = [
        plan.bands * calibrated_plan.meetings(plan.band_bits)
        for plan in (default_plan, calibrated_plan)
    ]
    assert collisions[1] < collisions[0] / 5


def test_comparisons_scale_subquadratically_with_high_recall(spark, tmp_path_factory):
    comparison_ratios = []
    for series_count in (200, 1000):
        rng = np.random.default_rng(series_count)
        returns = 0.6 * rng.normal(size=110) + rng.normal(size=(series_count, 110))
        returns[1:100:2] = returns[:100:2] + 0.5 * rng.normal(size=(50, 110))
        closes = np.ndenumerate(np.exp(returns.cumsum(axis=1) / 100))
        rows = [
            make_bar(day, close, symbol=f"S{index:04d}")
            for (index, day), close in closes
        ]
        market = write_tables(tmp_path_factory.mktemp("sized"), bar_history=rows)
        similarity_index = SimilarityIndex(MarketData(spark, market).bars())
        assert similarity_index.pairs().count() >= 0.95 * 50
        comparison_ratios.append(similarity_index.comparisons() / series_count**2)
    assert comparison_ratios[1] < 0.8 * comparison_ratios[0]
