"""Test sketches and iterative algorithms against brute force on realistic and edge-case data."""

from collections import defaultdict

import numpy as np
import pytest

from quoteloom.operators.clipping import SERIES_DAY
from quoteloom.operators.feed_quality import price_quantiles, symbol_coverage
from quoteloom.plans.maintenance import quarantine_price_outliers
from quoteloom.queries import alerts, feed, snapshots, sql
from quoteloom.schemas import SNAPSHOT
from quoteloom.sources.tables import local_frame
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    make_snapshot,
    fetch_sql_rows,
)

FINITE_PRICES_SQL = (
    f"SELECT {', '.join(SERIES_DAY)}, price FROM price_snapshots WHERE isfinite(price)"
)


@pytest.fixture(params=["sample_market", "awkward_market"])
def market(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(rows):
    """Collect the last column's values into arrays, grouped by all other columns."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def assert_quantiles(values, estimates, rank_error):
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


def reference_clipping_stats(prices):
    inliers, iterations = prices, 0
    while (
        is_outlier := abs(inliers - inliers.mean())
        > 4 * inliers.std() + 1e-9 * inliers.mean()
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        iterations,
        len(inliers),
        len(prices) - len(inliers),
        inliers.min(),
        inliers.max(),
        inliers.mean(),
    )


def test_daily_price_quantiles(spark, market):
    groups = group_values_by_key(fetch_sql_rows(FINITE_PRICES_SQL, market))
    for row in snapshots.daily_price_quantiles(spark, market).collect():
        prices = groups.pop(row[:4])
        assert row.snapshots == len(prices)
        assert_quantiles(prices, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, 0.01)
    assert not groups


def test_feed_delay_quantiles(spark, market):
    query = f"""
        SELECT source, date_trunc('hour', received_at),
               floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)
        FROM ({sql.load_statement("ticks")}) WHERE event_time IS NOT NULL"""
    groups = group_values_by_key(fetch_sql_rows(query, market))
    for row in feed.feed_delay_quantiles(spark, market).collect():
        delays = groups.pop(row[:2])
        assert (row.ticks, row.max_ms) == (len(delays), delays.max())
        assert_quantiles(
            delays, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}, 0.002
        )
    assert not groups


def test_alert_threshold_calibration(spark, market):
    ticks_sql = sql.load_statement("ticks")
    query = f"SELECT asset_class, pct_change FROM ({ticks_sql}) WHERE pct_change IS NOT NULL"
    groups = group_values_by_key(fetch_sql_rows(query, market))
    for row in alerts.alert_threshold_calibration(spark, market).collect():
        changes = groups.pop(row[:1])
        assert_quantiles(
            changes, {0.01: row.drop_threshold, 0.99: row.rise_threshold}, 0.001
        )
        assert row.ticks == len(changes)
        assert row.drop_matches == (changes <= row.drop_threshold).sum()
        assert row.rise_matches == (changes >= row.rise_threshold).sum()
    assert not groups


def test_active_symbol_counts(spark, market):
    query = """
        SELECT asset_class, unnest(['hour', 'day', 'all']),
               unnest([date_trunc('hour', time), time::DATE::TIMESTAMP, earliest::DATE::TIMESTAMP]),
               symbol
        FROM (SELECT *, min(time) OVER (PARTITION BY asset_class) AS earliest FROM price_snapshots)
        WHERE time IS NOT NULL"""
    groups = group_values_by_key(fetch_sql_rows(query, market))
    for row in snapshots.active_symbol_counts(spark, market).collect():
        symbols = groups.pop(row[:3])
        assert row.snapshots == len(symbols)
        assert row.symbols == pytest.approx(len(set(symbols)), rel=0.05, abs=2)
    assert not groups


def test_sketches_stay_within_error_bounds_on_large_group(spark):
    row_count = 300_000
    quotes_df = spark.range(row_count).selectExpr(
        "DATE '2026-03-02' AS folder_date",
        "TIMESTAMP_NTZ '2026-03-02 09:00:00' AS time",
        "string(id) AS symbol",
        "'X' AS exchange",
        "'stock' AS asset_class",
        f"double(id * 7919 % {row_count}) AS price",
    )
    estimates = [row.symbols for row in symbol_coverage(quotes_df).collect()]
    assert estimates == pytest.approx([row_count] * 3, rel=0.05)
    (row,) = price_quantiles(
        quotes_df.withColumn("symbol", quotes_df.exchange)
    ).collect()
    assert_quantiles(
        np.arange(row_count), {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, 0.01
    )


def test_sigma_clipping_matches_reference(spark, market):
    query = f"{FINITE_PRICES_SQL} AND price > 0"
    groups = group_values_by_key(fetch_sql_rows(query, market))
    expected = [
        key + reference_clipping_stats(prices) for key, prices in groups.items()
    ]
    assert_same_rows(snapshots.bad_price_clipping(spark, market).collect(), expected)


def test_sigma_clipping_is_exact_with_many_iterations_and_bounds_inside_a_bin(
    spark, warehouse
):
    rng = np.random.default_rng(5)
    prices_by_symbol = {
        "cascade": np.append(rng.normal(10, 1, 400), 20 * 3.0 ** np.arange(60)),
        "narrow": 100 + rng.standard_t(4, 1500) / 1e4,
    }
    rows = [
        make_snapshot(0, price, symbol=symbol, exchange=None)
        for symbol in prices_by_symbol
        for price in prices_by_symbol[symbol]
    ]
    stats_df = quarantine_price_outliers(local_frame(spark, rows, SNAPSHOT), warehouse)
    expected = [
        reference_clipping_stats(prices) for prices in prices_by_symbol.values()
    ]
    assert expected[0][0] > 20 and expected[1][0] > 1
    assert_same_rows(stats_df.drop(*SERIES_DAY).collect(), expected)

    expected_outliers = [
        (symbol, price)
        for (symbol, prices), (*_, low, high, _) in zip(
            prices_by_symbol.items(), expected
        )
        for price in prices
        if not low <= price <= high
    ]
    assert_same_rows(
        collect_sorted_rows(warehouse.quarantined_snapshots.read(), "symbol", "price"),
        expected_outliers,
    )
