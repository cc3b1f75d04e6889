"""Model tests: holdout performance, look-ahead leakage, and recovery of synthetic patterns."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.functions.times import time_literal
from quoteloom.models import burst_warning, next_bar
from quoteloom.models.anomalies import score_snapshots
from quoteloom.models.peer_groups import RANK_COLUMNS, assign_peer_groups
from quoteloom.models.regimes import TOLERANCE, fit_regimes, label_regimes
from quoteloom.operators.ticks import parse_ticks
from quoteloom.queries import forecasts, screens, snapshots, sql
from quoteloom.schemas import (
    DOUBLE,
    RATIOS,
    SERIES,
    SNAPSHOT,
    STORED_BAR,
    TEXT,
    record,
    uniform,
)
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.tables import local_frame
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_bar,
    collect_sorted_rows,
    make_snapshot,
    fetch_sql_rows,
)

SERIES_WINDOW = (
    "WINDOW series AS (PARTITION BY symbol, exchange, asset_class ORDER BY time)"
)
HOLDOUT_PREDICATE = "time > (SELECT max(time) FROM bar_history) - INTERVAL 60 DAY"
HOLDOUT_QUERIES = {
    "next_bar_direction": f"""
        SELECT symbol, exchange, asset_class, time, lead(close) OVER series > close
        FROM ({sql.load_statement("priced_bars")}) WHERE close > 0 {SERIES_WINDOW}
        QUALIFY row_number() OVER series >= 26 AND {HOLDOUT_PREDICATE}""",
    "next_bar_range": f"""
        SELECT symbol, exchange, asset_class, time,
               (high - low) / close * 100 AS span, lead(span) OVER series
        FROM ({sql.load_statement("priced_bars")})
        WHERE isfinite(high) AND low > 0 AND close BETWEEN low AND high {SERIES_WINDOW}
        QUALIFY row_number() OVER series >= 20 AND {HOLDOUT_PREDICATE}""",
    "burst_early_warning": f"""
        WITH busy AS (
            SELECT *, std_dev >= 0.5 - 1e-9 AS burst
            FROM ({sql.load_statement("sliding_price_stats")}) WHERE price_count >= 5
        )
        SELECT calm.symbol, calm.window_start, calm.price_count, later.burst IS TRUE
        FROM busy AS calm LEFT JOIN busy AS later
          ON later.symbol = calm.symbol AND later.window_start = calm.window_end
        WHERE NOT calm.burst
          AND calm.window_start >= (SELECT min(received_at)::DATE + 1 FROM tick_messages)""",
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


@pytest.mark.parametrize("name", HOLDOUT_QUERIES)
def test_holdout_rows_have_expected_labels_and_finite_predictions(
    spark, awkward_market, name
):
    rows = getattr(forecasts, name)(spark, awkward_market).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(HOLDOUT_QUERIES[name], awkward_market),
    )
    assert rows and all(0 <= row[-1] < np.inf for row in rows)


@pytest.mark.parametrize(
    "forecast", [next_bar.forecast_direction, next_bar.forecast_range]
)
def test_bar_forecasts_beat_baseline_without_lookahead_bias(
    spark, sample_market, tmp_path, forecast
):
    data = MarketData(spark, sample_market)
    cutoff = data.last_bar_time() - timedelta(days=60)
    result = forecast(data.bars(), cutoff, str(tmp_path / "model"))
    assert (tmp_path / "model/metadata").is_dir()

    predictions = to_pandas(result.rows).drop(columns="exchange").dropna()
    if forecast is next_bar.forecast_direction:
        auc = roc_auc(predictions.went_up.astype(bool), predictions.p_up)
        assert auc >= 0.54 and result.quality["roc_auc"] == pytest.approx(
            auc, abs=0.005
        )
        assert result.quality["log_loss"] < result.quality["baseline_log_loss"]
    else:
        mae = (predictions.predicted_pct - predictions.next_range_pct).abs().mean()
        assert mae == pytest.approx(result.quality["error"])
        assert (
            mae
            <= 0.9 * (predictions.range_pct - predictions.next_range_pct).abs().mean()
        )

    is_future = F.col("time") > time_literal(cutoff + timedelta(days=1))
    shock = F.when(is_future, 3.0).otherwise(1.0)
    shocked_bars = data.bars().withColumns(
        {name: F.col(name) * shock for name in ("high", "close")}
    )
    shocked_result = forecast(shocked_bars, cutoff, str(tmp_path / "again"))
    columns = (*SERIES, "time", result.rows.columns[-1])
    assert_same_rows(
        *(
            collect_sorted_rows(run.rows.where(~is_future), *columns)
            for run in (shocked_result, result)
        )
    )


def test_burst_warnings_meet_min_auc_without_lookahead_bias(
    spark, sample_market, tmp_path
):
    data = MarketData(spark, sample_market)
    ticks = parse_ticks(data.messages())
    cutoff = data.first_message_day() + timedelta(days=1)
    warnings = burst_warning.forecast_bursts(
        ticks, cutoff, str(tmp_path / "model")
    ).rows
    predictions = to_pandas(warnings)
    assert roc_auc(predictions.burst_next, predictions.p_burst) >= 0.65

    as_of = cutoff + timedelta(hours=5)
    as_of_ticks = ticks.where(F.col("received_at") < time_literal(as_of))
    as_of_warnings = burst_warning.forecast_bursts(
        as_of_ticks, cutoff, str(tmp_path / "again")
    ).rows
    is_closed = F.col("window_start") <= time_literal(as_of - timedelta(minutes=5))
    columns = ("symbol", "window_start", "p_burst")
    assert_same_rows(
        collect_sorted_rows(as_of_warnings.where(is_closed), *columns),
        collect_sorted_rows(warnings.where(is_closed), *columns),
    )


@pytest.mark.parametrize(
    "forecast", [next_bar.forecast_direction, next_bar.forecast_range]
)
@pytest.mark.parametrize("cutoff_day", [0, 30])
def test_forecasts_handle_empty_or_constant_training_data(
    spark, tmp_path, forecast, cutoff_day
):
    flat_bars = local_frame(
        spark, [make_bar(day, 5.0) for day in range(40)], STORED_BAR
    )
    rows = forecast(
        flat_bars, timestamp_at(days=cutoff_day), str(tmp_path / "model")
    ).rows.collect()
    assert rows and all(0 <= row[-1] <= 0.5 for row in rows)


def test_peer_groups_are_compact_stable_and_persisted(spark, sample_market, tmp_path):
    ratios = screens.latest_fundamentals(spark, sample_market)
    path = str(tmp_path / "groups")
    assignments = to_pandas(assign_peer_groups(ratios, path))
    assert sorted(assignments.symbol) == sorted(
        to_pandas(ratios.dropna(subset=RATIOS)).symbol
    )
    assert list(assignments.sort_values("symbol").peer_group.unique()) == [
        1,
        2,
        3,
        4,
        5,
    ]

    features = (assignments[list(RATIOS)].rank(method="min") - 1) / len(assignments)
    centroids = features.groupby(assignments.peer_group).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.peer_group - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )

    profiles = to_pandas(spark.read.parquet(path)).sort_values("peer_group")
    np.testing.assert_allclose(profiles[list(RANK_COLUMNS)], centroids)
    assert list(profiles["size"]) == list(assignments.groupby("peer_group").size())


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_identical_ratios_share_a_peer_group_and_no_group_is_empty(
    spark, tmp_path, distinct
):
    values = [0] * 30 + list(range(distinct))
    rows = [
        {"symbol": f"S{n:02d}"} | dict.fromkeys(RATIOS, float(v))
        for n, v in enumerate(values)
    ]
    ratios = local_frame(spark, rows, record(uniform(RATIOS, DOUBLE), symbol=TEXT))
    assignments = to_pandas(assign_peer_groups(ratios, str(tmp_path / "groups")))
    assert assignments.peer_group.nunique() == min(distinct, 5)
    assert (assignments.groupby("roe").peer_group.nunique() == 1).all()


def test_synthetic_regimes_are_recovered(spark):
    rng = np.random.default_rng(4)
    true_regimes = {}
    rows = []
    for symbol, length, scale in (("long", 3000, 0.01), ("short", 240, 0.0005)):
        true_regimes[symbol] = np.arange(length) // 40 % 3 == 1
        closes = np.exp(
            rng.normal(0, scale * np.where(true_regimes[symbol], 4, 1)).cumsum()
        )
        rows += [
            make_bar(day, close, symbol=symbol, exchange=None)
            for day, close in enumerate(closes)
        ]
    rows += [make_bar(day, 5.0, symbol="flat") for day in range(30)] * 2
    rows += [make_bar(0, 5.0, symbol="single"), make_bar(1, None, symbol="single")]

    labels = to_pandas(label_regimes(local_frame(spark, rows, STORED_BAR))).sort_values(
        "time"
    )
    assert labels.p_turbulent.between(0, 1).all()
    by_symbol = dict(iter(labels.groupby("symbol")))
    for symbol, is_turbulent in true_regimes.items():
        assert ((by_symbol[symbol].regime == "turbulent") == is_turbulent).mean() > 0.9
    assert by_symbol["long"].regime_volatility.nunique() == 2
    volatility = by_symbol["long"].groupby("regime").regime_volatility.mean()
    assert volatility.to_dict() == pytest.approx(
        {"calm": 0.01, "turbulent": 0.04}, rel=0.15
    )
    assert (
        list(pd.concat([by_symbol["flat"], by_symbol["single"]]).regime)
        == ["calm"] * 31
    )


def test_regime_fit_converges_and_is_independent_per_series():
    rng = np.random.default_rng(6)
    returns = rng.standard_t(6, (300, 40)) * 0.01
    returns[rng.random(returns.shape) < 0.02] = np.nan
    probabilities, _ = fit_regimes(returns)
    assert (
        (probabilities > 0.5) == (fit_regimes(returns, TOLERANCE / 1000)[0] > 0.5)
    ).all()
    assert probabilities[:, :1] == pytest.approx(
        fit_regimes(returns[:, :1])[0], abs=1e-4
    )


def test_price_anomalies_are_detected_in_single_snapshot_hours_and_days(spark):
    hourly_rows = [
        make_snapshot(3600 * hour, 100 + hour % 5 / 10) for hour in range(40)
    ]
    isolated_outliers = [
        make_snapshot(3600 * 41, 1000.0),
        make_snapshot(3600 * 43, 0.0),
        make_snapshot(0, 10.0, day=5),
    ]
    zero_price_row = make_snapshot(0, 0.0, symbol="ZERO")
    scores = score_snapshots(
        local_frame(spark, [*hourly_rows, *isolated_outliers, zero_price_row], SNAPSHOT)
    )
    detected = collect_sorted_rows(scores.where("is_anomaly"), "main_cause", "price")
    assert detected == [("price", price) for price in (0, 0, 10, 1000)]


def test_injected_anomalies_are_detected_with_correct_cause(spark):
    rng = np.random.default_rng(9)
    normal_rows = [
        make_snapshot(
            second,
            rng.normal(mean_price, mean_price / 200),
            symbol=symbol,
            volume=rng.uniform(50, 150),
        )
        for symbol, mean_price in (("AAA", 100), ("DEAR", 1000))
        for second in range(0, 6 * 3600, 30)
    ]
    anomalies = {
        "price": make_snapshot(1, 1000.0, volume=100.0),
        "volume": make_snapshot(2, 100.0, volume=-2e9),
        "delay": make_snapshot(3, 100.0, volume=100.0, stored_at=timestamp_at(days=2)),
        "pace": make_snapshot(20 * 3600, 100.0, volume=100.0),
        "incomplete": make_snapshot(4, None, volume=100.0),
    }
    scores = score_snapshots(
        local_frame(spark, normal_rows + list(anomalies.values()), SNAPSHOT)
    )
    detected = collect_sorted_rows(scores.where("is_anomaly"), "main_cause", "time")
    assert detected == sorted((cause, row["time"]) for cause, row in anomalies.items())


def test_edge_case_rows_get_finite_anomaly_scores_and_regime_estimates(
    spark, awkward_market
):
    scores = to_pandas(snapshots.snapshot_anomaly_scores(spark, awkward_market))
    assert [(len(scores),)] == fetch_sql_rows(
        "SELECT count(*) FROM price_snapshots", awkward_market
    )
    assert np.isfinite(scores.score).all()
    labels = to_pandas(forecasts.volatility_regimes(spark, awkward_market))
    assert len(labels) == len(
        fetch_sql_rows(sql.load_statement("log_returns"), awkward_market)
    )
    assert np.isfinite(labels[["p_turbulent", "regime_volatility"]]).all(axis=None)
