"""Test indicators against known values and pandas, using series that span multiple blocks."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import indicators, summaries
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.smoothing import with_decayed_sums
from quoteloom.operators.ticks import parse_ticks
from quoteloom.plans import maintenance, technical
from quoteloom.schemas import INDICATORS, MESSAGE, STORED_BAR
from quoteloom.sources.tables import empty_frame, local_frame
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    make_bar,
    get_executed_plan,
    collect_sorted_rows,
    make_tick,
)

RANDOM_WALK = pd.Series(
    1e4 * np.exp(np.random.default_rng(7).normal(0, 0.02, 7000).cumsum())
)


def make_bars_df(spark, closes, **fields):
    rows = [make_bar(day, float(close), **fields) for day, close in enumerate(closes)]
    return local_frame(spark, rows, STORED_BAR)


def compute_pandas_indicators(close: pd.Series) -> pd.DataFrame:
    def ema(values, span):
        return values.ewm(span=span, adjust=False).mean()

    def rolling(values, window_size, agg_func):
        return values.rolling(window_size).apply(agg_func, raw=True)

    change = close.diff().fillna(0)
    gains, losses = (
        rolling(delta.clip(lower=0), 14, np.sum) for delta in (change, -change)
    )
    macd = ema(close, 12) - ema(close, 26)
    macd_pdf = pd.DataFrame({"macd": macd, "macd_signal": ema(macd, 9)}).iloc[25:]
    middle_band = rolling(close, 20, np.mean)
    band_offset = 2 * rolling(close, 20, np.std)
    return pd.DataFrame(
        {f"sma{span}": rolling(close, span, np.mean) for span in (20, 50, 200)}
        | {
            "bb_mid": middle_band,
            "bb_upper": middle_band + band_offset,
            "bb_lower": middle_band - band_offset,
        }
        | {"rsi14": 100 * gains / (gains + losses), **macd_pdf}
        | {"macd_hist": macd_pdf.macd - macd_pdf.macd_signal}
    )


def assert_close(df, sort_by, expected_pdf):
    actual_pdf = df.toArrow().to_pandas().sort_values(sort_by)[expected_pdf.columns]
    np.testing.assert_allclose(actual_pdf, expected_pdf, rtol=0, atol=1e-9)


def test_indicator_history_matches_pandas_on_long_series(spark):
    assert_close(
        indicators.with_indicators(make_bars_df(spark, RANDOM_WALK)),
        "time",
        compute_pandas_indicators(RANDOM_WALK),
    )


def test_latest_indicators_match_pandas_on_long_series(spark):
    assert_close(
        summaries.latest_indicators(make_bars_df(spark, RANDOM_WALK)),
        "time",
        compute_pandas_indicators(RANDOM_WALK).tail(1),
    )


def test_wilder_smoothing_matches_pandas_on_long_series(spark):
    def apply_wilder_smoothing(values):
        seeded = pd.concat([pd.Series({14: values[1:15].mean()}), values[15:]])
        return seeded.ewm(alpha=1 / 14, adjust=False).mean().reindex(RANDOM_WALK.index)

    avg_gain = apply_wilder_smoothing(RANDOM_WALK.diff().clip(lower=0))
    atr = apply_wilder_smoothing(RANDOM_WALK.diff().abs())
    expected_pdf = pd.DataFrame({"wilder_rsi14": 100 * avg_gain / atr, "atr14": atr})
    assert_close(
        indicators.wilder_indicators(make_bars_df(spark, RANDOM_WALK)),
        "time",
        expected_pdf,
    )


def test_tick_macd_matches_pandas_when_symbol_is_split_into_chunks(spark):
    messages = [
        make_tick(message_id, message_id // 3000, price)
        for message_id, price in enumerate(RANDOM_WALK)
    ]
    ticks_df = parse_ticks(local_frame(spark, messages[::-1], MESSAGE))
    result_df = indicators.tick_macd(ticks_df, stretch_rows=600)
    assert_close(
        result_df,
        "message_id",
        compute_pandas_indicators(RANDOM_WALK)[["macd", "macd_signal"]],
    )


@pytest.mark.parametrize(
    "compute", [indicators.with_indicators, summaries.latest_indicators]
)
def test_indicators_are_exact_for_constant_prices(spark, compute):
    latest_row = (
        compute(make_bars_df(spark, [0.1] * 40)).orderBy(F.desc("time")).first()
    )
    assert latest_row.bb_lower == latest_row.bb_mid == latest_row.bb_upper
    assert (
        latest_row.rsi14,
        latest_row.macd,
        latest_row.macd_signal,
        latest_row.macd_hist,
    ) == (100, 0, 0, 0)


def test_rejects_widely_differing_decay_factors(spark):
    sum_specs = {"fast": (F.col("id"), 0.1), "slow": (F.col("id"), 0.999)}
    with pytest.raises(ValueError, match="differ too much"):
        with_decayed_sums(spark.range(1), [], "id", sum_specs)


def test_merged_summaries_match_full_recompute(spark):
    split_points = F.explode(F.lit([0, 1, 13, 25, 100, 229, 230]))
    bars_df = make_bars_df(spark, RANDOM_WALK[:230]).withColumn("split", split_points)
    bars_df = bars_df.withColumn("symbol", F.col("split").cast("string"))
    is_before_split = F.datediff("time", F.lit(DAY)) < F.col("split")
    older_df = summaries.summarize(summaries.with_age(bars_df.where(is_before_split)))
    newer_df = summaries.summarize(summaries.with_age(bars_df.where(~is_before_split)))
    merged_df = summaries.merge_summaries(summaries.pair_summaries(older_df, newer_df))
    expected_pdf = pd.concat([compute_pandas_indicators(RANDOM_WALK[:230]).tail(1)] * 7)
    assert_close(summaries.with_latest_indicators(merged_df), "symbol", expected_pdf)


def test_technical_job_reads_only_checkpoint_and_newer_bars(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "quoteloom")
    history_df = make_bars_df(spark, RANDOM_WALK[:203])
    is_new = F.datediff("time", F.lit(DAY)) >= 200
    warehouse.checkpoint.replace(history_df.where(~is_new))
    maintenance.merge_bars(history_df.where(is_new), warehouse)

    for new_bar_count in (3, 0):
        technical.run_technical(warehouse.bars, warehouse, DAY)
        assert f"{new_bar_count} bars are newer" in caplog.text
        assert_same_rows(
            collect_sorted_rows(warehouse.indicators.read(), "sma200"),
            [(RANDOM_WALK[3:203].mean(),)],
        )
        assert warehouse.checkpoint.read().count() == 200
    assert "PartitionFilters: [(concat_ws" in get_executed_plan(
        warehouse.bars.after(timestamp_at(days=201))
    )

    technical.run_technical(warehouse.bars, warehouse, DAY, full_recompute=True)
    assert collect_sorted_rows(warehouse.indicators.read(), "sma200") == [(None,)]
    assert warehouse.checkpoint.read().count() == 3


def test_stored_history_is_shuffled_and_sorted_once(spark, warehouse):
    maintenance.merge_bars(make_bars_df(spark, [1, 2]), warehouse)
    history_df = technical.working_set(warehouse.bars, warehouse.checkpoint)
    plan = get_executed_plan(summaries.summarize(summaries.with_age(history_df)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_one_shuffle_and_two_shuffle_deduplication_match(spark, copies):
    # Synthetic bars with conflicting values within a day, covering null, NaN, inf and signed zero.
    edge_case_values = [None, np.nan, np.inf, -0.0, 0.0, 1.0]
    bars = [
        make_bar(0, close, exchange=exchange, time=time, volume=volume, low=-0.0)
        for exchange in ("X", "", None)
        for time in (timestamp_at(), timestamp_at(days=1), None)
        for close in edge_case_values
        for volume in edge_case_values
    ]
    bars_df = local_frame(spark, copies * bars, STORED_BAR)
    one_shuffle_rows, two_shuffle_rows = (
        priced_bars(bars_df, few_copies=few_duplicates).collect()
        for few_duplicates in (True, False)
    )
    assert len(one_shuffle_rows) == (90 if copies else 0)
    assert sorted(map(repr, one_shuffle_rows)) == sorted(map(repr, two_shuffle_rows))


def test_empty_checkpoint_falls_back_to_full_scan(spark, warehouse):
    maintenance.merge_bars(make_bars_df(spark, [1, 2]), warehouse)
    warehouse.checkpoint.replace(empty_frame(spark, STORED_BAR))
    assert technical.working_set(warehouse.bars, warehouse.checkpoint).count() == 2


def test_state_update_handles_late_and_restated_bars_and_is_idempotent(
    spark, warehouse
):
    def read_state():
        return collect_sorted_rows(
            warehouse.indicator_state.read(), "symbol", "mode", "bar_count", *INDICATORS
        )

    symbols = ("unchanged", "appended", "repaired", "repaired too")
    first_batch = [
        make_bar(day, RANDOM_WALK[day], symbol=symbol)
        for symbol in symbols
        for day in range(1, 16)
    ]
    maintenance.merge_bars(local_frame(spark, first_batch, STORED_BAR), warehouse)
    technical.update_indicator_state(warehouse.bars, warehouse, timestamp_at(days=20))

    day_by_symbol = {"new": 3, "appended": 16, "repaired": 0, "repaired too": 15}
    second_batch = [
        make_bar(day, 9e3, symbol=symbol, written_at=timestamp_at(days=21))
        for symbol, day in day_by_symbol.items()
    ]
    maintenance.merge_bars(local_frame(spark, second_batch, STORED_BAR), warehouse)
    technical.update_indicator_state(warehouse.bars, warehouse, timestamp_at(days=22))

    recomputed_df = summaries.latest_indicators(priced_bars(warehouse.bars.read()))
    recomputed_df = recomputed_df.withColumn(
        "mode", F.substring_index("symbol", " ", 1)
    )
    updated_state = read_state()
    assert_same_rows(
        updated_state,
        collect_sorted_rows(recomputed_df, "symbol", "mode", "bar_count", *INDICATORS),
    )
    technical.update_indicator_state(warehouse.bars, warehouse, timestamp_at(days=22))
    assert read_state() == updated_state
