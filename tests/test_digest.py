import math
import random
from unittest.mock import patch

import pytest

from quoteloom.operators.movers import daily_digests
from quoteloom.plans import digest, end_of_day, maintenance
from quoteloom.schemas import SNAPSHOT, STORED_BAR
from quoteloom.settings import DigestSettings
from quoteloom.sources.tables import local_frame
from tests.helpers import (
    DAY,
    timestamp_at,
    make_bar,
    collect_sorted_rows,
    make_snapshot,
)


def test_digest_ranks_breaks_ties_and_overwrites_day_partition(spark, warehouse):
    bars = [
        make_bar(0, 11.0, open=10.0, symbol="b", volume=5.0),
        make_bar(0, 11.0, open=10.0, symbol="Z", volume=None),
        make_bar(0, 12.0, open=10.0, symbol="top", volume=None),
        make_bar(0, 10.0, symbol="flat", volume=9.0),
        make_bar(0, 10.0, open=0.0, symbol="unpriced", volume=7.0),
        make_bar(1, 9.0, open=10.0, symbol="tomorrow"),
    ]
    maintenance.merge_bars(local_frame(spark, bars, STORED_BAR), warehouse)
    digest.backfill_digests(warehouse.bars, warehouse)
    digest.run_digest(warehouse.bars, warehouse, DAY, DigestSettings(top_n=2))
    assert collect_sorted_rows(
        warehouse.digest.read(), "day", "category", "rank", "symbol"
    ) == [
        ("02", "gainer", 1, "top"),
        ("02", "gainer", 2, "Z"),
        ("02", "volume", 1, "flat"),
        ("02", "volume", 2, "unpriced"),
        ("03", "loser", 1, "tomorrow"),
        ("03", "volume", 1, "tomorrow"),
    ]


@pytest.mark.parametrize("top_n", [1, 10, 200])
def test_prefiltering_by_cutoff_preserves_rankings(spark, top_n):
    rng = random.Random(top_n)
    invalid_values = [None, math.nan, math.inf, -math.inf]
    values = [*invalid_values, 0.0, -1.0, *map(float, range(1, 40))]
    bars = []
    # One synthetic day per case: mixed values, all ties, few qualifying bars, duplicate top bars.
    for n in range(150):
        series = {"symbol": f"s{n // 2}", "exchange": "X" if n % 2 else None}
        open_, close, volume = rng.choices(values, k=3)
        sparse_volume = invalid_values[n % 4] if n % 50 else -1.0
        bars += [
            make_bar(0, 1.0, **series)
            | {"open": open_, "close": close, "volume": volume},
            make_bar(1, 11.0, open=10.0, volume=5.0, **series),
            make_bar(2, 10.0 + (n > 146), open=10.0, volume=sparse_volume, **series),
            *(30 if n in (0, 149) else 1)
            * [make_bar(3, n + 1.0, open=75.0, volume=1.0 * n, **series)],
        ]
    bars_df = local_frame(spark, bars, STORED_BAR)
    prefiltered_df, baseline_df = (
        daily_digests(bars_df, top_n, limit) for limit in (100, len(bars))
    )
    assert sorted(map(repr, prefiltered_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )


def test_digest_scans_daily_bars_once_before_ranking(spark, warehouse):
    bars_df = local_frame(spark, [make_bar(0, 1.0)], STORED_BAR)
    maintenance.merge_bars(bars_df, warehouse)
    df_class = type(bars_df)
    with (
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
        patch.object(
            df_class, "isEmpty", autospec=True, side_effect=df_class.isEmpty
        ) as is_empty_spy,
    ):
        digest.run_digest(warehouse.bars, warehouse, DAY)
    assert count_spy.call_count + is_empty_spy.call_count == 1
    assert collect_sorted_rows(warehouse.digest.read(), "category", "symbol") == [
        ("volume", "AAA")
    ]


def test_digest_skips_write_for_day_without_bars(warehouse, caplog):
    digest.run_digest(warehouse.bars, warehouse, DAY)
    assert "has no bars" in caplog.text
    assert not warehouse.digest.exists()


def test_end_of_day_runs_only_selected_jobs(spark, warehouse):
    snapshots_df = local_frame(
        spark, [make_snapshot(-5, 10.0), make_snapshot(5, 11.0)], SNAPSHOT
    )
    end_of_day.run_end_of_day(snapshots_df, warehouse, DAY, jobs=["digest", "ingest"])
    assert collect_sorted_rows(warehouse.bars.read(), "time") == [(timestamp_at(),)]
    assert not warehouse.indicators.exists()
    movers_df = end_of_day.movers_with_indicators(warehouse, DAY)
    assert collect_sorted_rows(movers_df, "category", "sma20") == [
        ("gainer", None),
        ("volume", None),
    ]
    with pytest.raises(ValueError, match="unknown jobs"):
        end_of_day.run_end_of_day(snapshots_df, warehouse, DAY, jobs=["screener"])
