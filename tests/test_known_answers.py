"""End-to-end query tests on small boundary-case datasets with hand-computed expected results."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, timedelta
from typing import NamedTuple

import pytest

from quoteloom.queries.catalog import all_queries
from quoteloom.session import SHUFFLE_PARTITIONS
from tests.helpers import (
    DAY,
    Record,
    assert_same_rows,
    timestamp_at,
    make_bar,
    rule,
    make_ratio_sheet,
    make_snapshot,
    make_tick,
    write_tables,
)


class Case(NamedTuple):
    tables: dict[str, list[Record]]
    columns: str
    rows: list[tuple]


def make_daily_bars(closes: Iterable[float], **fields) -> list[Record]:
    return [make_bar(day, float(close), **fields) for day, close in enumerate(closes)]


def make_pe_ratio_sheets(fetched_on: date = DAY, **pe_ratios: float) -> list[Record]:
    sheets = (
        make_ratio_sheet(s, ("P/E", [str(v)]), fetched_on=fetched_on)
        for s, v in pe_ratios.items()
    )
    return [row for rows in sheets for row in rows]


def threshold(
    threshold_id: int, field: str, op: str | None, value: float | None
) -> Record:
    return dict(
        threshold_id=threshold_id, screen="default", field=field, op=op, value=value
    )


def to_epoch_millis(second: int) -> int:
    return int(timestamp_at(second).replace(tzinfo=UTC).timestamp()) * 1000


def format_burst_message(
    symbol: str, std_dev: str, tick_count: int, mean_price: str
) -> str:
    return (
        f"⚡ *Volatility Burst*\n*Symbol:* `{symbol}`\n"
        f"*Std Dev:* `{std_dev}` | *Ticks:* `{tick_count}`\n*Mean Price:* `{mean_price}`"
    )


LOW_PE_THRESHOLDS = [threshold(1, "pe_ratio", None, 20.0)]

# A flat series breaches its upper band for one day; its RSI stays at 100 until the first loss.
SPIKE_TABLES = {
    "bar_history": make_daily_bars([*20 * [10], 11, 10, 10.2])
    + make_daily_bars(40 * [10], symbol="FLAT")
}

# Two rules have the same condition. The ticks straddle 04:00 (second 14,400).
ALERT_TABLES = {
    "alert_rules": [
        rule(1, ">", 5.0, symbol="AAA"),
        rule(2, ">", 5.0),
        rule(3, "!=", 5.0),
    ],
    "tick_messages": [
        make_tick(1, 14_300, 6),
        make_tick(2, 14_400, 8),
        make_tick(3, 14_600, 9),
        make_tick(4, 15_200, 3),
        make_tick(5, 14_400, 7, "BBB"),
    ],
}

# AAA has two tick clusters with a standard deviation of 2 and adjacent windows. EDGE has a
# standard deviation of exactly 0.5, and FEW has too few ticks.
BURST_TABLES = {
    "alert_rules": [rule(1, "==", 7.0)],
    "tick_messages": [
        *(
            make_tick(second, second, price)
            for start in (0, 540)
            for second, price in enumerate([2, 4, 4, 4, 5, 5, 7, 9], start)
        ),
        *(make_tick(100 + index, 0, 100 + index % 2, "EDGE") for index in range(6)),
        *(make_tick(200 + index, 0, 100 * index, "FEW") for index in range(4)),
    ],
}

BAR_CASES = {
    "missing_bar_gaps": Case(
        {
            "bar_history": [
                *(make_bar(day, 1.0, symbol="FULL") for day in (0, 1, 2, 4, 7, 8)),
                *(
                    make_bar(1, None),
                    make_bar(7, 1.0),
                    make_bar(3, 1.0, asset_class="crypto"),
                ),
            ]
        },
        "symbol gap_start gap_end missing_days ongoing",
        [
            ("AAA", timestamp_at(days=2), timestamp_at(days=4), 2, False),
            ("AAA", timestamp_at(days=8), timestamp_at(days=8), 1, True),
        ],
    ),
    "intraday_bars": Case(
        {
            "price_snapshots": [
                *(
                    make_snapshot(0, 5.0),
                    make_snapshot(0, 3.0, volume=3.0),
                    make_snapshot(10, math.nan),
                ),
                *(
                    make_snapshot(299.999999, 4.0, volume=-1.0),
                    make_snapshot(299.999999, 0.0, volume=None),
                ),
                make_snapshot(300, 7.0, volume=0.0),
            ]
        },
        "bar_start open high low close volume vwap snapshots",
        [
            (timestamp_at(0), 3.0, 5.0, 0.0, 4.0, 4.0, 3.5, 4),
            (timestamp_at(300), 7.0, 7.0, 7.0, 7.0, 0.0, None, 1),
        ],
    ),
    "calendar_bars": Case(
        {
            "bar_history": [
                make_bar(27, 10.0),
                *2 * [make_bar(28, 20.0)],
                make_bar(29, None),
                make_bar(30, 30.0),
            ]
        },
        "period period_start open close pct_change bars",
        [
            ("week", date(2026, 3, 23), 10.0, 10.0, 0.0, 1),
            ("week", date(2026, 3, 30), 20.0, 30.0, 50.0, 2),
            ("month", date(2026, 3, 1), 10.0, 20.0, 100.0, 2),
            ("month", date(2026, 4, 1), 30.0, 30.0, 0.0, 1),
        ],
    ),
    "consolidated_daily_prices": Case(
        {
            "price_snapshots": [
                *(
                    make_snapshot(0, 10.0),
                    make_snapshot(5, 8.0),
                    make_snapshot(9, 99.0, exchange=None),
                ),
                *(
                    make_snapshot(1, 9.0, exchange="A"),
                    make_snapshot(5, 10.0, exchange="A"),
                ),
            ]
        },
        "exchanges lead_exchange close volume vwap spread_pct",
        [(2, "A", 10.0, 4.0, 9.25, 25.0)],
    ),
    "snapshot_quality_report": Case(
        {
            "price_snapshots": [
                *(
                    make_snapshot(0, 1.0),
                    make_snapshot(0, 1.0, stored_at=timestamp_at(3601)),
                ),
                *2 * [make_snapshot(1, math.nan)],
                *(
                    make_snapshot(2, 0.0, volume=-1.0, stored_at=timestamp_at(3602)),
                    make_snapshot(3, None, time=None),
                ),
            ]
        },
        "snapshots no_time bad_price zero_price bad_volume late repeats",
        [(6, 1, 3, 1, 1, 1, 2)],
    ),
    "busiest_symbols": Case(
        {
            "price_snapshots": [
                make_snapshot(0, None, symbol=s) for s in "H" * 395 + "E" * 4 + "R"
            ]
        },
        "symbol day_snapshots snapshots",
        [("H", 400, 395), ("E", 400, 4)],
    ),
}

INDICATOR_CASES = {
    "checkpoint_audit": Case(
        {
            "bar_history": [
                *(
                    make_bar(4, 1.0),
                    make_bar(5, 1.0, written_at=timestamp_at(days=15)),
                    make_bar(10, 1.0),
                    make_bar(20, 1.0),
                ),
                *make_daily_bars(range(21), symbol="PUNCTUAL"),
            ]
        },
        "symbol overlooked_bars oldest_time newest_time",
        [("AAA", 1, timestamp_at(days=5), timestamp_at(days=5))],
    ),
    "intraday_indicators": Case(
        {
            "price_snapshots": [
                make_snapshot(600 * n, 23.0 if n == 26 else 10.0) for n in range(1, 27)
            ]
        },
        "bar_start sma20 rsi14 macd macd_signal",
        [
            *((timestamp_at(600 * n), None, None, None, None) for n in range(1, 14)),
            *((timestamp_at(600 * n), None, 100.0, None, None) for n in range(14, 20)),
            *((timestamp_at(600 * n), 10.0, 100.0, None, None) for n in range(20, 26)),
            (timestamp_at(600 * 26), 10.65, 100.0, 28 / 27, 28 / 135),
        ],
    ),
    "indicator_signals": Case(
        SPIKE_TABLES,
        "symbol time signal turned_on",
        [
            ("AAA", timestamp_at(days=20), "above_band", True),
            ("AAA", timestamp_at(days=21), "above_band", False),
            ("AAA", timestamp_at(days=21), "overbought", False),
        ],
    ),
    "signal_forward_returns": Case(
        SPIKE_TABLES,
        "signal turned_on horizon events mean_return_pct share_up",
        [
            ("above_band", True, 1, 1, -100 / 11, 0.0),
            ("above_band", False, 1, 1, 2.0, 1.0),
            ("overbought", False, 1, 1, 2.0, 1.0),
        ],
    ),
    "digest_streaks": Case(
        {
            "bar_history": [
                *(make_bar(day, 2.0, open=1.0) for day in (0, 1, 4, 6)),
                *(make_bar(day, 9.0, open=1.0, symbol="BBB") for day in (1, 5)),
            ]
        },
        "symbol category first_day last_day streak_days best_rank",
        [
            ("AAA", category, timestamp_at(days=0), timestamp_at(days=4), 3, 1)
            for category in ("gainer", "volume")
        ],
    ),
    "unusual_volume": Case(
        {
            "bar_history": [
                *make_daily_bars(20 * [10], volume=2.0),
                *(
                    make_bar(20, 10.0, open=8.0, volume=6.0),
                    make_bar(21, 10.0, volume=6.5),
                ),
                *(
                    *make_daily_bars(19 * [10], symbol="NEW"),
                    make_bar(19, 10.0, symbol="NEW", volume=99.0),
                ),
            ]
        },
        "symbol time usual_volume volume_ratio pct_change",
        [("AAA", timestamp_at(days=20), 2.0, 3.0, 25.0)],
    ),
    "market_breadth": Case(
        {
            "bar_history": [
                *(*make_daily_bars(199 * [10]), make_bar(199, 11.0, open=10.0)),
                *(
                    make_bar(0, 1.0, open=2.0, symbol="DOWN"),
                    make_bar(0, 1.0, open=0.0, symbol="ZERO"),
                ),
            ]
        },
        "time bars advancers decliners unchanged advance_line with_sma200 above_sma200",
        [
            (timestamp_at(days=0), 3, 0, 1, 1, -1, 0, 0),
            *((timestamp_at(days=day), 1, 0, 0, 1, -1, 0, 0) for day in range(1, 199)),
            (timestamp_at(days=199), 1, 1, 0, 0, 0, 1, 1),
        ],
    ),
    "series_risk_summary": Case(
        {
            "bar_history": make_daily_bars([4, 8, 4, 8, 4])
            + make_daily_bars([3, 0], symbol="ONE")
        },
        "symbol bars total_return_pct volatility max_drawdown_pct trough_time",
        [
            ("AAA", 5, 0.0, math.log(2), 50.0, timestamp_at(days=2)),
            ("ONE", 1, 0.0, None, 0.0, timestamp_at()),
        ],
    ),
    "market_beta": Case(
        {
            "bar_history": [
                *make_daily_bars(
                    (math.exp(0.01 * (n % 2)) for n in range(31)), symbol="CALM"
                ),
                *make_daily_bars(
                    (7 * math.exp(0.03 * (n % 2)) for n in range(31)), symbol="WILD"
                ),
                *make_daily_bars(range(1, 31), symbol="SHORT", asset_class="crypto"),
            ]
        },
        "symbol returns alpha beta r_squared",
        [("CALM", 30, 0.0, 0.5, 1.0), ("WILD", 30, 0.0, 1.5, 1.0)],
    ),
}

SCREEN_CASES = {
    "fundamentals_by_year": Case(
        {
            "ratio_sheets": make_ratio_sheet(
                "A",
                ("Ratio Year Id", ["2025.0", "2024", "2024", "2022", "TTM"]),
                ("ROE (%)", ["12", "10", "99", "5", "1"]),
            )
        },
        "fiscal_year roe roe_change",
        [(2025, 12.0, 2.0), (2024, 10.0, None), (2022, 5.0, None)],
    ),
    "screen_funnel": Case(
        {
            "ratio_sheets": [
                *make_ratio_sheet("A", ("P/E", ["10"]), ("ROE (%)", ["20"])),
                *make_ratio_sheet("B", ("P/E", ["20"]), ("ROE (%)", ["5"])),
                *make_pe_ratio_sheets(C=21, D=math.nan),
            ],
            "screen_thresholds": [
                *(
                    *LOW_PE_THRESHOLDS,
                    threshold(2, "eps", "!=", None),
                    threshold(3, "roe", ">", 5.0),
                ),
                *(
                    threshold(4, "pb_ratio", "!=", None),
                    threshold(5, "de_ratio", "!=", 1.0),
                ),
            ],
        },
        "threshold_id status rows_before rows_after",
        [
            *((1, "applied", 4, 2), (2, "unknown_field", 2, 2), (3, "applied", 2, 1)),
            *((4, "no_value", 1, 1), (5, "unknown_op", 1, 1)),
        ],
    ),
    "screener_changes": Case(
        {
            "ratio_sheets": [
                *make_pe_ratio_sheets(A=20, B=30, C=10, STAYS=10),
                *make_pe_ratio_sheets(
                    DAY + timedelta(days=7), A=30, B=20, D=10, STAYS=10
                ),
            ],
            "screen_thresholds": LOW_PE_THRESHOLDS,
        },
        "symbol previous_fetch change cause",
        [
            *(("A", DAY, "left", "pe_ratio"), ("B", DAY, "entered", "pe_ratio")),
            *(("C", DAY, "left", "no_sheet"), ("D", DAY, "entered", "no_sheet")),
        ],
    ),
    "screener_with_trend": Case(
        {
            "ratio_sheets": make_pe_ratio_sheets(
                AAA=10, FLAT=10, YOUNG=10, COIN=10, DEAR=30
            ),
            "screen_thresholds": LOW_PE_THRESHOLDS,
            "bar_history": [
                *(
                    *make_daily_bars(range(1, 201)),
                    *make_daily_bars(200 * [5], symbol="FLAT"),
                ),
                *(
                    make_bar(0, 1.0, symbol="YOUNG"),
                    make_bar(0, 1.0, symbol="COIN", asset_class="crypto"),
                ),
            ],
        },
        "symbol close sma50 sma200 uptrend",
        [
            *(("AAA", 200.0, 175.5, 100.5, True), ("FLAT", 5.0, 5.0, 5.0, False)),
            *(("YOUNG", 1.0, None, None, None), ("COIN", None, None, None, None)),
        ],
    ),
}

ALERT_CASES = {
    "band_breach_stream": Case(
        {
            "bar_history": make_daily_bars(10 * [9, 11]),
            "tick_messages": [
                make_tick(second, second, price)
                for second, price in {
                    0: 12,
                    1: 12.5,
                    2: 7,
                    300: 13,
                    301: 13,
                    700: 0,
                }.items()
            ],
        },
        "message_id side band",
        [(1, "upper", 12.0), (2, "lower", 8.0), (301, "upper", 12.0)],
    ),
    "indicator_rule_alerts": Case(
        {
            "bar_history": [make_bar(0, 99.0), make_bar(1, 1.1, open=1.0)],
            "alert_rules": [
                *(
                    rule(1, "==", 10.0, field="pct_change"),
                    rule(2, ">", 0.0, field="rsi14"),
                ),
                *(rule(3, ">", 1.1, field="close"), rule(4, ">=", 1.1, field="close")),
                rule(5, ">", 0.0, field="close", source="crypto"),
            ],
        },
        "rule_id matched_value",
        [(1, 10.0), (4, 1.1)],
    ),
    "price_alert_stream": Case(
        ALERT_TABLES, "message_id rule_id", [(1, 1), (3, 1), (5, 2)]
    ),
    "price_alert_backfill": Case(
        ALERT_TABLES, "message_id rule_id", [(1, 1), (3, 1), (5, 2)]
    ),
    "price_alert_rule_reload": Case(
        ALERT_TABLES, "message_id rule_id run", [(1, 2, 1), (3, 1, 2), (5, 2, 2)]
    ),
    "alert_rule_activity": Case(
        ALERT_TABLES,
        "rule_id matches fired suppressed symbols last_fired_at",
        [
            (1, 3, 2, 1, 1, timestamp_at(14_600)),
            (2, 4, 1, 3, 1, timestamp_at(14_400)),
            (3, 0, 0, 0, 0, None),
        ],
    ),
    "cooldown_sweep": Case(
        ALERT_TABLES,
        "symbol cooldown_s matches alerts peak_hour_alerts",
        [
            *(("AAA", 0, 6, 6, 4), ("AAA", 60, 6, 3, 2), ("AAA", 300, 6, 2, 1)),
            *(("AAA", 900, 6, 1, 1), ("AAA", 3600, 6, 1, 1)),
            *(("BBB", seconds, 1, 1, 1) for seconds in (0, 60, 300, 900, 3600)),
        ],
    ),
    "alert_follow_through": Case(
        ALERT_TABLES,
        "message_id later_ticks last_price high move_pct",
        [(1, 3, 3.0, 9.0, -50.0), (3, 1, 3.0, 3.0, -200 / 3), (5, 0, None, None, None)],
    ),
}

FIRED_BURSTS_CASE = Case(
    BURST_TABLES,
    "symbol window_start_ms window_end_ms price_count std_dev mean_price",
    [
        ("AAA", to_epoch_millis(-240), to_epoch_millis(60), 8, 2.0, 5.0),
        ("AAA", to_epoch_millis(300), to_epoch_millis(600), 8, 2.0, 5.0),
        ("EDGE", to_epoch_millis(-240), to_epoch_millis(60), 6, 0.5, 100.5),
    ],
)
BURST_CASES = {
    "volatility_burst_stream": FIRED_BURSTS_CASE,
    "burst_alert_backfill": FIRED_BURSTS_CASE,
    "confirmed_burst_stream": Case(
        BURST_TABLES,
        "symbol window_start_ms price_alerts first_message_id",
        [("AAA", to_epoch_millis(-240), 1, 6), ("AAA", to_epoch_millis(300), 1, 546)],
    ),
    "burst_alert_delivery": Case(
        BURST_TABLES,
        "alert_text status",
        [
            *2 * [(format_burst_message("AAA", "2.0000", 8, "5.0000"), "suppressed")],
            (format_burst_message("EDGE", "0.5000", 6, "100.5000"), "suppressed"),
        ],
    ),
    "burst_episodes": Case(
        BURST_TABLES,
        "symbol episode_start episode_end bursts peak_std_dev price_count",
        [
            ("AAA", timestamp_at(-240), timestamp_at(840), 10, 2.0, 16),
            ("EDGE", timestamp_at(-240), timestamp_at(300), 5, 0.5, 6),
        ],
    ),
    "burst_threshold_sweep": Case(
        BURST_TABLES,
        "measure threshold bursts alerts symbols",
        [
            *(("absolute", level, 15, 3, 2) for level in (0.25, 0.5)),
            *(("absolute", level, 10, 2, 1) for level in (1.0, 2.0)),
            ("percent", 0.25, 15, 3, 2),
            *(("percent", level, 10, 2, 1) for level in (0.5, 1.0, 2.0)),
        ],
    ),
}

CASES = BURST_CASES | ALERT_CASES | SCREEN_CASES | INDICATOR_CASES | BAR_CASES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future of each query's rows. Spark job startup dominates, so they run concurrently."""

    def run_query(name: str, data_dir: str) -> list:
        session = spark.newSession()
        session.conf.set(SHUFFLE_PARTITIONS, "2")
        return all_queries()[name](session, data_dir).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            run_query, name, write_tables(tmp_path_factory.mktemp(name), **case.tables)
        )
        for name, case in CASES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    _, columns, expected = CASES[name]
    actual = [
        [row[column] for column in columns.split()] for row in results[name].result()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("backfill", "live"),
    [
        ("price_alert_backfill", "price_alert_stream"),
        ("burst_alert_backfill", "volatility_burst_stream"),
    ],
)
def test_backfill_matches_streaming_output(results, backfill, live):
    backfill_rows, stream_rows = (
        sorted(map(repr, results[name].result())) for name in (backfill, live)
    )
    assert backfill_rows == stream_rows
