"""Generate a small market dataset with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted messages and cells. Timestamps are
coarse-grained and values have low cardinality, so ties and exact boundary values are frequent.
The data is skewed: one symbol accounts for about a third of the rows. The snapshots and messages
span the start of daylight saving time in New York.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.helpers import Record, write_tables

SYMBOLS = ["HOT/USD"] * 4 + ["AAA", "aaa", " AAA", "600519", "霧/鈴", "😀", "Ｚ", "*"]
SERIES = [
    (symbol, exchange, "crypto" if "/" in symbol else "stock")
    for symbol in SYMBOLS
    for exchange in ("X", None)
] + [("AAA", "Y", "stock"), ("AAA", "X", "crypto")]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
LAST_BAR_TIME = datetime(2026, 3, 6)
FIRST_MESSAGE_TIME = datetime(2026, 3, 8, 1, 30)

MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "12",
    '"text"',
    "{}",
    '{"event_type":"feed.heartbeat"}',
    '{"event_type":"price.snapshot","symbol":"AAA","payload":{"price":1}',
    '{"event_type":"price.snapshot","symbol":"AAA"} trailing',
    '{"event_type":"price.snapshot","symbol":"AAA"}{"symbol":"AAA"}',
    '{"event_type":"price.snapshot","symbol":"AAA"}}',
    '[{"event_type":"price.snapshot","symbol":"AAA"}]',
    "{'event_type':'price.snapshot','symbol':'AAA'}",
]
EDGE_CASE_VALUES = [
    None,
    0,
    "100.5",
    " 1e2 ",
    "+.5",
    "n/a",
    "NaN",
    "1,2",
    "1d",
    "",
    True,
    {},
    [1],
]
EDGE_CASE_CELLS = [
    None,
    "",
    "-",
    "NaN",
    "inf",
    "1,204.5",
    " 7.5 ",
    "1.5e+01",
    "0x10",
    "3f",
    "2.",
]
OPERATORS = ["<", "<=", "==", ">=", ">"]
RATIO_LABELS = ["P/E", "P/B", "ROE (%)", "Debt/Equity", "Current Ratio"]


def write_edge_case_market(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = {
        "price_snapshots": _generate_snapshots(rng),
        "bar_history": _generate_bars(rng),
        "tick_messages": _generate_messages(rng),
        "ratio_sheets": _generate_ratio_sheets(rng),
        "alert_rules": _rules(rng, 40),
        "watch_rules": _rules(rng, 120),
        "screen_thresholds": _generate_thresholds(),
        "ingest_markers": [
            {"folder_date": date(2026, 3, 1), "marked_at": datetime(2026, 3, 2)},
            {"folder_date": date(2026, 3, 6), "marked_at": datetime(2026, 3, 20)},
            {"folder_date": date(2026, 3, 7), "marked_at": datetime(2026, 3, 7, 3)},
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_snapshots(rng: Random) -> list[Record]:
    rows = []
    for _ in range(1500):
        symbol, exchange, asset_class = rng.choice(SERIES)
        day = LAST_BAR_TIME + timedelta(days=rng.randrange(3))
        time = day + timedelta(seconds=150 * rng.randrange(-1, 100))
        rows.append(
            {
                "symbol": symbol,
                "exchange": exchange,
                "asset_class": asset_class,
                "time": _maybe_inject_edge_case(rng, time, [None]),
                "price": _maybe_inject_edge_case(
                    rng, rng.randrange(396, 404) / 4, [*EDGE_CASE_NUMBERS, 1e3]
                ),
                "volume": _maybe_inject_edge_case(
                    rng, float(rng.randrange(9)), [*EDGE_CASE_NUMBERS, -1e4], 0.1
                ),
                "folder_date": day.date(),
                "stored_at": time + timedelta(hours=rng.choice([0, 0, 1, 30])),
            }
        )
    redelivered_rows = [
        row | {"stored_at": row["stored_at"] + timedelta(hours=2)} for row in rows[:40]
    ]
    return rows + rows[20:80] + redelivered_rows


def _generate_bars(rng: Random) -> list[Record]:
    rows = []
    lengths = [
        230,
        1,
        13,
        14,
        15,
        19,
        20,
        25,
        26,
        27,
        50,
        199,
        200,
        201,
        230,
        220,
        40,
        5,
        210,
        60,
    ]
    for index, (series, length) in enumerate(
        zip(dict.fromkeys(SERIES), lengths, strict=True)
    ):
        is_flat, close = index in (6, 12), 100.1
        halted_days = 10 * (index % 7 == 3)
        for days_ago in reversed(range(length)):
            if index >= 14 and rng.random() < 0.05:
                continue
            time = LAST_BAR_TIME - timedelta(days=days_ago + halted_days)
            open_ = close
            close = close if is_flat else round(close + rng.randint(-4, 4) / 10, 1)
            ohlcv = {
                "open": open_,
                "high": max(open_, close) + (not is_flat),
                "low": min(open_, close),
                "close": close,
                "volume": float(rng.choice([0, 10, 10, 10, 20, 20, 90])),
            }
            if index >= 14:
                ohlcv = {
                    k: _maybe_inject_edge_case(rng, v, EDGE_CASE_NUMBERS, 0.02)
                    for k, v in ohlcv.items()
                }
            delay_days = _maybe_inject_edge_case(rng, 1, [0, 3, 9], 0.2)
            rows.append(
                dict(zip(("symbol", "exchange", "asset_class"), series))
                | ohlcv
                | {"time": time, "written_at": time + timedelta(days=delay_days)}
            )
    return rows + rng.sample(rows, 60) + rows[:1] * 500


def _generate_messages(rng: Random) -> list[Record]:
    messages, time = [], FIRST_MESSAGE_TIME
    for _ in range(2500):
        gap_seconds = _maybe_inject_edge_case(
            rng, rng.choice([0, 0, 0, 15]), [600, 1800, 7200], 0.01
        )
        time += timedelta(seconds=gap_seconds)
        messages.append(
            (
                time,
                _maybe_inject_edge_case(
                    rng, _generate_tick_json(rng, time), MALFORMED_MESSAGES
                ),
            )
        )
    for time, value in rng.sample(messages, 60):
        for _ in range(3):
            time += timedelta(seconds=rng.choice([0, 30, 600, 600.000001]))
            messages.append((time, value))
    # IDs above 2**53 expose precision loss from any intermediate cast to floating point.
    message_ids = rng.sample(range(2**60, 2**60 + len(messages)), len(messages))
    topics = ["quotes.stock", "quotes.crypto"]
    return [
        dict(
            message_id=message_id,
            topic=rng.choice(topics),
            received_at=time,
            value=value,
        )
        for message_id, (time, value) in zip(message_ids, messages)
    ]


def _generate_tick_json(rng: Random, received_at: datetime) -> str:
    skew_seconds = _maybe_inject_edge_case(
        rng, 0, [-601, -600, -61, -60, 0.0015, 600, 601, 86400, 86401, 2e9], 0.2
    )
    quoted_at = received_at - timedelta(seconds=skew_seconds)
    timestamp_variants = [
        quoted_at.isoformat(),
        quoted_at.isoformat() + "Z",
        (quoted_at + timedelta(hours=7)).isoformat() + "+07:00",
        (quoted_at - timedelta(hours=3.5)).isoformat() + "-03:30",
    ]
    invalid_timestamps = [
        None,
        20260308,
        "pending",
        "2026-03-08",
        "2026-02-30T00:00:00",
    ]
    payload = {
        "price": round(rng.gauss(100, 0.6), 3),
        "pct_change": rng.choice([-5, -2.675, -0.001, 0, 0.125, 3, 5.5]),
        "volume": rng.randrange(5) / 4,
    }
    payload = {
        key: _maybe_inject_edge_case(rng, value, EDGE_CASE_VALUES)
        for key, value in payload.items()
    }
    payload |= _maybe_inject_edge_case(
        rng, {}, [{"symbol": "OTHER"}, {"spread": 3}, {"book": {"price": 1}}]
    )
    source = rng.choice(["vnstock", "vnstock.A", "ccxt.b"])
    body = {
        "event_type": _maybe_inject_edge_case(
            rng, "price.snapshot", [None, 1, "Price.Snapshot"]
        ),
        "symbol": _maybe_inject_edge_case(
            rng, rng.choice(SYMBOLS), [None, 600519, True, "true", "", {}]
        ),
        "source": _maybe_inject_edge_case(
            rng, source, [None, 5, "5", "CCXT", ["ccxt"]]
        ),
        "timestamp": _maybe_inject_edge_case(
            rng, rng.choice(timestamp_variants), invalid_timestamps
        ),
        "payload": _maybe_inject_edge_case(
            rng, payload, [None, [], "", 7, json.dumps(payload)]
        ),
    }
    fields = rng.sample(list(body.items()), _maybe_inject_edge_case(rng, 5, [4]))
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)


def _generate_ratio_sheets(rng: Random) -> list[Record]:
    rows = []
    fetch_dates = [
        date(2026, 12, 18),
        date(2026, 12, 22),
        date(2026, 12, 25),
        date(2026, 12, 29),
    ]
    for fetched_on in [*fetch_dates, date(2027, 1, 1)]:
        for symbol in rng.sample([*dict.fromkeys(SYMBOLS), *"BCDEFGHIJKLM"], 18):
            num_columns = rng.choice([0, 1, 3, 3, 5, 5])
            labels = ["Ratio Year Id"] * rng.choice([0, 1, 1, 1, 2]) + RATIO_LABELS
            labels += rng.sample([*RATIO_LABELS, None, "", "p/e", "P/B "], 2)
            for index, label in enumerate(rng.sample(labels, len(labels))):
                if label == "Ratio Year Id":
                    base_values = ["2023", "2024", "2025", "2025.9", "0.5", "-2026"]
                else:
                    base_values = ["0.12", "1", "1.5", "2", "20", "30"]
                num_cells = _maybe_inject_edge_case(
                    rng, num_columns, [num_columns // 2]
                )
                cells = [
                    _maybe_inject_edge_case(
                        rng, rng.choice(base_values), EDGE_CASE_CELLS
                    )
                    for _ in range(num_cells)
                ]
                key = {"symbol": symbol, "fetched_on": fetched_on, "row_idx": index}
                rows.append(key | {"item_en": label, "cells": cells})
    return rows + rng.sample(rows, 30)


def _rules(rng: Random, num_rules: int) -> list[Record]:
    thresholds_by_field = {
        "price": [0.0, -0.0, 100.0, 100.5],
        "pct_change": [-5.0, 3.0],
        "volume": [1.0],
        "spread": [3.0],
        "rsi14": [50.0, 100.0],
        "macd_hist": [0.0],
    }
    rows = []
    for rule_id in rng.sample(range(1000), num_rules):
        field = rng.choice(list(thresholds_by_field))
        rule = {
            "source": rng.choice(
                ["*", "*", None, "stock", "crypto", "unknown", "Stock"]
            ),
            "symbol": rng.choice(["*"] * 6 + SYMBOLS),
            "field": field,
            "operator": _maybe_inject_edge_case(
                rng, rng.choice(OPERATORS), ["!=", "> "]
            ),
            "threshold": rng.choice(thresholds_by_field[field]),
            "message": _maybe_inject_edge_case(
                rng, f"100% of {{rule}} {rule_id}", ["😀" * 420], 0.1
            ),
        }
        rule_with_nulls = {
            name: _maybe_inject_edge_case(rng, value, [None])
            for name, value in rule.items()
        }
        rows.append(rule_with_nulls | {"rule_id": rule_id})
    return rows


def _generate_thresholds() -> list[Record]:
    rows = [
        (7, "default", "pe_ratio", None, 20.0),
        (3, "default", "roe", ">", 0.12),
        (5, "default", "eps", ">", 0.0),
        (1, "default", "pb_ratio", "!=", 1.0),
        (9, "default", "de_ratio", "<", None),
        (2, "exact", "de_ratio", "==", 2.0),
        (4, "exact", "current_ratio", ">=", 1.0),
        (6, "nobody", "roe", "<", -1.0),
        (8, "draft", "ROE", "", None),
        (10, "draft", "roe", "", 1.0),
    ]
    return [
        dict(zip(("threshold_id", "screen", "field", "op", "value"), row))
        for row in rows
    ]
