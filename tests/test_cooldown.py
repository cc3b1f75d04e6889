"""Test every cooldown implementation against a sequential reference implementation."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.operators.cooldown import apply_cooldown, firing_positions
from quoteloom.operators.rules import (
    COOLDOWN_KEY,
    MATCH_COLUMNS,
    RuleIndex,
    explode_payload,
)
from quoteloom.operators.ticks import parse_ticks
from quoteloom.operators.watch_list import eligible_rules, fire_rules
from quoteloom.schemas import LONG, TEXT, TIME, record
from quoteloom.session import session_settings
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.tables import local_frame
from quoteloom.streaming.cooldown import StreamCooldown
from tests.helpers import assert_matches_sql, timestamp_at, collect_sorted_rows

EVENTS = st.lists(st.tuples(st.sampled_from("abc"), st.integers(-20, 40)))


def reference_cooldown(events, cooldown):
    """Return the indices of the (key, time) events that fire. Events must be time-ordered per key."""
    last_fired, positions = {}, []
    for position, (key, time) in enumerate(events):
        if key not in last_fired or time - last_fired[key] >= cooldown:
            last_fired[key] = time
            positions.append(position)
    return positions


@settings(database=None, deadline=None)
@given(EVENTS.map(sorted), st.integers(0, 12))
def test_firing_positions_match_reference(events, cooldown):
    keys = np.array([key for key, _ in events], dtype=object)
    times = np.array([time for _, time in events], dtype=np.int64)
    assert firing_positions(keys, times, cooldown) == reference_cooldown(
        events, cooldown
    )


@settings(database=None, deadline=None)
@given(EVENTS, st.integers(0, 12), st.integers(1, 6))
def test_stream_cooldown_is_independent_of_micro_batch_boundaries(
    events, cooldown_hours, batch_size
):
    events = sorted(events, key=lambda event: event[1])
    ms_per_hour = 3_600_000
    events_pdf = pd.DataFrame(
        [
            (0, key, hour * ms_per_hour * 1000, index)
            for index, (key, hour) in enumerate(events)
        ],
        columns=["shard", "key_text", "at_micros", "id"],
    )
    cooldown = StreamCooldown(["key"], "time", cooldown_hours * ms_per_hour, ["id"])
    state, fired_ids = None, []
    for start in range(0, len(events_pdf), batch_size):
        fired_pdf, state = cooldown.decide(
            [events_pdf[start : start + batch_size][::-1]], state
        )
        fired_ids += list(fired_pdf["id"])
    assert sorted(fired_ids) == reference_cooldown(events, cooldown_hours)


def test_stream_state_evicts_expired_keys():
    events_pdf = pd.DataFrame(
        {"shard": [0], "key_text": ["new"], "at_micros": [10**12]}
    )
    _, state = StreamCooldown(["key"], "time", 300_000).decide(
        [events_pdf], (["old"], [0])
    )
    assert state == (["new"], [10**12])


@pytest.mark.parametrize("hot_key_events", [10**6, 500, 0])
def test_splitting_hot_keys_preserves_results(spark, hot_key_events):
    rng = Random(3)
    span_seconds = {"dense": 3000, "sparse": 200_000, "flood": 3, None: 9000}
    keys = rng.choices(list(span_seconds), weights=[5, 3, 3, 1], k=4000)
    events = sorted(
        ((key, rng.randrange(span_seconds[key])) for key in keys), key=lambda e: e[1]
    )
    rows = [
        {"id": n, "key": key, "time": timestamp_at(second)}
        for n, (key, second) in enumerate(events)
    ]
    rng.shuffle(rows)
    cooldowns = [0, 7, 60, 1000]
    events_df = local_frame(spark, rows, record(id=LONG, key=TEXT, time=TIME))
    events_df = events_df.withColumn("pause", F.explode(F.lit(cooldowns)))

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        fired_df = apply_cooldown(
            events_df,
            ["key", "pause"],
            "time",
            F.col("pause") * 1000,
            ["id"],
            hot_key_events,
        )
        expected = [
            (cooldown, index)
            for cooldown in cooldowns
            for index in reference_cooldown(events, cooldown)
        ]
        assert collect_sorted_rows(fired_df, "pause", "id") == expected


def test_partitioning_symbol_rules_across_tasks_preserves_results(
    spark, awkward_market
):
    market_data = MarketData(spark, awkward_market)
    values_df = explode_payload(parse_ticks(market_data.message_log()))
    rules_df = market_data.watch_rules()
    empty_state_df = rules_df.limit(0).select(
        *COOLDOWN_KEY, F.localtimestamp().alias("fired_at")
    )
    eligible_df = eligible_rules(
        values_df, RuleIndex(rules_df), empty_state_df, 300_000
    )
    fired_df = fire_rules(values_df, eligible_df, 300_000, rules_per_part=2).select(
        *MATCH_COLUMNS
    )
    assert_matches_sql(fired_df, "watch_rule_alert_stream", awkward_market)
