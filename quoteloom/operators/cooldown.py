"""Batch cooldowns: an event fires unless its key already fired within the cooldown period.

Suppressed events do not extend the cooldown, so each firing depends on the previous one. Regular
keys are processed in one sorted pass. Hot keys are split into time blocks, which are processed in
parallel after a sequential pass over small block summaries finds each block's earliest firing time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.numbers import floor_divide
from quoteloom.functions.times import MICROS_PER_MILLI, MICROS_PER_SECOND, epoch_micros
from quoteloom.operators.joins import Lookup
from quoteloom.operators.ordering import first_per_key
from quoteloom.scratch import materialize

HOT_KEY_SETTING = "spark.quoteloom.cooldown.hotKeyEvents"
HOT_KEY_EVENTS = 500_000
_COOLDOWNS_PER_BLOCK = 8
_MIN_TIME_MICROS = -(2**62)


def hot_key_limit(spark: SparkSession) -> int:
    """Return the event count above which a key is treated as hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_EVENTS)))


def firing_positions(
    keys: np.ndarray, times: np.ndarray, cooldown: np.ndarray | int
) -> list[int]:
    """Return the indices of the events that fire, given events sorted by key and time.

    Gaps are capped at one cooldown, and a key boundary counts as a full cooldown. This puts all
    keys on a single timeline, so one vectorized search finds every event's next eligible event.
    """
    cooldown = np.broadcast_to(cooldown, times.shape)
    gaps = np.minimum(np.diff(times), cooldown[:-1])
    timeline = np.append(
        0, np.cumsum(np.where(keys[1:] == keys[:-1], gaps, cooldown[:-1]))
    )
    successors = np.searchsorted(timeline, timeline[: len(times)] + cooldown).tolist()
    positions, position = [], 0
    while position < len(times):
        positions.append(position)
        position = max(successors[position], position + 1)
    return positions


def with_cooldown_columns(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``key_text`` (the keys serialized as JSON) and ``at_micros`` (epoch microseconds)."""
    doubles = {name for name, dtype in events.dtypes if dtype == "double"}
    # Adding zero normalizes -0.0 to 0.0: they are the same key but serialize differently.
    parts = [
        (F.col(key) + 0.0 if key in doubles else F.col(key)).cast("string")
        for key in keys
    ]
    columns = {
        "key_text": F.to_json(F.array(*parts)),
        "at_micros": epoch_micros(time_col),
    }
    return events.withColumns(columns)


def apply_cooldown(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown_ms: Column | int,
    tie_break: Sequence[str] = (),
    hot_key_events: int | None = None,
) -> DataFrame:
    """Return the events that fire: those at least ``cooldown_ms`` after their key's last firing.

    ``cooldown_ms`` may be an expression over the keys. ``tie_break`` orders events with the same
    timestamp. ``events`` is read more than once, so materialize it if it is expensive to compute.
    """
    if hot_key_events is None:
        hot_key_events = hot_key_limit(events.sparkSession)
    cooldown = F.lit(cooldown_ms).cast("long") * MICROS_PER_MILLI
    keyed = with_cooldown_columns(events.where(cooldown > 0), keys, time_col)
    keyed = keyed.withColumns({"_cooldown": cooldown, "_block": F.lit(0).cast("long")})

    hot_key_counts = keyed.groupBy(*keys).count().where(F.col("count") > hot_key_events)
    if not hot_key_counts.isEmpty():
        hot_keys = Lookup(hot_key_counts.select(*keys), keys)
        hot_events = _split_hot_keys(
            hot_keys.attach(keyed, ["at_micros"], "left_semi"), tie_break
        )
        keyed = hot_keys.attach(keyed, ["at_micros"], "left_anti").unionByName(
            hot_events
        )

    fired = (
        keyed.withColumn("key_text", F.concat_ws(":", "key_text", "_block"))
        .repartition("key_text")
        .sortWithinPartitions("key_text", "at_micros", *tie_break)
        .mapInArrow(_apply_partition_cooldown, keyed.schema)
    )
    return fired.select(events.columns).unionByName(events.where(cooldown <= 0))


def _apply_partition_cooldown(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter a sorted partition to the events that fire, one Arrow batch at a time."""
    last_fired: list[pa.RecordBatch] = []
    for batch in batches:
        # Prepend the last fired event so its cooldown carries across the batch boundary.
        events = pa.concat_batches([*last_fired, batch])
        positions = firing_positions(
            events["key_text"].dictionary_encode().indices.to_numpy(),
            events["at_micros"].to_numpy(),
            events["_cooldown"].to_numpy(),
        )
        fired = events.take(positions)
        yield fired.slice(len(last_fired))
        last_fired = [fired.slice(len(positions) - 1)]


def _split_hot_keys(hot_events: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Split hot keys into time blocks and drop the events suppressed by earlier blocks."""
    block_length = F.greatest(
        F.col("_cooldown") * _COOLDOWNS_PER_BLOCK, F.lit(MICROS_PER_SECOND)
    )
    # Only the first event per timestamp can fire, so a block's duration bounds its row count.
    deduplicated = first_per_key(
        hot_events, ["key_text", "at_micros"], tie_break or ["at_micros"]
    )
    block_id = floor_divide("at_micros", block_length)
    blocks = materialize(deduplicated.withColumn("_block", block_id), "blocks")
    ready_times = (
        blocks.select("key_text", "_block", "at_micros", "_cooldown")
        .groupBy("key_text", "_block")
        .applyInPandas(
            _summarize_block,
            "key_text string, _block long, entries array<long>, ready array<long>",
        )
        .repartition("key_text")
        .sortWithinPartitions("key_text", "_block")
        .mapInPandas(
            _resolve_block_ready_times, "key_text string, _block long, _ready long"
        )
    )
    joined = Lookup(ready_times, ["key_text", "_block"], salts=1).attach(
        blocks, ["at_micros"]
    )
    return joined.where("at_micros >= _ready").drop("_ready")


def _summarize_block(events: pd.DataFrame) -> pd.DataFrame:
    """Map each possible first firing in a block to the time the block's last cooldown expires."""
    key, block_id, _, cooldown = events.iloc[0]
    times = np.sort(events["at_micros"].to_numpy())
    successors = np.searchsorted(times, times + cooldown)
    # A firing in an earlier block cannot suppress more than this block's first event would.
    candidates = np.arange(min(successors[0] + 1, len(times)))
    last = candidates
    while (has_next := successors[last] < len(times)).any():
        last = np.where(has_next, successors[last], last)
    # Among adjacent candidates that lead to the same last firing, keep only the latest.
    distinct = np.append(last[1:] != last[:-1], True)
    summary = (
        key,
        block_id,
        times[candidates[distinct]],
        times[last[distinct]] + cooldown,
    )
    return pd.DataFrame([summary], columns=["key_text", "_block", "entries", "ready"])


def _resolve_block_ready_times(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Scan each key's sorted block summaries to find the earliest time each block may fire."""
    current_key, ready_at = None, _MIN_TIME_MICROS
    for summaries in batches:
        ready_times = []
        for key, _, candidate_times, expiry_times in summaries.itertuples(
            index=False, name=None
        ):
            if key != current_key:
                current_key, ready_at = key, _MIN_TIME_MICROS
            ready_times.append(ready_at)
            index = np.searchsorted(candidate_times, ready_at)
            if index < len(candidate_times):
                ready_at = expiry_times[index]
        yield summaries[["key_text", "_block"]].assign(_ready=ready_times)
