"""Streaming cooldowns, backed by a table for ticks and by Spark's state store for windows."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import ArrayType, StructType

from quoteloom.functions.times import MICROS_PER_MILLI, MICROS_PER_SECOND
from quoteloom.operators.cooldown import (
    apply_cooldown,
    firing_positions,
    with_cooldown_columns,
)
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import DOUBLE, LONG, TEXT, TIME, record
from quoteloom.scratch import materialize
from quoteloom.sources.tables import AtomicTable

# How long state is retained after a cooldown expires, in case a broker partition lags the others.
GRACE_PERIOD_MICROS = 3600 * MICROS_PER_SECOND
# Cooldown key for price alerts.
CONDITION_KEY = record(symbol=TEXT, field=TEXT, operator=TEXT, threshold=DOUBLE)
_STATE_SCHEMA = record(keys=ArrayType(TEXT), fired_at=ArrayType(LONG))

ShardState = tuple[Sequence[str], Sequence[int]]


class TableBackedCooldown:
    """Applies a cooldown on ``received_at`` across micro-batches, storing its state in a table.

    Each micro-batch uses the batch operator, so a hot key is split by time across many tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: StructType, cooldown_ms: int
    ) -> None:
        self.last_fired = AtomicTable(spark, path, record(keys, fired_at=TIME))
        self.cooldown_ms = cooldown_ms
        self._keys = keys.names

    def fire(self, events: DataFrame, tie_break: Sequence[str]) -> DataFrame:
        """Return the events in a micro-batch that are not suppressed by the cooldown."""
        if self.cooldown_ms and self.last_fired.version() >= 0:
            cooldown_end = F.col("fired_at") + F.lit(
                timedelta(milliseconds=self.cooldown_ms)
            )
            joined = Lookup(self.last_fired.read(), self._keys).attach(
                events, tie_break, "left"
            )
            is_eligible = F.col("fired_at").isNull() | (
                F.col("received_at") >= cooldown_end
            )
            events = joined.where(is_eligible).drop("fired_at")
        eligible = materialize(events, "due")
        return apply_cooldown(
            eligible, self._keys, "received_at", self.cooldown_ms, tie_break
        )

    def remembering(self, last_fired: DataFrame, fired: DataFrame) -> DataFrame:
        """Return ``last_fired`` merged with ``fired``, evicting entries past the grace period."""
        max_fired_at = last_fired.agg(F.max("fired_at")).scalar()
        ttl = F.lit(
            timedelta(milliseconds=self.cooldown_ms, microseconds=GRACE_PERIOD_MICROS)
        )
        retained = last_fired.where(F.col("fired_at") >= max_fired_at - ttl)
        firings = retained.unionByName(
            fired.selectExpr(*self._keys, "received_at AS fired_at")
        )
        return firings.groupBy(*self._keys).agg(F.max("fired_at").alias("fired_at"))


@dataclass(frozen=True)
class StreamCooldown:
    """Suppresses an event if its ``keys`` fired less than ``cooldown_ms`` before its ``time``.

    The overhead of one Python call per key would dominate, so keys are hashed into shards and
    processed one shard at a time. The shard count is fixed for a given checkpoint. Use this for
    events with a bounded rate, such as windows; for ticks, use :class:`TableBackedCooldown`.
    """

    keys: Sequence[str]
    time: str
    cooldown_ms: int
    tie_break: Sequence[str] = ()

    def apply(self, events: DataFrame, num_shards: int) -> DataFrame:
        """Return the events that are not suppressed by the cooldown."""
        schema = record(**{field.name: field.dataType for field in events.schema})
        keyed = with_cooldown_columns(events, self.keys, self.time)
        sharded = keyed.withColumn("shard", F.pmod(F.xxhash64("key_text"), num_shards))
        return sharded.groupBy("shard").transformWithStateInPandas(
            _CooldownProcessor(self), schema, "append", "None"
        )

    def decide(
        self, chunks: Iterable[pd.DataFrame], state: ShardState | None
    ) -> tuple[pd.DataFrame, ShardState]:
        """Return the fired events and updated state for one shard of a micro-batch."""
        cooldown_micros = self.cooldown_ms * MICROS_PER_MILLI
        last_fired = dict(zip(*state)) if state else {}
        events = pd.concat(chunks, ignore_index=True)
        cutoff = events["at_micros"].max() - cooldown_micros - GRACE_PERIOD_MICROS

        in_cooldown = (
            events["at_micros"] - events["key_text"].map(last_fired) < cooldown_micros
        )
        eligible = events[~in_cooldown].sort_values(
            ["key_text", "at_micros", *self.tie_break]
        )
        keys = eligible["key_text"].to_numpy()
        times = eligible["at_micros"].to_numpy()
        fired = eligible.iloc[firing_positions(keys, times, cooldown_micros)]

        last_fired.update(zip(fired["key_text"], fired["at_micros"].tolist()))
        retained = {
            key: fired_at for key, fired_at in last_fired.items() if fired_at >= cutoff
        }
        new_state = (list(retained), list(retained.values()))
        return fired.drop(columns=["shard", "key_text", "at_micros"]), new_state


class _CooldownProcessor(StatefulProcessor):
    def __init__(self, cooldown: StreamCooldown) -> None:
        self._cooldown = cooldown

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("last_fired", _STATE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        state = self._state.get() if self._state.exists() else None
        fired, new_state = self._cooldown.decide(rows, state)
        self._state.update(new_state)
        yield fired
