"""Evaluate a large rule set on a bounded batch of ticks without materializing every match.

A hot symbol has the most ticks and the most rules. Joining them would produce their cross product,
and the cooldown discards nearly all of those matches. Rules are therefore pruned first against the
min/max of each symbol's values. The remaining rules are split into parts, the symbol's values are
replicated to each part, and a binary search skips from one firing to the next.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.comparisons import COMPARISONS, compare
from quoteloom.functions.numbers import floor_divide
from quoteloom.functions.times import MICROS_PER_MILLI, MICROS_PER_SECOND, epoch_micros
from quoteloom.operators.cooldown import hot_key_limit
from quoteloom.operators.rules import COOLDOWN_KEY, RuleIndex
from quoteloom.schemas import DOUBLE, LONG, TEXT, record
from quoteloom.session import get_shuffle_partitions

RULES_PER_PART = 250

_WATCH_KEY = ["symbol", "field"]
_FIRED_RULE = record(rule_id=LONG, operator=TEXT, threshold=DOUBLE, message=TEXT)
_SHARDS_PER_PARTITION = 8


def split_by_time(values: DataFrame) -> list[DataFrame]:
    """Split values into consecutive time ranges in which each symbol's values fit in one task.

    Boundaries fall on whole seconds. Only a large backlog for a hot symbol needs multiple ranges.
    """
    limit = max(hot_key_limit(values.sparkSession), 1)
    second = floor_divide(epoch_micros("received_at"), MICROS_PER_SECOND)
    running_count = F.sum("count").over(
        Window.partitionBy(*_WATCH_KEY).orderBy("second")
    )
    counts = (
        values.groupBy(*_WATCH_KEY, second.alias("second"))
        .count()
        .withColumn("so_far", running_count)
    )
    split_points = (
        counts.where(F.col("so_far") % limit < F.col("count"))
        .select("second")
        .distinct()
    )
    bounds = [-(2**62), *sorted(row.second for row in split_points.collect()), 2**62]
    return [
        values.where((second >= start) & (second < end))
        for start, end in pairwise(bounds)
    ]


def eligible_rules(
    values: DataFrame, rule_index: RuleIndex, last_fired: DataFrame, cooldown_ms: int
) -> DataFrame:
    """Return the rules that may fire on ``values``, once per applicable symbol and asset class.

    ``last_fired`` holds the ``fired_at`` of cooldown keys from earlier batches. ``ready_micros``
    is the earliest time a rule may fire next.
    """
    ranges = values.groupBy(*_WATCH_KEY, "asset_class").agg(
        F.min("matched_value").alias("low"),
        F.max("matched_value").alias("high"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    operator = F.col("operator")
    threshold = F.col("threshold")
    may_match = (
        compare(F.col("low"), operator, threshold)
        | compare(F.col("high"), operator, threshold)
        | threshold.between(F.col("low"), F.col("high"))
    )
    cooldown_end = epoch_micros("fired_at") + cooldown_ms * MICROS_PER_MILLI
    return (
        rule_index.applicable(ranges, ["symbol"])
        .where(may_match)
        .join(last_fired, list(COOLDOWN_KEY), "left")
        .withColumn("ready_micros", F.coalesce(cooldown_end, epoch_micros("first_at")))
        .where(F.col("ready_micros") <= epoch_micros("last_at"))
        .select(*_WATCH_KEY, "asset_class", *_FIRED_RULE.names, "ready_micros")
    )


def fire_rules(
    values: DataFrame,
    rules: DataFrame,
    cooldown_ms: int,
    rules_per_part: int = RULES_PER_PART,
) -> DataFrame:
    """Return one row per value and rule that fires on it, given :func:`eligible_rules` output."""
    if cooldown_ms <= 0:
        raise ValueError(
            "without a cooldown every match fires; use RuleBook.match_values"
        )
    num_shards = get_shuffle_partitions(values.sparkSession) * _SHARDS_PER_PARTITION
    num_parts = F.least(F.ceil(F.count("*") / rules_per_part), F.lit(num_shards))
    part_counts = rules.groupBy(*_WATCH_KEY).agg(num_parts.alias("parts"))
    # Rules with the same condition share a cooldown, so they must hash to the same part.
    rule_part = F.pmod(F.hash("operator", "threshold"), F.col("parts"))
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    shard = F.pmod(F.hash(*_WATCH_KEY) + F.col("part"), num_shards)
    sharded_values, sharded_rules = (
        df.join(part_counts, _WATCH_KEY)
        .withColumn("part", part)
        .withColumn("shard", shard)
        for df, part in ((values, all_parts), (rules, rule_part))
    )
    # Both sides share lineage with the values; new column ids avoid ambiguous references.
    sharded_rules = sharded_rules.toDF(*sharded_rules.columns)
    return (
        sharded_values.withColumn("at_micros", epoch_micros("received_at"))
        .groupBy("shard")
        .cogroup(sharded_rules.groupBy("shard"))
        .applyInPandas(
            partial(_evaluate_shard, cooldown_ms * MICROS_PER_MILLI),
            record(values.schema, _FIRED_RULE),
        )
    )


def _evaluate_shard(
    cooldown: int, values: pd.DataFrame, rules: pd.DataFrame
) -> pd.DataFrame:
    values = values.sort_values(
        [*_WATCH_KEY, "at_micros", "message_id"], ignore_index=True
    )
    rules = rules.sort_values("rule_id").drop_duplicates([*COOLDOWN_KEY, "asset_class"])
    timestamps = values["at_micros"].to_numpy()
    field_values = values["matched_value"].to_numpy()
    value_class, asset_classes = pd.factorize(values["asset_class"])
    rule_class = asset_classes.get_indexer(rules["asset_class"])
    ready_micros = rules["ready_micros"].to_numpy()
    value_indices_by_key = values.groupby(_WATCH_KEY).indices
    rule_indices_by_key = rules.groupby(list(COOLDOWN_KEY)).indices

    fired_value_indices, fired_rule_indices = [], []
    for (
        symbol,
        field,
        operator,
        threshold,
    ), rule_indices in rule_indices_by_key.items():
        rule_by_class = np.full(len(asset_classes), -1)
        rule_by_class[rule_class[rule_indices]] = rule_indices
        first, last = value_indices_by_key[symbol, field][[0, -1]]
        matches = first + np.flatnonzero(
            COMPARISONS[operator](field_values[first : last + 1], threshold)
        )
        matches = matches[rule_by_class[value_class[matches]] >= 0]
        fired = matches[
            _key_firing_positions(
                timestamps[matches], ready_micros[rule_indices].min(), cooldown
            )
        ]
        fired_value_indices += fired.tolist()
        fired_rule_indices += rule_by_class[value_class[fired]].tolist()

    alerts = values.drop(columns=["parts", "part", "shard", "at_micros"]).iloc[
        fired_value_indices
    ]
    fired_rules = rules[_FIRED_RULE.names].iloc[fired_rule_indices]
    return alerts.reset_index(drop=True).join(fired_rules.reset_index(drop=True))


def _key_firing_positions(
    timestamps: np.ndarray, ready_micros: int, cooldown: int
) -> list[int]:
    """Return the firing positions in one key's sorted timestamps, using one binary search each."""
    positions = []
    while (position := timestamps.searchsorted(ready_micros)) < len(timestamps):
        positions.append(position)
        ready_micros = timestamps[position] + cooldown
    return positions
