"""Validate alert rules and match them against ticks and indicators.

A rule's *condition* is its field, operator and threshold. Rules with the same condition share a
cooldown.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.comparisons import COMPARISONS, compare
from quoteloom.functions.numbers import finite_or_null, parse_number, pct_change
from quoteloom.operators.joins import DEFAULT_SALTS, Lookup
from quoteloom.operators.ordering import first_per_key
from quoteloom.schemas import INDICATORS, OHLCV, SERIES

log = logging.getLogger(__name__)

WILDCARD = "*"
CONDITION_COLUMNS = ("field", "operator", "threshold")
COOLDOWN_KEY = ("symbol", *CONDITION_COLUMNS)
MATCH_ORDER = ("message_id", "rule_id")
MATCH_COLUMNS = (
    *MATCH_ORDER,
    "symbol",
    "received_at",
    "field",
    "matched_value",
    "message",
)


def with_status(rules: DataFrame) -> DataFrame:
    """Add ``status``: ``unknown_operator``, ``incomplete`` or ``valid``.

    A null ``source`` defaults to the wildcard.
    """
    is_known_operator = F.col("operator").isin(*COMPARISONS).eqNullSafe(True)
    is_incomplete = F.expr("symbol IS NULL OR field IS NULL OR threshold IS NULL")
    status = (
        F.when(~is_known_operator, "unknown_operator")
        .when(is_incomplete, "incomplete")
        .otherwise("valid")
    )
    return rules.withColumns(
        {"source": F.coalesce("source", F.lit(WILDCARD)), "status": status}
    )


def explode_payload(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and payload ``field``, with a numeric or null ``matched_value``."""
    entries = ticks.select("*", F.explode("payload").alias("field", "matched_value"))
    return entries.withColumn("matched_value", parse_number("matched_value")).drop(
        "payload"
    )


class RuleIndex:
    """The valid rules of a rule table, indexed by symbol and field.

    Matching is an equi-join, so its cost scales with the number of applicable rules rather than the
    total rule count. With ``first_of_equals``, rules that differ only in id and message are
    deduplicated to the lowest id, since a cooldown would suppress the others.
    """

    def __init__(self, rules: DataFrame, first_of_equals: bool = False) -> None:
        rules_with_status = with_status(rules)
        log_rejected_rules(rules_with_status)
        valid_rules = rules_with_status.filter("status = 'valid'").drop("status")
        if first_of_equals:
            valid_rules = first_per_key(
                valid_rules, ["source", *COOLDOWN_KEY], ["rule_id"]
            )
        # Every value joins to the wildcard rules, so salt those across the whole cluster.
        wildcard_salts = max(
            rules.sparkSession.sparkContext.defaultParallelism, DEFAULT_SALTS
        )
        self._index = Lookup(
            valid_rules.withColumnsRenamed(
                {"symbol": "rule_symbol", "source": "rule_source"}
            ),
            ["rule_symbol", "field"],
            salts=F.when(F.col("rule_symbol") == WILDCARD, wildcard_salts).otherwise(
                DEFAULT_SALTS
            ),
        )

    def applicable(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Join each row to the rules that apply to its symbol, asset class and field."""
        symbol_key = F.explode(F.array_distinct(F.array("symbol", F.lit(WILDCARD))))
        return (
            self._index.attach(df.withColumn("rule_symbol", symbol_key), salt_columns)
            .filter(F.col("rule_source").isin(F.lit(WILDCARD), F.col("asset_class")))
            .drop("rule_symbol", "rule_source")
        )

    def match_values(self, values: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Filter :meth:`applicable` to rows whose ``matched_value`` satisfies the rule."""
        is_match = compare(
            F.col("matched_value"), F.col("operator"), F.col("threshold")
        )
        return self.applicable(values, salt_columns).filter(is_match)

    def match_ticks(self, ticks: DataFrame) -> DataFrame:
        """Return one row per tick and rule satisfied by one of its numeric payload values."""
        return self.match_values(explode_payload(ticks), ["message_id"])

    def match_indicators(self, latest_bars: DataFrame) -> DataFrame:
        """Return one row per series and rule satisfied by its latest bar or indicators."""
        # Round so that floating-point error cannot flip a comparison at the threshold.
        computed = {
            name: F.round(finite_or_null(name), 8)
            for name in (*INDICATORS, "pct_change")
        }
        fields = {name: finite_or_null(name) for name in OHLCV} | computed
        values = (
            latest_bars.withColumn("pct_change", pct_change("open", "close"))
            .withColumns(fields)
            .unpivot([*SERIES, "time"], list(fields), "field", "matched_value")
        )
        matches = self.match_values(values, SERIES)
        return matches.select(
            *SERIES, "rule_id", "time", "field", "matched_value", "message"
        )


def log_rejected_rules(rules_with_status: DataFrame) -> None:
    """Log the number of rejected rules per reason, given the output of :func:`with_status`."""
    rejected = rules_with_status.filter("status != 'valid'").groupBy("status")
    for status, count, first_id in rejected.agg(
        F.count("*"), F.min("rule_id")
    ).collect():
        log.warning(
            "ignoring %d rules (%s), the first is rule %d", count, status, first_id
        )


def validate_rules(rule_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's ``status`` and the first earlier rule that shares its cooldown.

    Two rules in a ``rule_set`` share a cooldown if their conditions are equal and their symbols and
    sources overlap. To avoid a pairwise comparison, the minimum id is aggregated per condition,
    symbol and source, including rollups over symbol, source or both (null). Each rule then looks up
    at most four overlapping keys to find ``shares_with``.
    """
    labelled = (
        rules.withColumn("rule_set", F.lit(name)) for name, rules in rule_sets.items()
    )
    rules_with_status = with_status(reduce(DataFrame.unionByName, labelled))
    log_rejected_rules(rules_with_status)
    valid_rules = rules_with_status.filter("status = 'valid'")
    join_keys = ["rule_set", *CONDITION_COLUMNS, "symbol", "source"]

    index_rows = probe_rows = valid_rules.select("rule_id", *join_keys)
    for name in ("symbol", "source"):
        key = F.col(name)
        rollup_key = F.lit(None).cast("string")
        overlapping_keys = F.when(key == WILDCARD, F.array(rollup_key)).otherwise(
            F.array(key, F.lit(WILDCARD))
        )
        index_rows = index_rows.withColumn(name, F.explode(F.array(key, rollup_key)))
        probe_rows = probe_rows.withColumn(name, F.explode(overlapping_keys))
    first_ids = Lookup(
        index_rows.groupBy(*join_keys).agg(F.min("rule_id").alias("first_id")),
        join_keys,
    )
    shared_cooldowns = (
        first_ids.attach(probe_rows, ["rule_id"])
        .filter("first_id < rule_id")
        .groupBy("rule_set", "rule_id")
        .agg(F.min("first_id").alias("shares_with"))
    )
    return rules_with_status.join(
        shared_cooldowns, ["rule_set", "rule_id"], "left"
    ).select("rule_set", "rule_id", "source", "status", "shares_with")
