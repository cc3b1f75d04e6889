"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.quoteloom.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALTS = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


class Lookup:
    """A lookup table for joining to a larger, possibly skewed DataFrame.

    The table is materialized and measured once. If it fits the broadcast limit, it is broadcast and
    the larger side is not shuffled. Otherwise the join is salted, with each lookup row replicated
    ``salts`` times. This also works in streaming, where Spark does not split skewed joins itself.
    ``salts`` may be an expression over the keys, to give some keys more salt values than others.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salts: Column | int = DEFAULT_SALTS
    ) -> None:
        observation = Observation()
        json_bytes = F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")
        self.rows = materialize(rows.observe(observation, json_bytes), "lookup")
        self.size_in_bytes = observation.get["bytes"] or 0
        self._keys = list(keys)
        self._salts = F.lit(salts)

    def is_empty(self) -> bool:
        """Return whether the lookup table has no rows."""
        return self.size_in_bytes == 0

    def attach(
        self, facts: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``facts``; ``salt_cols`` are hashed for salting and should vary within a key."""
        limit = facts.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        if self.size_in_bytes <= int(limit):
            return join_null_safe(facts, F.broadcast(self.rows), self._keys, how)
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.hash(*salt_cols), self._salts)
        )
        replicas = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        salted_keys = [*self._keys, "_salt"]
        return join_null_safe(
            salted_facts, replicas.hint("merge"), salted_keys, how
        ).drop("_salt")
