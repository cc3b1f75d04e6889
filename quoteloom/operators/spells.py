"""Detect inactivity gaps per key without sorting individual events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import seconds_interval


def activity_buckets(
    events: DataFrame, key: str, max_gap_s: int, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate ``received_at`` into ``first_at`` and ``last_at`` per key and tumbling window.

    Windows are ``max_gap_s`` long, so any longer gap is visible between buckets. The bucket count
    per key is bounded by the time range, regardless of event volume.
    """
    return (
        events.groupBy(key, F.window("received_at", f"{max_gap_s} seconds"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            *extra_aggregates,
        )
        .drop("window")
    )


def with_activity_gaps(
    buckets: DataFrame, last_seen: DataFrame, key: str, max_gap_s: int
) -> DataFrame:
    """Flag gaps between each bucket and the key's previous activity.

    ``last_seen`` holds each key's ``last_at`` from earlier events; its rows are returned as buckets
    with a null ``first_at``. Adds ``previous_at``, ``after_pause`` (true if the gap exceeds
    ``max_gap_s``, null if there is no previous activity) and ``is_latest``.
    """
    window = Window.partitionBy(key).orderBy(F.asc_nulls_first("first_at"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_last_at = F.max("last_at")
    newest_at = F.col("newest_at")
    # If rows tie for the latest timestamp, flag only the first.
    is_latest = (newest_at == F.col("last_at")) & ~newest_at.eqNullSafe(
        F.col("previous_at")
    )
    return (
        buckets.unionByName(last_seen, allowMissingColumns=True)
        .withColumns(
            {
                "previous_at": max_last_at.over(preceding_window),
                "newest_at": max_last_at.over(full_window),
            }
        )
        .withColumn(
            "after_pause",
            F.col("first_at") > F.col("previous_at") + seconds_interval(max_gap_s),
        )
        .withColumn("is_latest", is_latest)
        .drop("newest_at")
    )
