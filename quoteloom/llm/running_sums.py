"""Distributed running sums that scale to arbitrarily large key groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.columns import ColumnOrName
from quoteloom.scratch import materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<value>_so_far`` and the total ``<value>_total`` per key.

    Rows are range-partitioned evenly so that no task has to process an entire key. Each running
    sum is the partition-local sum plus the key's totals from all preceding partitions.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Materialize eagerly, because the range boundaries may change on recomputation.
    ranges = materialize(
        ranges.withColumn("_part", F.struct(*keys, "_range")), "ranges"
    )
    key_window = Window.partitionBy(*(f"_part.{key}" for key in keys))
    range_window = key_window.orderBy("_part._range")
    row_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        ranges.groupBy("_part")
        .agg(*(F.sum(v).alias(v) for v in value_cols))
        .select(
            "_part",
            *(
                (F.sum(v).over(range_window) - F.col(v)).alias(f"{v}_so_far")
                for v in value_cols
            ),
            *(F.sum(v).over(key_window).alias(f"{v}_total") for v in value_cols),
        )
    )
    sums = {
        f"{v}_so_far": F.col(f"{v}_so_far") + F.sum(v).over(row_window)
        for v in value_cols
    }
    return ranges.join(offsets, "_part").withColumns(sums).drop("_part", "_range")
