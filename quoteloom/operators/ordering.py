"""Per-key top-N selection and row numbering that scale to heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.columns import ColumnOrName
from quoteloom.operators.joins import Lookup
from quoteloom.scratch import materialize
from quoteloom.session import get_shuffle_partitions


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` at the session's full parallelism for downstream window functions.

    Without an explicit partition count, adaptive query execution coalesces partitions by size in
    bytes, which leaves most cores idle when rows are narrow but expensive to process.
    """
    spark = df.sparkSession
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(initial or 0),
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def top_ranked(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank`` column.

    Spark limits each key to ``limit`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, without a ``rank`` column."""
    return top_ranked(df, keys, order_by, limit).drop("rank")


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key without shuffling a whole key into one partition.

    Rows are range-partitioned evenly and sorted. A row's number is its position within its key and
    partition plus the key's row count in earlier partitions, so only one count per key and
    partition is needed.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Materialize immediately: partition boundaries and generated IDs can change on recomputation.
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        indexed.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_slot").alias("_last_slot"))
        .select(*keys, "_range", (running_count - F.col("_last_slot")).alias("_shift"))
    )
    joined = Lookup(offsets, [*keys, "_range"], salts=1).attach(indexed, ["_slot"])
    return joined.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )
