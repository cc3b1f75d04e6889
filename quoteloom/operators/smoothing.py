"""Exponential smoothing using window functions, without a Python loop over the rows."""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import floor_divide

# Weights within a block span this many orders of magnitude, well within the range of a double.
_WEIGHT_DIGITS = 100


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    sums: Mapping[str, tuple[Column, float]],
) -> DataFrame:
    """Add the recurrence ``s[n] = decay * s[n-1] + value[n]`` for each ``name: (value, decay)``.

    ``index_col`` must number each key's rows without gaps. Unrolled, ``s[n]`` is ``decay**n`` times
    the running sum of ``value[i] / decay**i``. Those weights would overflow on a long series, so
    the running sum restarts in each block and the previous block's final sum is carried over.
    Contributions older than a full block have decayed below double precision.
    """
    block_size = _rows_per_block([decay for _, decay in sums.values()])
    offset = F.col(index_col) % block_size
    weight_cols = {name: f"_weight_{name}" for name in sums}
    weighted = df.withColumns(
        {
            weight_cols[name]: F.pow(F.lit(decay), offset)
            for name, (_, decay) in sums.items()
        }
        | {"_block": floor_divide(index_col, block_size)}
    )

    # Both windows need the same sort order, so Spark sorts once.
    start = Window.unboundedPreceding
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(index_col).rowsBetween(start, 0)
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_block", index_col).rowsBetween(start, -1)
    )
    block_sums, full_sums = {}, {}
    for name, (value, decay) in sums.items():
        weight = F.col(weight_cols[name])
        block_sum = F.col(name)
        block_sums[name] = F.sum(value / weight).over(block_window) * weight
        carry = F.last(F.when(offset == block_size - 1, block_sum), True).over(
            preceding_window
        )
        full_sums[name] = block_sum + F.coalesce(carry, F.lit(0.0)) * weight * decay
    return (
        weighted.withColumns(block_sums)
        .withColumns(full_sums)
        .drop("_block", *weight_cols.values())
    )


def _rows_per_block(decays: Sequence[float]) -> int:
    block_size = int(_WEIGHT_DIGITS / -math.log10(min(decays)))
    if max(decays) ** block_size > sys.float_info.epsilon:
        raise ValueError(f"decays {decays} differ too much to be computed in one call")
    return block_size
