"""Expressions that aggregate quotes into bars. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.columns import ColumnOrName, as_column
from quoteloom.functions.numbers import clamp, positive_or_null


def ohlc(time: ColumnOrName, price: ColumnOrName) -> dict[str, Column]:
    """Aggregate rows with a non-null price into ``open``, ``high``, ``low`` and ``close``.

    Timestamp ties are broken by price (lowest for open, highest for close), so the result does not
    depend on row order.
    """
    price = as_column(price)
    quote = F.when(
        price.isNotNull(), F.struct(as_column(time).alias("time"), price.alias("price"))
    )
    return {
        "open": F.min(quote)["price"],
        "high": F.max(price),
        "low": F.min(price),
        "close": F.max(quote)["price"],
    }


def trading_totals(price: ColumnOrName, volume: ColumnOrName) -> dict[str, Column]:
    """Sum ``volume`` and ``turnover`` over positive-volume rows; volume is 0 if there are none."""
    valid_volume = positive_or_null(volume)
    return {
        "volume": F.coalesce(F.sum(valid_volume), F.lit(0.0)),
        "turnover": F.sum(valid_volume * as_column(price)),
    }


def vwap() -> Column:
    """Compute VWAP as ``turnover / volume``, clamped to ``[low, high]``."""
    return clamp(F.try_divide("turnover", "volume"), F.col("low"), F.col("high"))
