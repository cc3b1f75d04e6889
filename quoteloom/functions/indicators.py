"""Technical indicator formulas shared by the per-bar history and the per-series summary.

Each exponential moving average (EMA) is stored as ``lead = close - EMA``. With
``d = ema_decay(span)``, ``lead[n] = d * (lead[n-1] + change[n])``: an exponentially decayed sum of
price changes. Unlike the usual recurrence, it can be summed in any order and resumed from a stored
value, and it is exactly 0 for a constant series.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SMA_SPANS = (20, 50, 200)
BAND_SPAN = 20
BAND_DEVIATIONS = 2
RSI_SPAN = 14
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
LONGEST_SPAN = max(SMA_SPANS)


def ema_decay(span: int) -> float:
    """Return the weight that an EMA with the given ``span`` applies to its previous value."""
    return 1 - 2 / (span + 1)


LEAD_DECAYS = {
    f"lead{span}": ema_decay(span) for span in (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)
}


def null_during_warmup(value: Column, bar_count: Column, span: int) -> Column:
    """Return ``value`` once the series has at least ``span`` bars, otherwise null."""
    return F.when(bar_count >= span, value)


def bollinger_bands(
    mean: Column, std_dev: Column, bar_count: Column
) -> dict[str, Column]:
    """Compute ``bb_mid``, ``bb_upper`` and ``bb_lower`` from the rolling close mean and stddev."""
    middle = null_during_warmup(mean, bar_count, BAND_SPAN)
    width = std_dev * BAND_DEVIATIONS
    return {"bb_mid": middle, "bb_upper": middle + width, "bb_lower": middle - width}


def gain(change: Column) -> Column:
    """Return the price change if it is positive, otherwise 0 (including for null)."""
    return F.when(change > 0, change).otherwise(0.0)


def relative_strength_index(gains: Column, losses: Column) -> Column:
    """Compute RSI: gains as a percentage of gains plus losses, or 100 if there are no losses."""
    return F.when(losses == 0, 100.0).otherwise(
        F.try_divide(gains, gains + losses) * 100
    )


def macd_lines(bar_count: Column) -> dict[str, Column]:
    """Compute ``macd``, ``macd_signal`` and ``macd_hist`` from the three lead columns.

    Smoothing one decayed sum with another decay gives a multiple of the difference of the two
    sums, so the signal line needs no second pass over the series.
    """
    fast, slow, signal = (F.col(name) for name in LEAD_DECAYS)

    def smooth_lead(lead: Column, span: int) -> Column:
        lead_decay = ema_decay(span)
        signal_decay = ema_decay(SIGNAL_SPAN)
        return (lead - signal) * (
            (1 - signal_decay) * lead_decay / (lead_decay - signal_decay)
        )

    macd_line = null_during_warmup(slow - fast, bar_count, SLOW_SPAN)
    signal_line = smooth_lead(slow, SLOW_SPAN) - smooth_lead(fast, FAST_SPAN)
    return {
        "macd": macd_line,
        "macd_signal": null_during_warmup(signal_line, bar_count, SLOW_SPAN),
        "macd_hist": macd_line - signal_line,
    }
