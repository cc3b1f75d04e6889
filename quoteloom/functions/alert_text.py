"""Format alerts as chat messages."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.schemas import TEXT

# Markdown templates rendered by chat receivers.
PRICE_ALERT_TEMPLATE = "🚨 *Price Alert*\n*Symbol:* `%s` | *Time:* `%s`\n*Signal:* %s\n*Price:* `%s` | *Change:* `%s%%`"
BURST_TEMPLATE = "⚡ *Volatility Burst*\n*Symbol:* `%s`\n*Std Dev:* `%s` | *Ticks:* `%s`\n*Mean Price:* `%s`"
BAND_BREACH_TEMPLATE = (
    "📈 *Band Breach*\n*Symbol:* `%s`\n*Price:* `%s` | *Beyond %s band:* `%s`"
)

_ISO_SECONDS_LENGTH = len("YYYY-MM-DDThh:mm:ss")


def format_fixed_point(column: str, spec: str) -> Column:
    """Format a double column with a Python format ``spec``, treating null as 0.

    The JVM's formatters round the shortest decimal form instead of the exact binary value, which
    turns 2.675 into 2.68. The UDF only runs on triggered alerts, so its overhead is small.
    """

    @F.pandas_udf(TEXT)
    def format_values(values: pd.Series) -> pd.Series:
        # Adding zero normalizes -0.0 to 0.0.
        return (values.fillna(0.0) + 0.0).map(lambda value: format(value, spec))

    return format_values(column)


def format_price_alert() -> Column:
    """Build the alert text from the symbol, timestamp, message, price and pct_change columns."""
    return F.format_string(
        PRICE_ALERT_TEMPLATE,
        "symbol",
        F.coalesce(F.substring("timestamp", 1, _ISO_SECONDS_LENGTH), F.lit("")),
        F.coalesce("message", F.lit("")),
        format_fixed_point("price", ".2f"),
        format_fixed_point("pct_change", "+.2f"),
    )


def format_burst_alert() -> Column:
    """Build the alert text from the symbol, std_dev, price_count and mean_price columns."""
    return F.format_string(
        BURST_TEMPLATE,
        "symbol",
        format_fixed_point("std_dev", ".4f"),
        "price_count",
        format_fixed_point("mean_price", ".4f"),
    )


def format_band_breach_alert() -> Column:
    """Build the alert text from the symbol, price, side and band columns."""
    price = format_fixed_point("price", ".4f")
    band = format_fixed_point("band", ".4f")
    return F.format_string(BAND_BREACH_TEMPLATE, "symbol", price, "side", band)
