WITH states AS (
    SELECT symbol, exchange, asset_class, time, close,
           sma50 - sma200 > 1e-9 * abs(close) AS trend,
           macd - macd_signal > 1e-9 * abs(close) AS momentum,
           close - bb_upper > 1e-9 * abs(close) AS above_band,
           bb_lower - close > 1e-9 * abs(close) AS below_band,
           rsi14 - 70 > 1e-9 AS overbought,
           30 - rsi14 > 1e-9 AS oversold
    FROM {{indicator_history}}
)
SELECT symbol, exchange, asset_class, time, signal, turned_on, close
FROM states
UNPIVOT (turned_on FOR signal IN (trend, momentum, above_band, below_band, overbought, oversold))
QUALIFY turned_on
     <> lag(turned_on) OVER (PARTITION BY symbol, exchange, asset_class, signal ORDER BY time)
