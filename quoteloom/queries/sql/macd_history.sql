SELECT symbol, exchange, asset_class, time, close, ema12, ema26, macd, macd_signal, macd_hist
FROM {{indicator_history}}
