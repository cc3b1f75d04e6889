SELECT symbol, exchange, asset_class, time, open, high, low, close, volume,
       sma20, sma50, sma200, bb_mid, bb_upper, bb_lower, rsi14, macd, macd_signal, macd_hist,
       strftime({{last_bar_day}}, '%Y') AS year,
       strftime({{last_bar_day}}, '%m') AS month,
       strftime({{last_bar_day}}, '%d') AS day
FROM {{indicator_history}}
WHERE is_latest
