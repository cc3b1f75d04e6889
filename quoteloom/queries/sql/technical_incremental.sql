WITH bars AS {{priced_bars}},
kept AS (
    SELECT * FROM bars WHERE written_at <= {{last_bar_day}} - INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, asset_class ORDER BY time DESC) <= 200
), input_bars AS (
    FROM kept UNION ALL FROM bars WHERE time > (SELECT coalesce(max(time), '-infinity') FROM kept)
)
SELECT symbol, exchange, asset_class, time, open, high, low, close, volume,
       sma20, sma50, sma200, bb_mid, bb_upper, bb_lower, rsi14, macd, macd_signal, macd_hist,
       strftime({{last_bar_day}}, '%Y') AS year,
       strftime({{last_bar_day}}, '%m') AS month,
       strftime({{last_bar_day}}, '%d') AS day
FROM {{indicators}}
WHERE is_latest
