WITH input_bars AS (
    SELECT * FROM {{priced_bars}}
    QUALIFY time = max(time) OVER (
        PARTITION BY symbol, exchange, asset_class ORDER BY written_at, time
    )
)
SELECT symbol, exchange, asset_class, bar_no AS accepted, time, close,
       sma20, sma50, sma200, bb_mid, bb_upper, bb_lower, rsi14, macd, macd_signal, macd_hist
FROM {{indicators}}
WHERE is_latest
