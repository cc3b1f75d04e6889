WITH input_bars AS (
    SELECT symbol, exchange, asset_class, time_bucket(INTERVAL 5 MINUTE, quote.time) AS time,
           last(price ORDER BY quote.time, price) AS close
    FROM price_snapshots AS quote
    WHERE quote.time IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY 1, 2, 3, 4
)
SELECT symbol, exchange, asset_class, time AS bar_start, close, sma20, rsi14, macd, macd_signal
FROM {{indicators}}
