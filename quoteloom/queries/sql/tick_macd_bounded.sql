WITH input_bars AS (
    SELECT message_id, symbol, '' AS exchange, '' AS asset_class, price AS close,
           row_number() OVER (ORDER BY received_at, message_id) AS time
    FROM {{ticks}} WHERE price > 0
)
SELECT message_id, symbol, close AS price, macd, macd_signal FROM {{indicators}}
