SELECT symbol, message_id, event_time, price, pct_change,
       count(*) OVER (PARTITION BY symbol) AS ticks
FROM {{ticks}}
WHERE price > 0 AND event_time <= received_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, received_at DESC, message_id DESC
) = 1
