SELECT message_id, symbol, received_at, price
FROM {{ticks}}
WINDOW copies AS (PARTITION BY value ORDER BY received_at, message_id)
QUALIFY (received_at <= lag(received_at) OVER copies + INTERVAL 600 SECOND) IS NOT TRUE
